"""Tests for atomic file writes from tasks to a shared directory."""

import pytest

from shelfmate.llm.files import AtomicFileWriter, arrow_uri, create_folder, range_reader


def write(uri, *chunks):
    writer = AtomicFileWriter(uri)
    spans = [writer.append(chunk) for chunk in chunks]
    return writer.publish(".bin"), spans


@pytest.mark.parametrize("name", ["plain", "with space", "b\u00fccher"])
def test_writes_to_directory_created_by_spark(spark, tmp_path, name):
    uri = create_folder(spark, str(tmp_path / name))
    filename, spans = write(uri, b"first", b"second")
    assert (tmp_path / name / filename).read_bytes() == b"firstsecond"
    with range_reader(uri) as read:
        assert [read(filename, *span) for span in spans] == [b"first", b"second"]


def test_failed_and_duplicate_attempts_leave_one_visible_file(spark, tmp_path):
    uri = create_folder(spark, str(tmp_path / "files"))
    AtomicFileWriter(uri).append(b"half of the")
    (first, _), (retry, _) = (write(uri, b"half of the rows") for _ in range(2))
    assert (
        [path.name for path in (tmp_path / "files").glob("[!.]*")] == [first] == [retry]
    )


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://example/s3a:b", "s3://example/s3a:b"),
        ("hdfs://example:8020/a", "hdfs://example:8020/a"),
        ("file:/a", "file:/a"),
    ],
)
def test_converts_hadoop_uri_to_arrow_uri(hadoop, arrow):
    assert arrow_uri(hadoop) == arrow
