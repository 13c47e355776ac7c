"""Tests for WARC archives and the capture index: round trips, file format and lookup I/O."""

import gzip
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from shelfmate.llm.capture_index import find_captures, search_part, write_index
from shelfmate.llm.files import AtomicFileWriter, range_reader
from shelfmate.llm.queries import archived_pages
from shelfmate.llm.queries_sql import ARCHIVED_PAGES
from shelfmate.llm.warc import ArchiveOptions, read_records, write_archives
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import make_df, limits
from tests.llm.corpus import run_corpus_sql, random_text, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)
COMMON_URL = "https://www.example.org/"


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Archive 300 pages across many files, parts and blocks; a third share a URL and payload."""
    base_dir = tmp_path_factory.mktemp("site")
    rows = [
        (i, f"http://h{i % 7}.example.com/{i}", f"page {i}")
        for i in range(300)
        if i % 3
    ]
    rows += [(i, COMMON_URL, "x" * 1000) for i in range(0, 300, 3)]
    with limits(spark, task_rows=40, broadcast_bytes=1):
        options = ArchiveOptions(file_records=50)
        captures = write_archives(
            make_df(spark, PAGES_SCHEMA, rows), f"{base_dir}/warc", CRAWL_TIME, options
        )
        write_index(captures, f"{base_dir}/index", block_lines=5)
    return base_dir, captures


def test_archived_pages_matches_reference_sql(spark, odd_corpus):
    result = archived_pages(spark, odd_corpus).toArrow()
    assert_same_table(result, run_corpus_sql(ARCHIVED_PAGES, odd_corpus))


def test_lookup_returns_exactly_the_matching_captures(spark, site):
    base_dir, _ = site
    urls = [
        COMMON_URL,
        COMMON_URL,
        "https://H1.example.com/1#top",
        "http://a.a/",
        "http://z.z/",
    ]
    captures = find_captures(
        make_df(spark, "url string", zip(urls)), f"{base_dir}/index"
    )
    expected = [(i, COMMON_URL, "revisit", 297, b"x" * 1000) for i in range(0, 297, 3)]
    expected += [(297, COMMON_URL, "response", None, b"x" * 1000)]
    expected += [(1, "http://h1.example.com/1", "response", None, b"page 1")]
    assert_rows(read_records(captures, f"{base_dir}/warc"), expected)


def test_lookup_reads_only_directory_and_one_block(spark, site):
    base_dir, _ = site
    part = spark.read.parquet(f"{base_dir}/index/parts").sort("low").first()
    lines = gzip.decompress(
        (base_dir / "index" / part.blocks).read_bytes()
    ).splitlines()
    assert lines == sorted(lines) and lines[0].startswith(b"com,example,h0)/")
    files_read = []
    with range_reader((base_dir / "index").as_uri()) as read:

        def spy_read(name, offset, length):
            files_read.append(name)
            return read(name, offset, length)

        assert list(search_part(spy_read, *part[2:], [lines[12].split()[0]])) == [
            lines[12]
        ]
    assert files_read == [part.directory, part.blocks]


def test_archives_can_be_read_sequentially(site):
    base_dir, _ = site
    record_types = []
    for path in (base_dir / "warc").iterdir():
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                fields = iter(archive.readline, b"\r\n")
                headers = dict(field.strip().split(b": ") for field in fields)
                assert headers[b"WARC-Date"] == b"2025-03-10T12:00:00Z"
                assert archive.read(int(headers[b"Content-Length"])).startswith(
                    b"HTTP/1.1 200"
                )
                assert archive.read(4) == b"\r\n\r\n"
                record_types.append(headers[b"WARC-Type"])
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        201,
        99,
    )


def test_read_raises_on_payload_mismatch(site):
    base_dir, captures = site
    corrupted_df = captures.withColumn("original", col("record"))
    with pytest.raises(PythonException, match="has changed"):
        read_records(corrupted_df, f"{base_dir}/warc").collect()


def test_write_rejects_existing_directory(spark, site):
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(site[0]), CRAWL_TIME)


def test_abandoned_and_retried_writes_publish_one_file(tmp_path: Path):
    abandoned, first, retry = (AtomicFileWriter(tmp_path.as_uri()) for _ in range(3))
    for attempt in (abandoned, first, retry):
        attempt.append(b"records")
    assert first.publish(".warc.gz") == retry.publish(".warc.gz")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"records"]


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_html = f"\r\n\r\nWARC/1.1\r\n{random_text(1, 300_000)}"
    long_url = "http://example.com/" + "a" * 5000
    rows = [(1, long_url, long_html), (2, "a b\n", long_html), (2, "a b\n", long_html)]
    rows += [(None, None, None), (None, long_url + "b", long_html)]
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, rows), "record", "holder"
    )
    write_index(
        write_archives(pages, f"{tmp_path}/a b", CRAWL_TIME), f"{tmp_path}/index"
    )
    payload = long_html.encode()
    assert_rows(
        read_records(find_captures(pages, f"{tmp_path}/index"), f"{tmp_path}/a b"),
        [
            (1, long_url, "revisit", 2, payload),
            (2, "a%20b%0A", "response", None, payload),
            (2, "a%20b%0A", "response", None, payload),
            (None, "about:blank", "response", None, b""),
            (None, long_url + "b", "revisit", 2, payload),
        ],
    )


def test_empty_input(spark, tmp_path):
    write_index(
        write_archives(make_df(spark, PAGES_SCHEMA, []), f"{tmp_path}/w", CRAWL_TIME),
        f"{tmp_path}/i",
    )
    captures = find_captures(
        make_df(spark, "url string", [(COMMON_URL,)]), f"{tmp_path}/i"
    )
    assert read_records(captures, f"{tmp_path}/w").isEmpty()
