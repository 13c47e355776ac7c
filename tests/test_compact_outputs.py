"""Tests that Parquet output is zstd-compressed and JSON output is uncompressed."""

from shelfmate.sources.sinks import write_table
from tests.comparison import assert_rows
from tests.helpers import make_df


def test_parquet_is_written_with_zstd(spark, tmp_path):
    df = make_df(spark, "item_id string, score double", [("a", 1.5)])
    for file_format, suffix in (("parquet", ".zstd.parquet"), ("json", ".json")):
        saved_df = write_table(df, str(tmp_path / file_format), file_format=file_format)
        assert_rows(saved_df, [("a", 1.5)])
        assert all(
            path.name.endswith(suffix)
            for path in (tmp_path / file_format).glob("part-*")
        )
