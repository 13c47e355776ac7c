"""Readers for the site's raw Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "seq bigint, user_id string, item_id string, rating_text string",
    "rating_lines": "line_id bigint, file_name string, line_text string",
    "rating_feed": (
        "event_id bigint, user_id string, item_id string, kind string, rating_text string, "
        "rated_at timestamp, received_at timestamp"
    ),
    "page_requests": "request_id bigint, user_id string, item_id string, requested_at timestamp",
    "books": (
        "item_id string, title string, author string, year_text string, publisher string, "
        "cover_url string"
    ),
    "readers": "user_id string, location string, age_text string",
    "widget_ratings": (
        "entry_id bigint, user_id string, item_id string, rating_text string, rated_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``name`` from the Parquet files that land in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)
