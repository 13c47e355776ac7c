"""Replaying stored tables through a streaming job, to backfill it or rebuild its tables."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from shelfmate.limits import choose_partition_count, task_count
from shelfmate.sources.scratch import scratch_path
from shelfmate.sources.tables import read_table, stream_table
from shelfmate.streaming.job import StreamJob

# The timestamp column that defines each table's arrival order.
_ARRIVAL_TIME_COLUMNS = {"rating_feed": "received_at", "page_requests": "requested_at"}


def split_by_timestamp(
    df: DataFrame, timestamp_col: str, n_slices: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``n_slices`` consecutive, roughly equal slices by a non-null timestamp."""
    quantiles = [index / n_slices for index in range(1, n_slices + 1)]
    cutoffs = (
        df.agg(percentile_approx(unix_micros(timestamp_col), quantiles)).first()[0]
        or [0] * n_slices
    )
    for cutoff in cutoffs[:-1]:
        in_slice = col(timestamp_col) <= timestamp_micros(lit(cutoff))
        yield df.where(in_slice)
        df = df.where(~in_slice)
    yield df


def replay(
    spark: SparkSession, job: StreamJob, data_dir: str, n_slices: int = 2
) -> DataFrame:
    """Replay the full input tables through a new job and return its result.

    Rows are appended unchanged, one slice at a time, to the job's source directories. The job
    runs after each slice and resumes from its checkpoint for the next.
    """
    tables = job.inputs
    input_dfs = [read_table(spark, data_dir, table) for table in tables]
    source_dirs = [scratch_path(spark, table) for table in tables]
    n_rows = sum(df.count() for df in input_dfs)
    state_partitions = min(
        task_count(spark, n_rows), choose_partition_count(spark, n_rows)
    )
    table_slices = (
        split_by_timestamp(df, _ARRIVAL_TIME_COLUMNS[table], n_slices)
        for df, table in zip(input_dfs, tables)
    )
    for slice_dfs in zip(*table_slices):
        for df, source_dir in zip(slice_dfs, source_dirs):
            df.write.mode("append").parquet(source_dir)
        streams = (
            stream_table(spark, source_dir, table)
            for source_dir, table in zip(source_dirs, tables)
        )
        job.start(*streams, state_partitions=state_partitions).awaitTermination()
    return job.result()
