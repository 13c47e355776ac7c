"""Helpers for running Python on the executors over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from shelfmate.workers import export_package

BATCH_BYTES = 1024 * 1024

_BATCH_ROWS = 2048
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in tasks and limit Python worker memory usage.

    By default, a batch of text can reach many megabytes, and the worker and its executor each
    hold several off-heap copies. Arrow's default allocator also retains freed memory, even while
    the worker is idle. An explicitly configured batch size or allocator is not overridden.
    """
    export_package(spark)
    spark.sparkContext.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def map_values(
    values: Column, function: Callable[[Any], Any], return_type: str
) -> Column:
    """Apply ``function`` to each value using an Arrow UDF with the DDL type ``return_type``."""
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in batch], arrow_type)

    return arrow_udf(map_batch, spark_type)(values)


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``transform``, which takes and yields tuples."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in _batch_rows(transform(_iter_tuples(batches))):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return renamed_df.mapInArrow(map_partition, spark_schema)


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH_ROWS):
            columns = batch.slice(start, _BATCH_ROWS).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(batch) >= _BATCH_ROWS or size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
