"""Tests for Python worker memory settings: batch size in bytes and the Arrow allocator."""

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lpad

from shelfmate.llm.workers import BATCH_BYTES, map_values, prepare_workers


def test_batch_bytes_are_bounded_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts))

    prepare_workers(spark)
    text = lpad(col("id").cast("string"), 100_000, "x")
    sizes = spark.range(0, 100, 1, 1).select(arrow_udf(get_batch_bytes, "long")(text))
    assert max(size for (size,) in sizes.collect()) < 2 * BATCH_BYTES


def test_workers_use_the_system_allocator(spark):
    allocator = map_values(
        col("id"), lambda _: pa.default_memory_pool().backend_name, "string"
    )
    assert spark.range(1).select(allocator).first()[0] == "system"
