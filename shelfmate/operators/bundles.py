"""Shuffle large numbers of narrow rows as compressed bundles.

Spark shuffles row by row, using at least eight bytes per value before light compression. Rows bound
for the same *block* (a logical partition) are much smaller in columnar form, so they are serialized
as one Parquet value, a *bundle*. Spark distributes the blocks across tasks, and each task processes
one block at a time. Callers are responsible for keeping block sizes bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shelfmate.limits import Limits, task_count
from shelfmate.operators.skew import HotKeys, ColumnNames, as_list, is_small
from shelfmate.workers import export_package

BLOCK = "_block"
BUNDLE_SCHEMA = f"{BLOCK} int, sides array<binary>"

# Receives a block as one table per side, or None for a side with no rows in that block.
BlockMapper = Callable[..., Iterable[pa.RecordBatch]]
# Receives a partition's rows before bundling and yields the rows to shuffle.
PartitionMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Size of a block, and of a task's bundling buffer, as a multiple of the per-task row limit.
_TASKS_PER_BLOCK = 4
# Larger bundles compress no better, so a task need not buffer more rows than this per block.
_BUNDLE_ROWS = 16_384
# Name suffix that marks a delta-encoded column.
_DELTA_SUFFIX = " in steps"
_JOIN_TYPES = {"inner": "inner", "left": "left outer", "left_semi": "left semi"}
_PRIMITIVE_TYPES = (StringType, IntegerType, LongType, DoubleType, BooleanType)


def block_count(
    spark: SparkSession, rows: float, tasks_per_block: int = _TASKS_PER_BLOCK
) -> int:
    """Return the block count for ``rows`` rows, rounded up to full task waves to avoid idle cores."""
    min_blocks = max(
        1, math.ceil(rows / (tasks_per_block * Limits.of(spark).task_rows))
    )
    wave_size = min(spark.sparkContext.defaultParallelism, task_count(spark, rows))
    return wave_size * math.ceil(min_blocks / wave_size)


def block_id_for(keys: Sequence[Column | str], n_blocks: int) -> Column:
    """Hash ``keys`` to a block id, so that rows with equal keys are co-located."""
    return pmod(xxhash64(*keys), lit(n_blocks)).cast("int")


def pays_to_bundle(rows: DataFrame) -> bool:
    """Return whether the DataFrame is large and has only supported primitive columns."""
    return is_plain(rows) and not is_small(rows)


def fill_a_block(spark: SparkSession, n_rows: float) -> bool:
    """Return whether ``n_rows`` is large enough to benefit from bundling."""
    return n_rows > _TASKS_PER_BLOCK * Limits.of(spark).task_rows


def is_plain(rows: DataFrame) -> bool:
    """Return whether every column has a type that round-trips through a bundle unchanged."""
    return all(isinstance(field.dataType, _PRIMITIVE_TYPES) for field in rows.schema)


def has_arrow_compatible_keys(keys: ColumnNames, *sides: DataFrame) -> bool:
    """Return whether the join keys match in Arrow as they do in Spark.

    This requires primitive types other than double, and the same types on all sides.
    """
    first_types, *other_types = (
        [field.dataType for field in df.select(keys).schema] for df in sides
    )
    is_exact = is_plain(sides[0].select(keys)) and DoubleType() not in first_types
    return is_exact and all(types == first_types for types in other_types)


def cogroup_by_key(
    sides: Sequence[DataFrame],
    keys: ColumnNames,
    n_blocks: int,
    work: BlockMapper,
    schema: StructType | str,
) -> DataFrame:
    """Hash-partition all sides into blocks by ``keys`` and apply ``work`` to each block."""
    sides_with_block = [
        df.withColumn(BLOCK, block_id_for(as_list(keys), n_blocks)) for df in sides
    ]
    return cogroup_by_block(sides_with_block, n_blocks, work, schema)


def cogroup_by_block(
    sides: Sequence[DataFrame],
    n_blocks: int,
    work: BlockMapper,
    schema: StructType | str,
    before: PartitionMapper = iter,
) -> DataFrame:
    """Like :func:`cogroup_by_key`, for rows that already have a block id in the ``BLOCK`` column."""
    spark = sides[0].sparkSession
    export_package(spark)
    buffer_rows = min(
        _TASKS_PER_BLOCK * Limits.of(spark).task_rows, _BUNDLE_ROWS * n_blocks
    )
    bundle_dfs = (
        df.mapInArrow(
            partial(_build_bundles, side, len(sides), buffer_rows, before),
            BUNDLE_SCHEMA,
        )
        for side, df in enumerate(sides)
    )
    return map_blocks(reduce(DataFrame.union, bundle_dfs), n_blocks, work, schema)


def map_blocks(
    bundles_df: DataFrame, n_blocks: int, work: BlockMapper, schema: StructType | str
) -> DataFrame:
    """Shuffle rows built by :func:`make_bundle_row` and apply ``work`` to each block.

    Bundles are concatenated in the same order on every side, so the sides stay aligned.
    """
    spark = bundles_df.sparkSession
    n_tasks = min(n_blocks, task_count(spark, n_blocks * Limits.of(spark).task_rows))
    partitioned_df = bundles_df.repartitionById(n_tasks, BLOCK).sortWithinPartitions(
        BLOCK
    )
    return partitioned_df.mapInArrow(partial(_apply_per_block, work), schema)


def make_bundle_row(block_id: int, *sides: pa.Table | None) -> pa.RecordBatch:
    """Serialize one table per side into a single ``BUNDLE_SCHEMA`` row for ``block_id``."""
    payloads = [None if table is None else _to_bytes(table) for table in sides]
    columns = [
        pa.array([block_id], pa.int32()),
        pa.array([payloads], pa.list_(pa.binary())),
    ]
    return pa.record_batch(columns, [BLOCK, "sides"])


def bundled_join(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    n_rows: float,
    how: str = "inner",
    by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` with a bundled shuffle. Each key's rows must fit in one task.

    ``n_rows`` estimates the total row count. ``how`` is ``inner``, ``left`` or ``left_semi``. The
    columns of ``rows`` come first. Pass ``by`` to partition on only part of the join key, so that
    rows which compress well stay together.
    """
    right_fields = [] if how == "left_semi" else table.drop(*as_list(on)).schema.fields
    fields = (
        StructField(field.name, field.dataType)
        for field in (*rows.schema, *right_fields)
    )
    schema = StructType(list(fields))
    join_fn = partial(_join_block, as_list(on), how, table.limit(0).toArrow())
    return cogroup_by_key(
        [rows, table], by or on, block_count(rows.sparkSession, n_rows), join_fn, schema
    )


def bundled_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    materialized_df: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`shelfmate.operators.skew.lookup`, with a bundled shuffle when that is cheaper.

    ``rows`` is scanned for size and skew first, so it should be materialized. Alternatively, pass
    a ``materialized_df`` with the same keys to scan instead.
    """
    materialized_df = rows if materialized_df is None else materialized_df
    hot_keys = HotKeys(materialized_df, on)
    if not pays_to_bundle(materialized_df):
        return hot_keys.join(rows, table, how)
    n_rows = materialized_df.count() + table.count()
    joined_df = bundled_join(
        hot_keys.salt(rows), hot_keys.replicate(table), hot_keys.join_keys, n_rows, how
    )
    return joined_df.drop(*hot_keys.join_keys[len(as_list(on)) :])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _join_block(
    on: list[str],
    how: str,
    no_rows: pa.Table,
    rows: pa.Table | None,
    table: pa.Table | None,
) -> Iterator[pa.RecordBatch]:
    if rows is not None:
        table = no_rows if table is None else table
        yield from rows.join(
            table, on, join_type=_JOIN_TYPES[how], use_threads=False
        ).to_batches()


def _build_bundles(
    side: int,
    n_sides: int,
    at_once: int,
    before: PartitionMapper,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bundle rows by block, preserving their order because adjacent rows compress best."""
    for table in map(
        pa.Table.combine_chunks, coalesce_batches(before(batches), at_once)
    ):
        block_ids = table[BLOCK].to_numpy()
        order = np.argsort(
            block_ids.astype(np.min_scalar_type(block_ids.max())), kind="stable"
        )
        table = table.drop_columns(BLOCK).take(order)
        block_ids = block_ids[order]
        for start, stop in pairwise([*run_starts(block_ids), len(block_ids)]):
            chunk = table.slice(start, stop - start)
            yield make_bundle_row(
                block_ids[start],
                *(chunk if i == side else None for i in range(n_sides)),
            )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``at_once`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= at_once:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _apply_per_block(
    work: BlockMapper, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def deserialize_side(side: Iterable[bytes | None]) -> pa.Table | None:
        tables = [_from_bytes(payload) for payload in side if payload is not None]
        return pa.concat_tables(tables).combine_chunks() if tables else None

    bundles = (row for batch in batches for row in batch.to_pylist())
    for _, block_bundles in groupby(bundles, lambda row: row[BLOCK]):
        yield from work(
            *map(deserialize_side, zip(*(row["sides"] for row in block_bundles)))
        )


def _to_bytes(rows: pa.Table) -> bytes:
    columns, encodings = {}, {}
    for name, values in zip(rows.column_names, rows.columns):
        if pa.types.is_int64(values.type) and not values.null_count:
            deltas = np.diff(values.to_numpy(), prepend=0)
            if 4 * np.count_nonzero(deltas < 0) < np.count_nonzero(deltas):
                name, values = name + _DELTA_SUFFIX, deltas
            encodings[name] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_int32(values.type) or pa.types.is_float32(values.type):
            encodings[name] = "BYTE_STREAM_SPLIT"
        elif pa.types.is_string(values.type):
            encodings[name] = "DELTA_BYTE_ARRAY"
        columns[name] = values
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(columns),
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=[name for name in columns if name not in encodings],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _from_bytes(payload: bytes) -> pa.Table:
    table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
    columns = (
        np.cumsum(values.to_numpy()) if name.endswith(_DELTA_SUFFIX) else values
        for name, values in zip(table.column_names, table.columns)
    )
    return pa.table(
        list(columns), [name.removesuffix(_DELTA_SUFFIX) for name in table.column_names]
    )
