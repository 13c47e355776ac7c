"""Remapping of column values through lookup tables that are too large to broadcast.

A join would shuffle the rows once per column. Instead, rows stay together and in order, in bundles
of bounded size. Each bundle requests its distinct values from the lookup tables and receives only
the results, so even a hot key costs just one lookup per bundle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from shelfmate.limits import Limits
from shelfmate.operators.bundles import (
    BUNDLE_SCHEMA,
    block_count,
    make_bundle_row,
    coalesce_batches,
    map_blocks,
    run_starts,
)
from shelfmate.sources.scratch import materialize
from shelfmate.workers import export_package

# Bundle size, as a multiple of the per-task row limit.
_TASKS_PER_BUNDLE = 2
# The ``_about`` tag for data bundles. Lookup requests are tagged with their column's index.
_ROWS = -1
# Bundle ids start at the partition id and increase by this prime within a partition.
_STRIDE = 1_000_003
_BATCH_ROWS = 65_536


def remap_values(
    rows: DataFrame, tables: Mapping[str, DataFrame], n_rows: float
) -> DataFrame:
    """Remap each named column using its lookup table of distinct old values to new values.

    Old values must be strings or longs. Rows with a null or unmatched value are dropped. ``rows``
    is evaluated once, eagerly; ``n_rows`` is a row count estimate used only for partition sizing.
    """
    spark, names = rows.sparkSession, list(tables)
    export_package(spark)
    tables = {name: table.toDF("old", "new") for name, table in tables.items()}
    rows_per_bundle = _TASKS_PER_BUNDLE * Limits.of(spark).task_rows
    n_blocks = block_count(
        spark, n_rows + max(table.count() for table in tables.values())
    )
    build_requests = partial(_build_lookup_requests, names, n_blocks, rows_per_bundle)
    tagged_bundles = materialize(
        rows.mapInArrow(build_requests, f"{BUNDLE_SCHEMA}, _about int")
    )

    def select_bundles(number: int) -> DataFrame:
        return tagged_bundles.where(col("_about") == number).drop("_about")

    def resolve_column(number: int, table: DataFrame) -> DataFrame:
        entries = table.mapInArrow(
            partial(_entries, n_blocks, rows_per_bundle), BUNDLE_SCHEMA
        )
        resolve_block = partial(_resolve_lookup_requests, number, len(names))
        return map_blocks(
            select_bundles(number).union(entries),
            n_blocks,
            resolve_block,
            BUNDLE_SCHEMA,
        )

    new_types = {name: table.schema["new"].dataType for name, table in tables.items()}
    fields = [
        StructField(field.name, new_types.get(field.name, field.dataType))
        for field in rows.schema
    ]
    responses = map(resolve_column, range(len(names)), tables.values())
    bundles = reduce(DataFrame.union, responses, select_bundles(_ROWS))
    n_bundles = max(select_bundles(_ROWS).count(), 1)
    return map_blocks(bundles, n_bundles, partial(_swapped, names), StructType(fields))


def _build_lookup_requests(
    names: list[str], n_blocks: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bundles of dictionary-encoded rows and lookup requests for their distinct values."""

    def tag_bundle(number: int, bundle: pa.RecordBatch) -> pa.RecordBatch:
        return bundle.append_column("_about", pa.array([number], pa.int32()))

    for batch_index, rows in enumerate(coalesce_batches(batches, at_once)):
        bundle_id = TaskContext.get().partitionId() + batch_index * _STRIDE
        for column_index, name in enumerate(names):
            values = pc.unique(rows[name]).drop_null().sort()
            order, block_ranges = _argsort_by_block(values, n_blocks)
            values = values.take(order)
            indices = pc.index_in(rows[name], values)
            rows = rows.set_column(rows.column_names.index(name), name, indices)
            for block, start, end in block_ranges:
                request = {"old": values[start:end], "place": np.arange(start, end)}
                request["asker"] = np.full(end - start, bundle_id)
                yield tag_bundle(
                    column_index, make_bundle_row(block, pa.table(request), None)
                )
        yield tag_bundle(
            _ROWS, make_bundle_row(bundle_id, rows, *(None for _ in names))
        )


def _entries(
    n_blocks: int, at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, at_once):
        order, block_ranges = _argsort_by_block(table["old"].combine_chunks(), n_blocks)
        for block, start, end in block_ranges:
            yield make_bundle_row(block, None, table.take(order[start:end]))


def _resolve_lookup_requests(
    number: int, n_columns: int, asked: pa.Table | None, table: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    if asked is None or table is None:
        return
    new_values = table["new"].take(pc.index_in(asked["old"], table["old"]))
    responses = pa.table({"place": asked["place"], "new": new_values})
    bundle_ids = asked["asker"].to_numpy()
    for start, end in pairwise([*run_starts(bundle_ids), len(bundle_ids)]):
        payloads = [None] * n_columns
        payloads[number] = responses.slice(start, end - start)
        yield make_bundle_row(bundle_ids[start], None, *payloads)


def _swapped(
    names: list[str], rows: pa.Table, *answers: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    if any(response is None for response in answers):
        return
    for name, response in zip(names, answers):
        indices = pc.index_in(rows[name], response["place"].cast(pa.int32()))
        rows = rows.set_column(
            rows.column_names.index(name), name, response["new"].take(indices)
        )
    is_matched = reduce(pc.and_, (pc.is_valid(rows[name]) for name in names))
    yield from rows.filter(is_matched).to_batches(_BATCH_ROWS)


def _argsort_by_block(
    values: pa.Array, n_blocks: int
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Return indices that stably sort values by block, and each ``(block, start, end)`` range."""
    hashes = values.to_numpy(zero_copy_only=False)
    if not pa.types.is_integer(values.type):
        hashes = hash_array(hashes, categorize=False)
    blocks = (hashes % n_blocks).astype(np.min_scalar_type(n_blocks))
    order = np.argsort(blocks, kind="stable")
    blocks = blocks[order].astype(np.int64)
    ranges = pairwise([*run_starts(blocks), len(blocks)])
    return order, [(blocks[start], start, end) for start, end in ranges]
