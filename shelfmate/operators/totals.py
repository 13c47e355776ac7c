"""Sum and max aggregations for tables whose keys rarely repeat within a partition.

Spark's partial aggregation becomes less effective as the partition count grows, until it shuffles
nearly every input row. This module sorts partial results by key and shuffles them in bundles, at a
few bytes each. Hot keys are pre-aggregated before the shuffle, so they can't overload a block.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfmate.limits import Limits
from shelfmate.operators.bundles import (
    BLOCK,
    block_count,
    block_id_for,
    fill_a_block,
    coalesce_batches,
    has_arrow_compatible_keys,
    cogroup_by_block,
    is_plain,
)
from shelfmate.operators.skew import ColumnNames, as_list, is_small

_AGG_FUNCTIONS = {"sum": F.sum, "max": F.max}
# Rows per map-side aggregation, as a multiple of the per-task row limit.
_TASKS_PER_AGGREGATION = 4
_BATCH_ROWS = 65_536


def count_if_large(rows: DataFrame) -> int:
    """Return ``n_rows`` for :func:`aggregate_by_key`. Small tables return 0 without a scan."""
    return 0 if is_small(rows) else rows.count()


def aggregate_by_key(
    rows: DataFrame, keys: ColumnNames, folds: Mapping[str, str], n_rows: float
) -> DataFrame:
    """Return one row per key, with the ``sum`` or ``max`` of each column in ``folds``.

    ``sum`` supports longs and doubles; ``max`` supports longs. ``n_rows`` is a row count estimate
    used only for sizing. Inputs too small to benefit from bundling use Spark's native aggregation.
    """
    spark, keys = rows.sparkSession, as_list(keys)
    rows = rows.select(*keys, *folds)
    task_rows = Limits.of(spark).task_rows
    agg_exprs = [_AGG_FUNCTIONS[agg](name).alias(name) for name, agg in folds.items()]
    grouped = rows.groupBy(keys).agg(*agg_exprs) if folds else rows.distinct()
    if not (
        fill_a_block(spark, n_rows)
        and is_plain(rows)
        and has_arrow_compatible_keys(keys, rows)
    ):
        return grouped
    n_blocks = block_count(spark, n_rows)
    with_block_id = rows.withColumn(BLOCK, block_id_for(keys, n_blocks))
    partial_agg = partial(
        _partial_aggregate,
        [*keys, BLOCK],
        dict(folds),
        _TASKS_PER_AGGREGATION * task_rows,
    )
    final_agg = partial(_aggregate_table, keys, dict(folds))
    return cogroup_by_block(
        [with_block_id], n_blocks, final_agg, grouped.schema.toNullable(), partial_agg
    )


def counts(rows: DataFrame, keys: ColumnNames, name: str, n_rows: float) -> DataFrame:
    """Count the rows per key into the column ``name``, using :func:`aggregate_by_key`."""
    return aggregate_by_key(
        rows.withColumn(name, lit(1).cast("long")), keys, {name: "sum"}, n_rows
    )


def _partial_aggregate(
    keys: list[str],
    folds: dict[str, str],
    at_once: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in coalesce_batches(batches, at_once):
        yield from _aggregate_table(keys, folds, rows)


def _aggregate_table(
    keys: list[str], folds: dict[str, str], rows: pa.Table
) -> list[pa.RecordBatch]:
    aggregated = rows.group_by(keys, use_threads=False).aggregate(list(folds.items()))
    selected = aggregated.select(
        [*keys, *(f"{name}_{agg}" for name, agg in folds.items())]
    )
    return (
        selected.rename_columns([*keys, *folds])
        .sort_by(keys[0])
        .to_batches(_BATCH_ROWS)
    )
