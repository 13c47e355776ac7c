"""Helpers for reshaping data between flat rows, nested arrays and summary reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    floor,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shelfmate.limits import task_count
from shelfmate.operators.ranking import rank_in_groups
from shelfmate.operators.skew import HotKeys, is_small
from shelfmate.sources.scratch import materialize

# Number of entries per record, sized for a key-value store.
PAGE_SIZE = 128


def union_with_label(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a ``label_col`` column that identifies each row's source."""
    labelled = (
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator column that explodes each row into one row per record, in a single scan."""

    def to_struct(record: Mapping[str, Column | str]) -> Column:
        values = (
            col(value) if isinstance(value, str) else value for value in record.values()
        )
        return struct(*(value.alias(name) for name, value in zip(record, values)))

    return inline(array(*map(to_struct, records)))


def report(df: DataFrame, aggregates_by_row: Sequence[Sequence[Column]]) -> DataFrame:
    """Compute one row per list of named aggregates in a single pass, even if the input is empty."""
    summary = array(*(struct(*aggregates) for aggregates in aggregates_by_row))
    return df.agg(summary.alias("lines")).select(inline("lines"))


def group_with_pagination(
    df: DataFrame, by: str, order_by: Sequence[Column | str], page_size: int | None
) -> GroupedData:
    """Group rows for nesting by key, or by key and ``page`` if ``page_size`` is set.

    Without pagination, a record holds its entire group. Pages are numbered from 0 following
    ``order_by``, and all but a key's last hold exactly ``page_size`` rows. Use pagination when a key
    may have too many rows for one task.
    """
    if page_size is None:
        return df.groupBy(by)
    page = floor((col("_place") - 1) / page_size).cast("int").alias("page")
    df = materialize(df)
    if is_small(df) or HotKeys(df, by):
        return rank_in_groups(df, by, order_by, "_place").groupBy(by, page)
    # Every group fits in one task, so the window and the aggregation can share a single shuffle.
    partitioned = df.repartition(task_count(df.sparkSession, df.count()), by)
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order_by))
    return (
        partitioned.withColumn("_place", row_number)
        .where(col(by).isNotNull())
        .groupBy(by, page)
    )


def collect_sorted_list(*fields: Column | str, descending: bool = False) -> Column:
    """Aggregate a group into an array of structs, sorted by ``fields`` in the given order."""
    return sort_array(collect_list(struct(*fields)), asc=not descending)


def unnest(df: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per struct, with its 1-based position as ``rank``."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(*other_cols, posexplode(array_col).alias("position", "entry"))
    return exploded.select(*other_cols, "entry.*", (col("position") + 1).alias("rank"))
