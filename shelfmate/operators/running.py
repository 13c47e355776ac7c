"""Skew-resistant running aggregates that split large groups across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import count, desc, isnull, spark_partition_id

from shelfmate.limits import task_count
from shelfmate.operators.skew import HotKeys, ColumnNames, as_list
from shelfmate.sources.scratch import materialize

# An aggregate that can be applied to its own partial results, such as ``sum`` or ``max``.
Aggregate = Callable[[str], Column]


def aggregate_preceding(
    df: DataFrame,
    partition_by: ColumnNames,
    order_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Replace each named column with its aggregate over the preceding rows in the same group.

    The result is null for a group's first row. ``df`` should be materialized, and only
    interchangeable rows may tie in ``order_by``. If any key is hot, all rows are range-partitioned,
    and a carry-in row aggregating the group's earlier partitions is prepended to each later one.
    """
    partition_by = as_list(partition_by)

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window) for name, aggregate in aggregates.items()
        }

    if not HotKeys(df, partition_by):
        return df.withColumns(aggregate_over(_preceding_window(partition_by, order_by)))
    partitioned = df.repartitionByRange(
        task_count(df.sparkSession, df.count()), *partition_by, *order_by
    )
    with_range_id = materialize(partitioned.withColumn("_range", spark_partition_id()))
    earlier_ranges = _preceding_window(partition_by, ["_range"])
    carry_in_rows = (
        with_range_id.groupBy(*partition_by, "_range")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                **aggregate_over(earlier_ranges),
                "_opens": count("*").over(earlier_ranges) > 0,
            }
        )
        .where("_opens")
    )
    return (
        with_range_id.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                _preceding_window(
                    [*partition_by, "_range"], [desc("_opens"), *order_by]
                )
            )
        )
        .where(isnull("_opens"))
        .select(df.columns)
    )


def _preceding_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
