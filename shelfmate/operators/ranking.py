"""Distributed ranking that avoids processing a whole group or table in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    from_json,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from shelfmate.operators.skew import ColumnNames, as_list, lookup
from shelfmate.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_PAGE_SIZE = 4096


def descending(*columns: Column | str) -> list[Column]:
    """Return a descending sort expression for each column."""
    return [desc(column) for column in columns]


def top_per_group(
    df: DataFrame,
    by: ColumnNames,
    order_by: Sequence[Column],
    n: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``output_col``.

    Filtering directly on ``row_number`` lets Spark limit each group to ``n`` rows before the
    shuffle, so a hot key shuffles only ``n`` rows per task. This applies for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_list(by)).orderBy(*order_by)
    )
    return df.withColumn(output_col, row_number).where(col(output_col) <= n)


def rank_all(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "rank"
) -> DataFrame:
    """Assign a global 1-based rank using ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row count of
    each partition is collected to the driver, to compute the partition offsets.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = from_json(
        lit(json.dumps(list(accumulate(sizes, initial=1)))), "array<bigint>"
    )
    return indexed.withColumn(
        output_col, offsets[partition_id] + col(output_col) % 2**_ROW_BITS
    )


def rank_in_groups(
    df: DataFrame, by: str, order_by: Sequence[Column | str], output_col: str = "rank"
) -> DataFrame:
    """Assign a 1-based rank within each group using ``order_by``. Groups may span partitions."""
    ranked = rank_all(df, [by, *order_by], output_col)
    offsets = ranked.groupBy(by).agg(F.min(output_col).alias("_start"))
    group_rank = col(output_col) - col("_start") + 1
    return lookup(ranked, offsets, by).select(*df.columns, group_rank.alias(output_col))


def explode_range(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row for every integer from 1 through ``stop``, which must be at least 1.

    The sequence is generated one page at a time to avoid building a single large array.
    """
    paged = df.withColumn("_page", explode(sequence(lit(1), stop, lit(_PAGE_SIZE))))
    page_values = sequence("_page", least(col("_page") + _PAGE_SIZE - 1, stop))
    return paged.withColumn(output_col, explode(page_values)).drop("_page")
