"""Incremental updates to item-item cosine similarity from new ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfmate.functions.numbers import saturating_pair_count
from shelfmate.operators.axis import ITEM
from shelfmate.operators.feed import dated_ratings
from shelfmate.operators.matrix import CELL_SCHEMA, merge_cells, to_cells
from shelfmate.operators.pairs import PAIR, aggregate_pairs, rename_for_side
from shelfmate.operators.product import sparse_product
from shelfmate.operators.similarity import moment_sums, to_similarity
from shelfmate.operators.skew import keep_keys
from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.streaming.job import StreamJob

_MOMENTS_SCHEMA = (
    "a string, b string, dot double, norm_a double, norm_b double, support bigint"
)


class StreamingItemCosine(StreamJob):
    """Incrementally updates book similarities with every rating from the feed.

    The table stores each pair's moment sums rather than its cosine. A batch adds the co-ratings
    among its own ratings and with the same users' earlier ratings. No other pair is recomputed.
    """

    row_id = "event_id"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.cells = self._log("cells", CELL_SCHEMA)
        self.moments = self._table("similarity", _MOMENTS_SCHEMA, PAIR)

    def start_from(self, cells: DataFrame) -> StreamingItemCosine:
        """Bootstrap the tables from historical ``cells``, unless they are already initialized."""
        with scratch_scope(self._spark):
            self.cells.append(0, cells)
            if self.moments.version < 0:
                self.moments.replace(
                    0, aggregate_pairs(self.cells.read(0), ITEM, moment_sums())
                )
        return self

    def result(self) -> DataFrame:
        return to_similarity(self.moments.read())

    def prepare(self, feed: DataFrame) -> DataFrame:
        return dated_ratings(feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        new_cells = to_cells(batch)
        user_history = keep_keys(self.cells.read(version - 1), batch.select("user_id"))
        deltas = materialize(
            _compute_moment_deltas(new_cells, materialize(merge_cells(user_history)))
        )
        self.cells.append(version, new_cells)
        self.moments.fold_in(version, deltas, _sum_moments)


def _sum_moments(moments: DataFrame) -> DataFrame:
    return moments.groupBy(PAIR).agg(
        *(F.sum(name).alias(name) for name in ("dot", "norm_a", "norm_b")),
        saturating_pair_count(col("support"), lit(1)).alias("support"),
    )


def _compute_moment_deltas(new_cells: DataFrame, old_cells: DataFrame) -> DataFrame:
    """Return up to two delta rows per pair ``a < b``: one for each book that has new ratings."""
    all_cells = new_cells.withColumn("is_old", lit(False)).unionByName(
        old_cells.withColumn("is_old", lit(True))
    )
    a = col("a")
    deltas = sparse_product(
        rename_for_side(new_cells, ITEM, "a"),
        rename_for_side(all_cells, ITEM, "b"),
        "user_id",
        row="a",
        column="b",
        aggregates=moment_sums(),
        where=lambda right: (a < right["b"]) | (right["is_old_b"] & (a != right["b"])),
    )

    def swap_if_reversed(name: str, opposite: str) -> Column:
        return when(a < col("b"), col(name)).otherwise(col(opposite))

    swaps = {"a": "b", "b": "a", "norm_a": "norm_b", "norm_b": "norm_a"}
    return deltas.withColumns(
        {name: swap_if_reversed(name, opposite) for name, opposite in swaps.items()}
    )
