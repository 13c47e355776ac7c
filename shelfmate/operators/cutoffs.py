"""Prune paths to entries that provably cannot reach the top N, before aggregation.

A score is a weighted mean of the *levels* of its sources, such as a user's ratings, so it lies
between their minimum and maximum. Take any level of a row as its *threshold*:

* An entry with no source below the threshold scores at least the threshold. It is called *safe*.
* An entry with no source above the threshold scores at most the threshold.

Ties are broken by descending id, so an entry of the second kind cannot reach the top ``n`` if ``n``
safe entries have greater ids. Finding these takes one set difference of two id arrays, which is much
cheaper than aggregating and sorting their paths. An entry's paths are either all kept or all pruned,
and the top-N results are the same as without pruning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    col,
    collect_list,
    count,
    count_if,
    flatten,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from shelfmate.limits import Limits
from shelfmate.operators.tiling import Tiles

# A row's threshold is the highest level with this many paths per top-N entry at or above it. Fewer
# paths lie strictly above it, so each path is checked against only a short array.
_PATHS_PER_ENTRY = 4
# Collect a row only if its paths fit in this many full packs, as Spark buffers 128 rows at once.
_MAX_PACKS = 8


@dataclass(frozen=True)
class Cutoff:
    """Pruning rule for a product of weighted means when only the top ``n`` per row are needed.

    Attributes:
        column: id column of the right operand.
        level: the score an entry would have if a given left-side row were its only source.
        has_weight: true for a right-side row with a positive weight. Other rows may give their
            entry a score of 0, or exclude it.
    """

    n: int
    column: str
    level: Column
    has_weight: Column

    def pays(self, tiles: Tiles) -> bool:
        """Return whether the average source has enough paths to set a threshold on its own.

        With fewer paths, the pruning overhead outweighs the savings.
        """
        return (
            tiles.total_rows - tiles.used_right
            > _PATHS_PER_ENTRY * self.n * tiles.left_rows
        )

    def pack_figure(self) -> Column:
        """Count right-side rows without a positive weight. :meth:`mark` needs this for each pack."""
        return (count("*") - count_if(self.has_weight)).alias("_weightless")

    def mark(
        self, packs_df: DataFrame, row_cols: list[str], keys: list[str]
    ) -> DataFrame:
        """Annotate each pack with the row-level pruning columns that :meth:`admits` needs.

        ``packs_df`` must be partitioned by ``row_cols``, be unique by ``keys`` within a row, and hold
        its ids in the array ``column``. Packs of an oversized row are neither grouped nor pruned.
        """
        max_paths = _MAX_PACKS * Limits.of(packs_df.sparkSession).pack_rows
        is_oversized = (
            F.sum(size(self.column)).over(Window.partitionBy(*row_cols)) > max_paths
        )
        pack = struct(*packs_df.drop(*row_cols).columns, self.level.alias("_level"))
        return (
            packs_df.withColumn("_apart", when(is_oversized, xxhash64(*keys)))
            .groupBy(*row_cols, "_apart")
            .agg(collect_list(pack).alias("_packs"))
            .withColumn("_bar", when(isnull("_apart"), self._bar()))
            .withColumn("_above", self._ids(lambda level: level > col("_bar")))
            .withColumn("_last_safe", self._last_safe())
            .select(*row_cols, "_above", "_last_safe", inline("_packs"))
        )

    def admits(self) -> Column:
        """Return a filter that keeps the paths of marked packs whose entry may reach the top N."""
        entry_id = col(self.column)
        min_safe_id = col("_last_safe")
        return (
            min_safe_id.isNull()
            | (entry_id >= min_safe_id)
            | array_contains("_above", entry_id)
        )

    def _bar(self) -> Column:
        def summarize_pack(pack: Column) -> Column:
            return struct(
                pack["_level"].alias("level"), size(pack[self.column]).alias("paths")
            )

        def accumulate_paths(acc: Column, summary: Column) -> Column:
            updated = summary.withField("paths", acc["paths"] + summary["paths"])
            return when(acc["paths"] < _PATHS_PER_ENTRY * self.n, updated).otherwise(
                acc
            )

        summaries = sort_array(transform("_packs", summarize_pack), asc=False)
        initial = struct(lit(None).cast("double").alias("level"), lit(0).alias("paths"))
        return aggregate(summaries, initial, accumulate_paths)["level"]

    def _last_safe(self) -> Column:
        """Return an id with at least ``n`` safe entries at or above it, or null.

        Each zero-weight path may invalidate one entry, so one extra entry is counted for each. Such
        an entry's score of 0 would exceed a negative threshold, so those cannot be used for pruning.
        """
        threshold = col("_bar")
        high_ids = self._ids(lambda level: level >= threshold)
        low_ids = self._ids(lambda level: level < threshold)
        zero_weight_counts = self._packs(lambda level: level >= threshold)[
            "_weightless"
        ]
        rank = aggregate(
            zero_weight_counts, lit(self.n), lambda acc, x: acc + x.cast("int")
        )
        return when(
            threshold >= 0,
            try_element_at(sort_array(array_except(high_ids, low_ids)), -rank),
        )

    def _ids(self, predicate: Callable[[Column], Column]) -> Column:
        return flatten(self._packs(predicate)[self.column])

    def _packs(self, predicate: Callable[[Column], Column]) -> Column:
        return F.filter("_packs", lambda pack: predicate(pack["_level"]))
