"""Many-to-many joins, split into tiles of bounded output size.

A key with ``l`` rows on one side and ``r`` on the other yields ``l * r`` rows. Spark balances
joins by input size, so it misses this skew. This module measures each key's output first, salts
both sides of a hot key, and joins each pair of salts (a tile) independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from shelfmate.limits import Limits, task_count
from shelfmate.operators.bundles import (
    bundled_join,
    has_arrow_compatible_keys,
    is_plain,
    pays_to_bundle,
)
from shelfmate.operators.skew import (
    ColumnNames,
    as_list,
    should_prefilter,
    explode_salts,
    is_small,
    keep_keys,
    key_hash,
    lookup_small,
    assign_salt,
)
from shelfmate.operators.totals import counts, aggregate_by_key
from shelfmate.sources.scratch import materialize

_HASH = "_tiled_key"
_LEFT_PART = "_left_part"
_RIGHT_PART = "_right_part"
_ROW_COUNT_COLUMNS = ["left_rows", "right_rows"]

# A key is a hub if its join output exceeds this many full tiles.
_HUB_TILES = 16
_DOMINANT_SHARE = 1 / 3
# Approximate size of a left-side row's ids. Inputs small enough to broadcast aren't worth bundling.
_SOURCE_BYTES = 32


@dataclass(frozen=True)
class Tiles:
    """Both sides of an inner join, with ``keys`` that identify a tile.

    Attributes:
        total_rows: total input and output row count of the join.
        largest_output: output row count of the largest key.
        hub_output: output row count of all hub keys.
        left_rows: row count of the left side.
        right_rows: row count of the right side.
        used_right: number of right-side rows with a match.
        longest_right: maximum number of matches for one left-side row.
    """

    left: DataFrame
    right: DataFrame
    keys: list[str]
    total_rows: float
    largest_output: float
    hub_output: float
    left_rows: float
    right_rows: float
    used_right: float
    longest_right: float

    @property
    def n_tasks(self) -> int:
        """Number of tasks needed for the join."""
        return task_count(self.left.sparkSession, self.total_rows)

    @property
    def hubs_dominate(self) -> bool:
        """Whether hubs cause so much of the work that avoiding them may be cheaper than salting."""
        return self.is_dominant(self.hub_output)

    @property
    def one_hub_dominates(self) -> bool:
        """Whether the largest hub alone dominates the join."""
        return self.hubs_dominate and self.is_dominant(self.largest_output)

    def is_dominant(self, n_rows: float) -> bool:
        """Return whether ``n_rows`` is a dominant share of the join's total rows."""
        return n_rows > _DOMINANT_SHARE * self.total_rows

    def place(self, side: DataFrame) -> DataFrame:
        """Repartition one side by tile."""
        return side.repartition(self.n_tasks, *self.keys)

    def join(self) -> DataFrame:
        """Sort-merge join the two sides and drop the salt columns."""
        joined = self.place(self.left).join(
            self.place(self.right).hint("merge"), self.keys
        )
        return joined.drop(_LEFT_PART, _RIGHT_PART)

    def join_part(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Like :meth:`join`, for a subset of each side. Large joins are shuffled in bundles."""
        subset = replace(self, left=left, right=right)
        if not (
            pays_to_bundle(self.right) and is_plain(left) and subset._has_plain_keys
        ):
            return subset.join()
        max_fanout = min(self.longest_right, Limits.of(left.sparkSession).pack_rows)
        n_rows = min(self.total_rows, left.count() * (1 + max_fanout))
        return bundled_join(left, right, self.keys, n_rows).drop(
            _LEFT_PART, _RIGHT_PART
        )

    def widths(self, columns: Sequence[str]) -> DataFrame:
        """Return ``columns`` of each matched left-side row, with its match count as ``_width``.

        As when sizing the join, the right side is counted in bundles unless it is the larger one.
        """
        sources = self.left.select(*dict.fromkeys([*columns, *self.keys]))
        n_bundled = self.right_rows if self.right_rows <= self.left_rows else 0
        match_counts = counts(self.right, self.keys, "_width", n_bundled)
        fits_broadcast = (
            _SOURCE_BYTES * self.left_rows
            <= Limits.of(sources.sparkSession).broadcast_bytes
        )
        if fits_broadcast or not (is_plain(sources) and self._has_plain_keys):
            return sources.join(match_counts, self.keys)
        return bundled_join(sources, match_counts, self.keys, self.left_rows)

    @property
    def _has_plain_keys(self) -> bool:
        return has_arrow_compatible_keys(self.keys, self.left, self.right)


def hub_threshold(spark: SparkSession) -> int:
    """Return the output row count above which a join key is a hub."""
    return _HUB_TILES * Limits.of(spark).hot_key_rows


def tiled_join(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Inner join two DataFrames, handling hot keys on either or both sides."""
    return cut_into_tiles(left, right, on).join()


def cut_into_tiles(
    left: DataFrame, right: DataFrame, on: ColumnNames, are_stored: bool = False
) -> Tiles:
    """Compute join statistics and salt the keys that are too large for one task.

    ``are_stored`` means both sides are materialized and cheap to count, in which case the keys of
    large inputs are counted in bundles.
    """
    if should_prefilter(right, left):
        right = keep_keys(right, left.select(on))
        are_stored = False
    sizes = _key_sizes(left, right, on, are_stored)
    is_split = greatest(_LEFT_PART, _RIGHT_PART) > 1
    if not (is_small(left) or is_small(right)):
        sizes = materialize(sizes.withColumn(_HASH, when(is_split, col(_HASH))))
    output_rows = col("left_rows") * col("right_rows")
    matched_right = when(col("left_rows") > 0, col("right_rows"))
    is_hub = output_rows > hub_threshold(left.sparkSession)
    metrics = {
        "total_rows": F.sum(col("left_rows") + col("right_rows") + output_rows),
        "largest_output": F.max(output_rows),
        "hub_output": F.sum(when(is_hub, output_rows)),
        "left_rows": F.sum("left_rows"),
        "right_rows": F.sum("right_rows"),
        "used_right": F.sum(matched_right),
        "longest_right": F.max(matched_right),
    }
    summary = sizes.agg(bool_or(is_split), *map(zeroifnull, metrics.values()))
    any_split, *values = summary.first()
    keys = as_list(on)
    if any_split:
        max_salts = (F.max(name).alias(name) for name in (_LEFT_PART, _RIGHT_PART))
        salt_counts = materialize(sizes.where(is_split).groupBy(_HASH).agg(*max_salts))
        left = _assign_tiles(
            left, on, salt_counts, own=_LEFT_PART, opposite=_RIGHT_PART
        )
        right = _assign_tiles(
            right, on, salt_counts, own=_RIGHT_PART, opposite=_LEFT_PART
        )
        keys += [_LEFT_PART, _RIGHT_PART]
    return Tiles(left, right, keys, **dict(zip(metrics, values)))


def _key_counts(left: DataFrame, right: DataFrame, are_stored: bool) -> DataFrame:
    """Return each key's hash, ``left_rows`` and ``right_rows``, given both sides' key columns.

    Sorted keys compress well and hashes don't, so the bundled path groups by the keys themselves.
    Its result may therefore contain duplicate hashes.
    """
    on, one = left.columns, lit(1).cast("long")

    def sum_counts(sides: list[DataFrame], keys: ColumnNames, n_rows: int) -> DataFrame:
        combined = (
            sides[0]
            .unionByName(sides[1], allowMissingColumns=True)
            .fillna(0, _ROW_COUNT_COLUMNS)
        )
        return aggregate_by_key(
            combined, keys, dict.fromkeys(_ROW_COUNT_COLUMNS, "sum"), n_rows
        )

    sides = dict(zip(_ROW_COUNT_COLUMNS, (left, right)))
    if all(map(is_small, sides.values())) or not (
        are_stored and has_arrow_compatible_keys(on, left, right)
    ):
        hashed = [
            sides[name].select(key_hash(on).alias(_HASH), one.alias(name))
            for name in sides
        ]
        return sum_counts(hashed, _HASH, 0)
    if left.sameSemantics(right):
        left_counts = counts(left, on, "left_rows", left.count())
        return left_counts.withColumns(
            {"right_rows": col("left_rows"), _HASH: key_hash(on)}
        )
    sizes = {name: df.count() for name, df in sides.items()}
    smaller, larger = sorted(sizes, key=sizes.get)
    # The larger side has many rows per key, so aggregating in Spark beats sending them to Python.
    partial_counts = [
        sides[smaller].withColumn(smaller, one),
        counts(sides[larger], on, larger, 0),
    ]
    return sum_counts(partial_counts, on, sum(sizes.values())).withColumn(
        _HASH, key_hash(on)
    )


def _key_sizes(
    left: DataFrame, right: DataFrame, on: ColumnNames, are_stored: bool
) -> DataFrame:
    """Return each key's row count and required number of salts on each side."""
    limits = Limits.of(left.sparkSession)

    def count_salts(n_rows: Column, limit: int) -> Column:
        return greatest(ceil(n_rows / limit), lit(1)).cast("int")

    sizes = (col(name).cast("double") for name in _ROW_COUNT_COLUMNS)
    tile_width = least(greatest("right_rows", lit(1)), lit(limits.pack_rows))
    return (
        _key_counts(left.select(on), right.select(on), are_stored)
        .select(_HASH, *sizes)
        .withColumns(
            {
                _LEFT_PART: count_salts(
                    col("left_rows") * tile_width, limits.hot_key_rows
                ),
                _RIGHT_PART: count_salts(col("right_rows"), limits.pack_rows),
            }
        )
    )


def _assign_tiles(
    side: DataFrame, on: ColumnNames, salt_counts: DataFrame, own: str, opposite: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every opposite-side salt."""
    with_salt_counts = lookup_small(
        side.withColumn(_HASH, key_hash(on)), salt_counts, _HASH, "left"
    )
    return with_salt_counts.fillna(1, [own, opposite]).select(
        *side.columns,
        assign_salt(side, col(own)).alias(own),
        explode_salts(col(opposite)).alias(opposite),
    )
