"""Pairs of books that share a user, or of users who share a book.

A *co-rating* of two books is a pair of ratings, one for each book, by the same user, and likewise
for two users. The shared user or book is the join key. Pair ids are in columns ``a`` and ``b``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, desc, lead, lit, to_json

from shelfmate.concurrency import run_concurrently
from shelfmate.functions.numbers import saturating_pair_count
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.matrix import filter_min_ratings, to_rating_counts
from shelfmate.operators.product import aggregate_paths
from shelfmate.operators.ranking import top_per_group
from shelfmate.operators.reshaping import explode_records, collect_sorted_list
from shelfmate.operators.skew import (
    HotKeys,
    drop_keys,
    fits_broadcast,
    keep_keys,
    lookup_small,
)
from shelfmate.operators.tiling import Tiles, cut_into_tiles, hub_threshold, tiled_join
from shelfmate.sources.scratch import materialize, materialize_all

PAIR = ["a", "b"]

# Maximum number of hubs (hot join keys) excluded from the self-join. The rest are joined in tiles.
_MAX_AVOIDED_HUBS = 16
# Approximate cost, in regular pairs, to find, materialize and look up a pair that shares two hubs.
_OVERLAP_COST = 8


def rename_for_side(entries: DataFrame, axis: Axis, side: str) -> DataFrame:
    """Rename the id column to ``side`` and suffix the value columns with it."""
    value_renames = {
        name: f"{name}_{side}" for name in entries.columns if name not in CELL_KEYS
    }
    return entries.withColumnsRenamed({axis.column: side, **value_renames})


def aggregate_pairs(
    entries: DataFrame,
    axis: Axis,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    min_shared: int = 1,
    is_decisive: Column | None = None,
) -> DataFrame:
    """Aggregate each pair ``a < b`` over its shared join keys, without collecting them.

    ``entries`` has both id columns and any value columns. A value column ``v`` is available as
    ``v_a`` and ``v_b`` in ``aggregates`` and in the additional grouping columns ``by``.

    Args:
        min_shared: pairs that share fewer join keys may be omitted. Every other pair shares a key
            outside the ``min_shared - 1`` largest, so these hubs can be excluded from the
            self-join and looked up for the pairs found without them.
        is_decisive: predicate on entries. A pair is kept regardless of ``min_shared`` if both of
            its entries for a shared key satisfy it.
    """
    tiles = pair_tiles(entries, axis)
    if min_shared > 1 and tiles.one_hub_dominates:
        paths = _paths_excluding_hub_only_pairs(
            entries, axis, min_shared - 1, is_decisive
        )
        return paths.groupBy(*PAIR, *by).agg(*aggregates)
    return aggregate_pair_tiles(tiles, aggregates, by)


def pair_tiles(entries: DataFrame, axis: Axis) -> Tiles:
    """Compute the tiles and size statistics for the self-join of ``entries``."""
    left, right = (rename_for_side(entries, axis, side) for side in PAIR)
    return cut_into_tiles(left, right, axis.other, are_stored=True)


def recoded_pair_tiles(tiles: Tiles, entries: DataFrame, axis: Axis) -> Tiles:
    """Return :func:`pair_tiles` for the re-encoded entries of ``tiles``, reusing statistics if possible."""
    if tiles.keys != [axis.other]:
        return pair_tiles(entries, axis)
    left, right = (rename_for_side(entries, axis, side) for side in PAIR)
    return replace(tiles, left=left, right=right)


def aggregate_pair_tiles(
    tiles: Tiles, aggregates: Sequence[Column], by: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute :func:`aggregate_pairs` for all pairs from precomputed tiles."""
    return aggregate_paths(
        tiles,
        row="a",
        column=["b", *by],
        aggregates=aggregates,
        where=lambda right: col("a") < right["b"],
    )


def aggregate_wanted_pairs(
    entries: DataFrame,
    axis: Axis,
    candidates: DataFrame,
    aggregates: Sequence[Column],
    by: Sequence[str | Column] = (),
) -> DataFrame:
    """Compute :func:`aggregate_pairs` for only the pairs ``a < b`` in the materialized ``candidates``.

    Each side is prefiltered to its candidate ids, so a join key with no rows left on one side
    produces no pairs. Non-candidate pairs are dropped before aggregation. When hubs dominate, all
    of them are excluded from the self-join and looked up for the candidate pairs instead.
    """
    candidates = candidates.select(PAIR)

    def prefilter_side(side: str) -> DataFrame:
        return materialize(
            keep_keys(rename_for_side(entries, axis, side), candidates.select(side))
        )

    jobs = [
        partial(fits_broadcast, candidates),
        *(partial(prefilter_side, side) for side in PAIR),
    ]
    can_broadcast, *sides = run_concurrently(entries.sparkSession, *jobs)

    def filter_to_candidates(paths: DataFrame) -> DataFrame:
        """Keep candidate paths. Only hot ids need salting, as ``a``'s row count bounds a pair's paths."""
        paths = paths.where(col("a") < col("b"))
        if can_broadcast:
            return paths.join(broadcast(candidates), PAIR, "left_semi")
        if HotKeys(sides[0], "a"):
            return keep_keys(paths, candidates)
        return paths.join(candidates.distinct().hint("merge"), PAIR, "left_semi")

    tiles = cut_into_tiles(*sides, axis.other)
    if tiles.hubs_dominate:
        hubs, candidates = materialize_all(
            _find_hubs(entries, axis).select(axis.other), candidates.distinct()
        )
        non_hub_paths = tiled_join(
            *(drop_keys(side, hubs) for side in sides), axis.other
        )
        hub_paths = lookup_paths(
            candidates, materialize(keep_keys(entries, hubs)), axis
        )
        paths = filter_to_candidates(non_hub_paths).unionByName(hub_paths)
    else:
        paths = filter_to_candidates(tiles.join())
    return paths.groupBy(*PAIR, *by).agg(*aggregates)


def all_paths(entries: DataFrame, axis: Axis) -> DataFrame:
    """Self-join ``entries`` to produce one row per pair ``a < b`` and shared join key."""
    sides = (rename_for_side(entries, axis, side) for side in PAIR)
    return tiled_join(*sides, axis.other).where(col("a") < col("b"))


def lookup_paths(pairs: DataFrame, hub_entries: DataFrame, axis: Axis) -> DataFrame:
    """Look up the :func:`all_paths` rows for the distinct ``pairs`` in the entries of a few hubs."""
    with_a = lookup_small(pairs, rename_for_side(hub_entries, axis, "a"), "a")
    return lookup_small(
        with_a, rename_for_side(hub_entries, axis, "b"), ["b", axis.other]
    )


def largest_groups(entries: DataFrame, axis: Axis, n: int) -> DataFrame:
    """Return the ``n`` join keys that produce the most pairs: users for book pairs, and vice versa."""
    sizes = entries.groupBy(axis.other).count()
    return materialize(sizes.orderBy(desc("count")).limit(n).select(axis.other))


def find_skippable_hubs(
    entries: DataFrame, axis: Axis, tiles: Tiles
) -> DataFrame | None:
    """Return the few hubs worth excluding from the self-join, or None if there are none.

    ``tiles`` comes from :func:`pair_tiles`. Pairs that share two hubs must still be generated, so
    if the hubs overlap heavily, only a single dominant hub is selected.
    """
    if tiles.hubs_dominate and tiles.hub_output > tiles.largest_output:
        largest_hubs = (
            _find_hubs(entries, axis).orderBy(desc("output")).limit(_MAX_AVOIDED_HUBS)
        )
        hubs = materialize(largest_hubs.select(axis.other))
        hub_entries = materialize(keep_keys(entries.select(CELL_KEYS), hubs))
        overlap_size = _total_self_join_size(
            _to_hub_pair_entries(hub_entries, axis), axis
        )
        net_savings = (
            _total_self_join_size(hub_entries, axis) - _OVERLAP_COST * overlap_size
        )
        if net_savings > tiles.largest_output and tiles.is_dominant(net_savings):
            return hubs
    return largest_groups(entries, axis, 1) if tiles.one_hub_dominates else None


def pairs_in_two_hubs(hub_entries: DataFrame, axis: Axis) -> DataFrame:
    """Return the distinct pairs ``a < b`` that share at least two of the few hubs in ``hub_entries``."""
    return (
        all_paths(materialize(_to_hub_pair_entries(hub_entries, axis)), axis)
        .select(PAIR)
        .distinct()
    )


def coratings(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Count the co-ratings per pair and distinct ``(rating_a, rating_b)`` as ``times``."""
    corating_count = saturating_pair_count(col("times_a"), col("times_b")).alias(
        "times"
    )
    rating_counts = materialize(to_rating_counts(ratings))
    return aggregate_pairs(
        rating_counts, axis, [corating_count], by=["rating_a", "rating_b"]
    )


def corating_vectors(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Collect each pair's distinct co-ratings into a sorted array, with their total ``support``."""
    return (
        coratings(ratings, axis)
        .groupBy(PAIR)
        .agg(
            saturating_pair_count(col("times"), lit(1)).alias("support"),
            collect_sorted_list("rating_a", "rating_b", "times").alias("coratings"),
        )
    )


def first_pairs(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Pair the first two ratings by ``seq`` of each user (book pairs) or book (user pairs).

    Pairs are ordered, with ``a`` from the earlier row. A repeated rating gives ``a = b``.
    """
    projected = ratings.select(*CELL_KEYS, "rating", "seq")
    window = Window.partitionBy(axis.other).orderBy("rank")
    return (
        top_per_group(projected, axis.other, [col("seq")], 2)
        .select(
            axis.other,
            col(axis.column).alias("a"),
            lead(axis.column).over(window).alias("b"),
            col("rating").alias("rating_a"),
            lead("rating").over(window).alias("rating_b"),
        )
        .where(col("b").isNotNull())
    )


def overlaps(links: DataFrame, axis: Axis, min_shared: int) -> DataFrame:
    """Return both directions of each pair that shares at least ``min_shared`` join keys.

    Columns: ``src``, ``dst``, their join key counts ``src_size`` and ``dst_size``, and
    ``n_shared``. Ids with too few keys to qualify are filtered out before the self-join.
    """
    eligible = materialize(filter_min_ratings(links, axis, min_shared))
    size_cols = [f"group_size_{side}" for side in PAIR]
    pairs = aggregate_pairs(
        eligible, axis, [count("*").alias("n_shared")], size_cols, min_shared
    )
    edges = explode_records(
        {
            "src": src,
            "dst": dst,
            "src_size": f"group_size_{src}",
            "dst_size": f"group_size_{dst}",
        }
        for src, dst in (PAIR, PAIR[::-1])
    )
    return pairs.where(col("n_shared") >= min_shared).select(edges, "n_shared")


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert each pair to one ``(src, dst)`` edge per direction, keeping its other columns."""
    edges = explode_records([{"src": "a", "dst": "b"}, {"src": "b", "dst": "a"}])
    return pairs.select(edges, *pairs.drop(*PAIR).columns)


def rename_pair_columns(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Rename ``a`` and ``b`` for display, for example to ``item_a`` and ``item_b``."""
    return pairs.withColumnsRenamed({side: f"{axis.name}_{side}" for side in PAIR})


def _self_join_sizes(entries: DataFrame, axis: Axis) -> DataFrame:
    """Return the self-join row count for each join key as ``output``."""
    return entries.groupBy(axis.other).agg(F.pow(count("*"), 2).alias("output"))


def _total_self_join_size(entries: DataFrame, axis: Axis) -> float:
    return _self_join_sizes(entries, axis).agg(F.sum("output")).first()[0] or 0.0


def _find_hubs(entries: DataFrame, axis: Axis) -> DataFrame:
    return _self_join_sizes(entries, axis).where(
        col("output") > hub_threshold(entries.sparkSession)
    )


def _to_hub_pair_entries(hub_entries: DataFrame, axis: Axis) -> DataFrame:
    """Return one entry per id and pair of its hubs, using the hub pair as a composite join key."""
    left, right = (
        hub_entries.select(axis.column, col(axis.other).alias(side)) for side in PAIR
    )
    hub_pairs = left.join(right, axis.column).where(col("a") < col("b"))
    return hub_pairs.select(axis.column, to_json(array(*PAIR)).alias(axis.other))


def _paths_excluding_hub_only_pairs(
    entries: DataFrame, axis: Axis, n_hubs: int, is_decisive: Column | None
) -> DataFrame:
    """Return one row per pair and shared join key, skipping hub-only pairs unless ``is_decisive``."""
    hubs = largest_groups(entries, axis, n_hubs)
    hub_entries = materialize(keep_keys(entries, hubs))
    join_input = drop_keys(entries, hubs)
    if is_decisive is not None:
        join_input = join_input.union(hub_entries.where(is_decisive))
    paths = materialize(all_paths(join_input, axis))
    hub_paths = lookup_paths(paths.select(PAIR).distinct(), hub_entries, axis)
    return drop_keys(paths, hubs).unionByName(hub_paths)
