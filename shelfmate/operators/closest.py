"""Exact nearest-neighbour candidates without self-joining high-degree profiles (hubs).

When two ids share only a single hub, their cosine similarity is the product of one *factor* per id.
All members of a hub therefore rank their hub-only neighbours in the same order, and each needs only
a prefix of that ranking: long enough to hold ``k`` ids besides its other neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    signum,
    struct,
    zeroifnull,
)

from shelfmate.functions.numbers import rounded
from shelfmate.operators.axis import Axis
from shelfmate.operators.pairs import (
    PAIR,
    aggregate_pair_tiles,
    all_paths,
    find_skippable_hubs,
    to_bidirectional_edges,
    lookup_paths,
    pair_tiles,
    pairs_in_two_hubs,
)
from shelfmate.operators.ranking import descending, rank_in_groups
from shelfmate.operators.similarity import cosine_from_moments, hub_factor, moment_sums
from shelfmate.operators.skew import drop_keys, keep_keys, lookup_small
from shelfmate.operators.tiling import tiled_join
from shelfmate.sources.scratch import materialize

# Factors that agree to this many decimal places differ only by floating-point error.
_FACTOR_DECIMALS = 13


def top_k_cosine_candidates(
    cells_df: DataFrame, axis: Axis, k: int, by_support: bool = False
) -> DataFrame:
    """Return candidate pairs that include each id's ``k`` nearest neighbours.

    Each pair has ``similarity``, ``support`` and ``n_shared``. The guarantee holds for any ranking
    of positive cosines that orders pairs with one shared profile by rounded cosine, then by support
    if ``by_support``, then by descending id. The ranking may also exclude pairs with a support of 1.
    """
    agg_exprs = [*moment_sums(), count("*").alias("n_shared")]
    tiles = pair_tiles(cells_df, axis)
    hub_keys = find_skippable_hubs(cells_df, axis, tiles)
    if hub_keys is not None:
        hubs_df = materialize(keep_keys(cells_df, hub_keys))
        paths_df = materialize(all_paths(drop_keys(cells_df, hub_keys), axis))
        known_pairs_df = materialize(
            paths_df.select(PAIR).union(pairs_in_two_hubs(hubs_df, axis)).distinct()
        )
        tiebreaker = struct(*(["n"] if by_support else []), axis.column)
        pairs_df = known_pairs_df.union(
            _hub_candidate_pairs(hubs_df, axis, known_pairs_df, k, tiebreaker)
        ).distinct()
        paths_df = paths_df.unionByName(
            lookup_paths(materialize(pairs_df), hubs_df, axis)
        )
        moments_df = paths_df.groupBy(PAIR).agg(*agg_exprs)
    else:
        moments_df = aggregate_pair_tiles(tiles, agg_exprs)
    return moments_df.select(
        *PAIR, cosine_from_moments().alias("similarity"), "support", "n_shared"
    )


def _hub_candidate_pairs(
    hubs_df: DataFrame,
    axis: Axis,
    known_pairs_df: DataFrame,
    k: int,
    tiebreaker: Column,
) -> DataFrame:
    """Pair each hub member with the top-ranked members of every group in its hub.

    Members are grouped by factor sign and by whether they have repeated ratings. Prefix lengths are
    rounded up to powers of two, so that many members share a few prefixes. A prefix also includes
    lower-ranked members that would win a tie, because rounding can make unequal cosines tie.
    """
    degrees_df = to_bidirectional_edges(known_pairs_df).groupBy("src").count()
    prefix_length = F.pow(2, floor(log2(zeroifnull("count") + k + 1)) + 1).cast("long")
    members_df = hubs_df.select(col(axis.column).alias("src"), axis.other).join(
        degrees_df, "src", "left"
    )
    queries_df = materialize(
        members_df.select("src", axis.other, prefix_length.alias("length"))
    )
    distinct_lengths = lit(queries_df.agg(collect_set("length")).first()[0]).cast(
        "array<long>"
    )

    factor = hub_factor()
    candidates_df = hubs_df.select(
        axis.other,
        col(axis.column).alias("dst"),
        concat_ws(" ", signum(factor), col("n") > 1, axis.other).alias("kind"),
        rounded(F.abs(factor), _FACTOR_DECIMALS).alias("size"),
        tiebreaker.alias("tie"),
    )
    ranked_df = rank_in_groups(candidates_df, "kind", descending("size", "tie"))
    ranked_df = materialize(ranked_df).withColumn("length", explode(distinct_lengths))
    prefix_keys = ["kind", "length"]
    top_ranked_df = ranked_df.where(col("rank") <= col("length"))
    thresholds_df = materialize(
        top_ranked_df.groupBy(prefix_keys).agg(F.min("tie").alias("bar"))
    )
    prefixes_df = materialize(
        lookup_small(ranked_df, thresholds_df, prefix_keys).where(
            col("tie") >= col("bar")
        )
    )
    joined_df = tiled_join(
        queries_df,
        prefixes_df.select(axis.other, "length", "dst"),
        [axis.other, "length"],
    )
    id_cols = ("src", "dst")
    return joined_df.where(col("src") != col("dst")).select(
        least(*id_cols), greatest(*id_cols)
    )
