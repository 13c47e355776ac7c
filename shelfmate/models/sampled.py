"""Approximate item-based recommendations by candidate sampling, with a bound on estimated loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from shelfmate.concurrency import run_concurrently
from shelfmate.functions.numbers import unit_hash
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER
from shelfmate.operators.block_product import is_large
from shelfmate.operators.bundles import bundled_lookup
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.matrix import filter_min_ratings
from shelfmate.operators.packed_cosine import packed_cosine
from shelfmate.operators.pairs import rename_for_side
from shelfmate.operators.product import sparse_product
from shelfmate.operators.scoring import sampled_tiles, top_of_sample
from shelfmate.operators.similarity import (
    cosine_from_moments,
    filter_similarity,
    moment_sums,
)
from shelfmate.sources.scratch import materialize


def recommend_by_sampling(
    cells: DataFrame,
    n: int = 10,
    tolerance: float = 0.25,
    max_loss: float = 0.07,
    favourite_neighbors: float = 8,
    all_neighbors: float = 65,
    growth_factor: float = 4,
) -> DataFrame:
    """Recommend up to ``n`` unrated books per user from materialized cells.

    Scores are exact, but the books are not always the true top ``n``. No score exceeds the user's
    highest rating, and usually far more than ``n`` books come close to it. Any of those is
    acceptable, so only a random fraction of the books is scored, and the work per user no longer
    grows with the catalogue. Sampling fractions are fixed before the self-join, so only pairs whose
    target book is sampled are built.

    Args:
        tolerance: a recommendation counts as lost if it is missing or scores more than this below
            the lowest score in the exact top ``n``.
        max_loss: while the estimated fraction of lost recommendations exceeds this, the affected
            users are rescored with a larger sample, up to the full catalogue.
        favourite_neighbors: maximum number of neighbours of the user's highest-rated books in the
            initial sample, per recommendation.
        all_neighbors: the same limit for the neighbours of all the user's books.
        growth_factor: multiplier applied to the sampling fraction when a user is rescored.
    """
    if (
        growth_factor <= 1
        or min(favourite_neighbors, all_neighbors) <= 0
        or max_loss < 0
    ):
        raise ValueError(
            "samples must start above 0 and grow, and max_loss can't be negative"
        )

    # Hash the original string ids, since encoded ids depend on the partitioning.
    sample_hash, max_neighbors = unit_hash("item_id"), all_neighbors * n
    profiles, encoder = run_concurrently(
        cells.sparkSession,
        lambda: materialize(filter_min_ratings(cells, USER, 2)),
        lambda: IdEncoder.of_cells(cells),
    )
    fractions, encoded_profiles = run_concurrently(
        cells.sparkSession,
        lambda: materialize(
            _compute_sample_fractions(
                cells, profiles, favourite_neighbors * n, max_neighbors
            )
        ),
        lambda: encoder.store(profiles.withColumn("lot", sample_hash)),
    )

    def score_sample(fractions: DataFrame, max_neighbors: float) -> DataFrame:
        joined = bundled_lookup(
            cells.select(*CELL_KEYS, "n", "total"), fractions, "user_id"
        )
        ratings = encoder.store(joined.withColumn("lot", sample_hash))
        item_fractions = materialize(
            ratings.groupBy("item_id").agg(F.max("share").alias("share"))
        )
        edges = materialize(_edges(encoded_profiles, item_fractions, max_neighbors))
        return encoder.decode(top_of_sample(ratings, edges, ITEM, n))

    entries = materialize(score_sample(fractions, max_neighbors))
    while True:
        users = _estimate_losses(entries, fractions, n, tolerance)
        loss = users.agg(try_divide(F.sum("n_lost"), F.sum("n_wanted"))).first()[0]
        if (loss or 0) <= max_loss:
            return entries.drop("share")
        users, max_neighbors = materialize(users), max_neighbors * growth_factor
        has_loss = col("n_lost") > 0
        users = users.withColumn(
            "share", col("share") * when(has_loss, growth_factor).otherwise(1)
        )
        fractions, to_rescore = (
            df.select("user_id", "share") for df in (users, users.where(has_loss))
        )
        unchanged = entries.join(to_rescore, "user_id", "left_anti")
        entries = materialize(
            unchanged.unionByName(score_sample(to_rescore, max_neighbors))
        )


def _edges(
    profiles: DataFrame, item_fractions: DataFrame, max_neighbors: float
) -> DataFrame:
    """Build edges from each book in ``item_fractions`` to books that hash below its ``share``.

    All books in a profile are neighbours, so a large profile bounds their sampling fractions. Each
    profile can therefore be pruned to about ``max_neighbors`` targets before the self-join without
    losing any edges.
    """
    sources = materialize(
        bundled_lookup(profiles.drop("group_size", "lot"), item_fractions, "item_id")
    )
    is_sampled = col("lot") * (col("group_size") - 1) < max_neighbors + 1
    targets = profiles.where(is_sampled).drop("group_size")
    sides = rename_for_side(sources, ITEM, "a"), rename_for_side(targets, ITEM, "b")
    tiles = sampled_tiles(*sides, "user_id", "share_a", "lot_b")
    if is_large(tiles):
        cosines = packed_cosine(
            tiles, both_ways=True, carried=["share_a", "lot_b"]
        ).drop("support")
        return filter_similarity(
            cosines.toDF("src", "dst", "similarity", "widest", "lot")
        )
    moments = sparse_product(
        *sides,
        "user_id",
        row="a",
        column=["b", "share_a", "lot_b"],
        aggregates=moment_sums(),
        where=lambda target: (target["lot_b"] < col("share_a"))
        & (target["b"] != col("a")),
    )
    edges = moments.select("a", "b", cosine_from_moments(), "share_a", "lot_b")
    return filter_similarity(edges.toDF("src", "dst", "similarity", "widest", "lot"))


def _compute_sample_fractions(
    cells: DataFrame,
    profiles: DataFrame,
    max_favourite_neighbors: float,
    max_neighbors: float,
) -> DataFrame:
    """Compute each user's sampling fraction as ``share``; 1 or more means all books are scored.

    A book's degree is estimated as the number of other books its raters rated, with duplicates.
    """
    degrees = profiles.groupBy("item_id").agg(
        F.sum(col("group_size") - 1).alias("degree")
    )
    degrees = materialize(degrees)
    fraction = least(
        max_favourite_neighbors / max_by("reach", "mean"),
        max_neighbors / F.sum("reach"),
    )
    return (
        bundled_lookup(cells.select(*CELL_KEYS, "n", "total"), degrees, "item_id")
        .groupBy("user_id", (col("total") / col("n")).alias("mean"))
        .agg(F.sum("degree").alias("reach"))
        .groupBy("user_id")
        .agg(fraction.alias("share"))
    )


def _estimate_losses(
    entries: DataFrame, fractions: DataFrame, n: int, tolerance: float
) -> DataFrame:
    """Estimate each user's loss, using the score at rank ``n * share`` as the top-N cutoff."""
    is_exact = col("share") >= 1
    tail_score = when(col("rank") >= floor(n * col("share")), col("score"))
    cutoff = F.max(tail_score).over(Window.partitionBy("user_id"))
    is_acceptable = is_exact | (col("score") >= col("bar") - tolerance)
    per_user = entries.withColumn("bar", cutoff).groupBy("user_id")
    counts = per_user.agg(count_if(is_acceptable).alias("good"))
    n_acceptable = zeroifnull("good")
    n_expected = when(is_exact, n_acceptable).otherwise(n)
    return fractions.join(counts, "user_id", "left").select(
        "user_id",
        "share",
        n_expected.alias("n_wanted"),
        (n_expected - n_acceptable).alias("n_lost"),
    )
