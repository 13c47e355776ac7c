"""Rating-based similarity measures for pairs of books or users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    isnan,
    least,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfmate.functions.numbers import saturating_pair_count, ratio_or_zero, rounded
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.matrix import filter_min_ratings
from shelfmate.operators.pairs import (
    PAIR,
    aggregate_pairs,
    to_bidirectional_edges,
    first_pairs,
)
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.reshaping import group_with_pagination, collect_sorted_list
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize

SIMILARITY_SCHEMA = "a string, b string, similarity double, support bigint"

# Smaller differences between a rating and its user's mean are treated as floating-point error.
_CENTRING_ERROR = 1e-12


def moment_terms() -> dict[str, Column]:
    """Return sum(x * y), sum(x^2) and sum(y^2) over the co-ratings (x, y) of a pair of cells.

    Cells with m and n ratings represent m * n co-ratings, whose sums derive from the per-cell sums.
    """
    return {
        "dot": col("total_a") * col("total_b"),
        "norm_a": col("squares_a") * col("n_b"),
        "norm_b": col("squares_b") * col("n_a"),
    }


def moment_sums() -> list[Column]:
    """Aggregate cell pairs into sums of :func:`moment_terms` and ``support``, the co-rating count.

    All four are additive across shared users or books, so a stream can update them incrementally.
    """
    support = saturating_pair_count(col("n_a"), col("n_b")).alias("support")
    return [
        *(F.sum(term).alias(name) for name, term in moment_terms().items()),
        support,
    ]


def cosine_from_moments() -> Column:
    """Compute cosine similarity from :func:`moment_sums` columns, or 0 if a side is all zeros."""
    return ratio_or_zero(col("dot"), sqrt(col("norm_a") * col("norm_b")))


def hub_factor(suffix: str = "") -> Column:
    """Return per-cell factors whose product is the cosine of ids sharing only one user or book."""
    n, total, squares = (col(name + suffix) for name in ("n", "total", "squares"))
    return ratio_or_zero(total, sqrt(n * squares))


def to_similarity(moments: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert moments to ``a``, ``b``, ``similarity``, ``support`` and any ``extra_cols``."""
    return moments.select(
        *PAIR, cosine_from_moments().alias("similarity"), "support", *extra_cols
    )


def cosine(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute uncentred cosine similarity for every pair ``a < b``, using only its co-ratings."""
    return to_similarity(aggregate_pairs(cells, axis, moment_sums()))


def first_pair_cosine(ratings: DataFrame, axis: Axis) -> DataFrame:
    """Compute cosine similarity over :func:`first_pairs` only.

    ``(a, b)`` and ``(b, a)`` remain separate rows, and self-pairs can occur.
    """
    x, y = col("rating_a"), col("rating_b")
    moments = (
        first_pairs(ratings, axis)
        .groupBy(PAIR)
        .agg(*_plain_moments(x, y), count("*").alias("support"))
    )
    return to_similarity(moments)


def adjusted_cosine(ratings: DataFrame, axis: Axis, min_shared: int = 2) -> DataFrame:
    """Compute the cosine of ratings mean-centred per ``axis.other`` id to remove rater bias."""
    means = ratings.groupBy(axis.other).agg(avg("mark").alias("mean"))
    offset = col("mark") - col("mean")
    centred = lookup(ratings, means, axis.other).select(
        *CELL_KEYS,
        when(F.abs(offset) < _CENTRING_ERROR, 0.0).otherwise(offset).alias("offset"),
    )
    sums = [
        *_plain_moments(col("offset_a"), col("offset_b")),
        count("*").alias("n_shared"),
    ]
    return (
        aggregate_pairs(materialize(centred), axis, sums, min_shared=min_shared)
        .where(col("n_shared") >= min_shared)
        .select(*PAIR, "n_shared", rounded(cosine_from_moments()).alias("similarity"))
    )


def pearson(ratings: DataFrame, axis: Axis, min_shared: int = 3) -> DataFrame:
    """Compute Pearson correlation over co-ratings, or null if either side has zero variance."""
    eligible = materialize(
        filter_min_ratings(ratings, axis, min_shared).drop("group_size")
    )
    x, y = "mark_a", "mark_b"
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    aggregates = [
        count("*").alias("n_shared"),
        when(both_vary, correlation).alias("correlation"),
    ]
    return (
        aggregate_pairs(eligible, axis, aggregates, min_shared=min_shared)
        .where(col("n_shared") >= min_shared)
        .withColumn("correlation", rounded(col("correlation")))
    )


def filter_similarity(pairs: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Keep pairs with similarity >= ``threshold``, excluding NaN, which Spark sorts highest."""
    return pairs.where((col("similarity") >= threshold) & ~isnan("similarity"))


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs with ``a = b`` so that no id is its own neighbour."""
    return pairs.where(col("a") != col("b"))


def merge_parallel_pairs(pairs: DataFrame) -> DataFrame:
    """Merge ``(a, b)`` and ``(b, a)`` into one pair ``a < b``.

    In a weighted mean, two parallel edges are equivalent to one with the sum of their weights.
    """
    return pairs.groupBy(least(*PAIR).alias("a"), greatest(*PAIR).alias("b")).agg(
        F.sum("similarity").alias("similarity"), F.sum("support").alias("support")
    )


def nearest_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` edges by similarity for each ``src``, with their ``rank``."""
    return top_per_group(edges, "src", neighbor_sort_order(), k)


def neighbor_sort_order() -> list[Column]:
    """Return the edge sort order: rounded similarity, support, then id, all descending."""
    return descending(rounded(col("similarity")), "support", "dst")


def neighbor_lists(pairs: DataFrame, page_size: int | None = None) -> DataFrame:
    """Collect each id's ``neighbors`` into a list, most similar first, optionally paginated.

    This format is intended for export. :func:`lists_to_edges` converts it back to edges.
    """
    fields = ["dst", "similarity", "support"]
    sort_key = rounded(col("similarity"))
    ordered = collect_sorted_list(
        sort_key.alias("key"), *fields, descending=True
    ).alias("ordered")
    order = descending(sort_key, "dst")
    lists = group_with_pagination(
        to_bidirectional_edges(pairs), "src", order, page_size
    ).agg(ordered)
    return lists.select(
        *lists.drop("ordered").columns,
        size("ordered").cast("long").alias("n_neighbors"),
        arrays_zip(*(col(f"ordered.{name}").alias(name) for name in fields)).alias(
            "neighbors"
        ),
    )


def lists_to_edges(lists: DataFrame) -> DataFrame:
    """Explode stored neighbour lists into edges for scoring."""
    return lists.select("src", inline("neighbors"))


def _plain_moments(x: Column, y: Column) -> list[Column]:
    return [
        F.sum(x * y).alias("dot"),
        F.sum(x * x).alias("norm_a"),
        F.sum(y * y).alias("norm_b"),
    ]
