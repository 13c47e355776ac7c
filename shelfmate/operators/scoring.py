"""Compute recommendation scores as similarity-weighted means of known ratings.

On the item axis, a user's score for a book is the mean of the user's ratings of its neighbours.
On the user axis, it is the mean of the book's ratings by the user's neighbours. A cell with no
contributing neighbours has no score, and one whose weights sum to zero scores 0.

``cells`` come from :func:`shelfmate.operators.matrix.to_cells`. ``edges`` have ``src``, ``dst``
and a non-negative ``similarity``; ``pairs`` are the undirected form, with ``a < b``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
)

from shelfmate.functions.numbers import ratio_or_zero, rounded
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.block_product import LOWER_BOUND, FILTER_VALUE, is_large
from shelfmate.operators.cutoffs import Cutoff
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.hubs import RankedProduct
from shelfmate.operators.pairs import PAIR
from shelfmate.operators.product import sparse_product
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.shortlists import TopNSelector
from shelfmate.operators.skew import should_prefilter, is_small, keep_keys, lookup
from shelfmate.operators.tiling import Tiles, cut_into_tiles
from shelfmate.sources.scratch import materialize

# Default number of recommendations per list.
LIST_LENGTH = 50

ENTRY_SCHEMA = "user_id string, item_id string, score double, rank int"

_SMALLEST_LOT = 2.0**-54
# Random draws (the ``lot`` column) are integer multiples of 1 / _LOTS.
_LOTS = 2.0**53


def to_candidate_terms(sources: DataFrame) -> DataFrame:
    """Convert the output of :func:`get_score_sources` to individual score terms for inspection.

    ``src`` is the rated book (item axis) or the rater (user axis) that a term comes from.
    """
    mean = (col("total") / col("n")).alias("mean_rating")
    return sources.select(
        *CELL_KEYS, "src", "similarity", col("n").alias("n_ratings"), mean
    )


def top_of_sample(cells: DataFrame, edges: DataFrame, axis: Axis, n: int) -> DataFrame:
    """Return the top ``n`` exact scores per list from a random sample of scorable unrated cells.

    The ``share`` column of ``cells`` is the sampling fraction and is constant for each list owner.
    All owners use the same random draws, so a sampled cell is scored from all of its sources.
    In both tables ``lot`` is the target id's draw, and ``edges`` has the maximum fraction for each
    ``src`` in ``widest``. Edges are packed once per power-of-four level below that maximum, so a
    cell joins with little more than its own fraction of them. For a large product, edges are sorted
    by draw instead, and each cell receives exactly its fraction.
    """
    markers = materialize(seen_markers(cells, axis, "lot"))
    linked = _linked(edges, axis, "lot").unionByName(markers, allowMissingColumns=True)
    tiles = sampled_tiles(_rated(cells, axis, "share"), linked, "src")
    if is_large(tiles) and dict(edges.dtypes)["dst"] == "bigint":
        terms = ("total", "similarity"), ("n", "similarity")
        ranked = TopNSelector(
            axis.other, axis.column, n, *terms, carried=("share",)
        ).of(tiles)
        return ranked.select(*CELL_KEYS, "score", "share", "rank")

    def get_sampling_level(col_name: str) -> Column:
        return greatest(floor(-log(4.0, col(col_name) + _SMALLEST_LOT)), lit(0))

    rated = _rated(cells, axis, "share").withColumn(
        "level", get_sampling_level("share")
    )
    linked = (
        _linked(edges, axis, "widest", "lot")
        .unionByName(markers, allowMissingColumns=True)
        .withColumn(
            "level",
            explode(sequence(get_sampling_level("widest"), get_sampling_level("lot"))),
        )
        .drop("widest")
    )
    sums = sparse_product(
        rated,
        linked,
        ["src", "level"],
        row=axis.other,
        column=[axis.column, "share", "lot"],
        aggregates=[F.sum(term).alias(name) for name, term in score_terms().items()],
    )
    sampled = sums.where(col("lot") < col("share"))
    scores = sampled.where(col("seen") == 0).select(*CELL_KEYS, _score(), "share")
    return top_n(scores, axis.other, n)


def sampled_tiles(
    left: DataFrame,
    right: DataFrame,
    on: str,
    fraction_col: str = "share",
    draw_col: str = "lot",
) -> Tiles:
    """Plan a tiled join whose packs keep only right-side draws below the left sampling fraction."""
    lower_bound = 1 - ceil(least(col(fraction_col), lit(1.0)) * _LOTS)
    filter_value = -floor(col(draw_col) * _LOTS)
    return cut_into_tiles(
        left.withColumn(LOWER_BOUND, lower_bound),
        right.withColumn(FILTER_VALUE, filter_value),
        on,
    )


def top_scores(
    cells: DataFrame,
    edges: DataFrame,
    axis: Axis,
    n: int = LIST_LENGTH,
    per: str | None = None,
    exclude_seen: bool = False,
    codes: IdEncoder | None = None,
) -> DataFrame:
    """Return the top ``n`` scores per user or book as ``user_id, item_id, score, rank``.

    Args:
        per: the id column to group by. By default, the item axis ranks books per user and
            the user axis ranks users per book.
        exclude_seen: whether to exclude cells that already have a rating.
        codes: an existing encoder covering all ids in ``cells`` and ``edges``, if available.
    """
    per = per or axis.other
    linked = (
        _with_seen_markers(edges, cells, axis) if exclude_seen else _linked(edges, axis)
    )
    product, left, right = _score_product(_rated(cells, axis), linked, axis, per, n)
    step = 1 if per == axis.other else -1
    value_cols = ("total", "similarity")[::step]
    weight_cols = ("n", "similarity")[::step]

    def rank_scores(sums: DataFrame) -> DataFrame:
        candidates = sums.where(col("seen") == 0) if exclude_seen else sums
        return top_n(candidates.select(*CELL_KEYS, _score()), per, n)

    selector = TopNSelector(per, product.column, n, value_cols, weight_cols)
    return product.lists(left, right, selector, rank_scores, codes).select(
        *CELL_KEYS, "score", "rank"
    )


def top_n(scores: DataFrame, per: str, n: int = LIST_LENGTH) -> DataFrame:
    """Return the top ``n`` scores per user or book, breaking ties by the other id, descending."""
    (ranked_col,) = set(CELL_KEYS) - {per}
    return top_per_group(scores, per, descending("score", ranked_col), n)


def score_terms(suffix: str = "") -> dict[str, Column]:
    """Return the terms that one path (a rated cell joined to an edge) adds to a score's sums."""
    similarity, total, n = (col(name + suffix) for name in ("similarity", "total", "n"))
    return {
        "weighted": similarity * total,
        "weight": similarity * n,
        "seen": similarity.isNull().cast("int"),
    }


def score_sums(
    rated: DataFrame,
    linked: DataFrame,
    axis: Axis,
    per: str,
    n: int,
    terms: Mapping[str, Column] | None = None,
    family: Column | None = None,
    codes: IdEncoder | None = None,
) -> tuple[DataFrame, IdEncoder]:
    """Join ``rated`` and ``linked`` on ``src`` and sum the terms for each ``per`` id's top ``n``.

    A single-source score is that cell's mean rating, or 0 if the similarity is 0. Each case has its
    own sort order. ``family`` applies to ``linked``; see :class:`RankedProduct`.
    Custom ``terms`` disable the cutoff, since they may not form a weighted mean of the ratings.
    """
    product, left, right = _score_product(rated, linked, axis, per, n, terms, family)
    return product.sums(left, right, n, codes)


def _score_product(
    rated: DataFrame,
    linked: DataFrame,
    axis: Axis,
    per: str,
    n: int,
    terms: Mapping[str, Column] | None = None,
    family: Column | None = None,
) -> tuple[RankedProduct, DataFrame, DataFrame]:
    """Build the product used by :func:`score_sums`, along with its left and right operands."""
    similarity = col("similarity")
    mean = try_divide("total", "n")
    cutoff = None
    if per == axis.other:
        left = rated
        right = linked
        ranked_col = axis.column
        orders = [
            descending(similarity > 0, ranked_col),
            descending(similarity == 0, ranked_col),
        ]
        cutoff = None if terms else Cutoff(n, ranked_col, mean, similarity > 0)
    elif per == axis.column:
        left = linked
        right = rated
        ranked_col = axis.other
        family = None
        orders = [descending(rounded(mean), ranked_col), descending(ranked_col)]
    else:
        raise ValueError(f"per must be one of {CELL_KEYS}, not {per!r}")
    terms = terms or score_terms()
    return (
        RankedProduct("src", per, ranked_col, terms, orders, family, cutoff=cutoff),
        left,
        right,
    )


def seen_markers(cells: DataFrame, axis: Axis, *extra_cols: str) -> DataFrame:
    """Return a self-loop for each rated id, to be added to the edges with a null similarity.

    A path over a self-loop ends on an already rated cell. This flags the cell within the scoring
    aggregation and avoids an anti-join over all scores.
    """
    return cells.select(
        col(axis.column).alias("src"), axis.column, *extra_cols
    ).distinct()


def build_paths(
    targets: DataFrame, cells: DataFrame, axis: Axis, *extra_cols: str
) -> DataFrame:
    """Join each target cell to every other cell (``src``, ``n``, ``total``) in the same profile.

    ``a < b`` is the key of the pair that would link the two. Neighbour lists are not scanned.
    """
    return paths_from_tiles(path_tiles(targets, cells, axis, *extra_cols), axis)


def path_tiles(
    targets: DataFrame, cells: DataFrame, axis: Axis, *extra_cols: str
) -> Tiles:
    """Plan the tiled join used by :func:`build_paths`."""
    return cut_into_tiles(targets, _rated(cells, axis, *extra_cols), axis.other)


def paths_from_tiles(tiles: Tiles, axis: Axis) -> DataFrame:
    """Return the result of :func:`build_paths` from precomputed tiles."""
    endpoints = (axis.column, "src")
    return (
        tiles.join()
        .where(col(axis.column) != col("src"))
        .withColumns({"a": least(*endpoints), "b": greatest(*endpoints)})
    )


def get_score_sources(
    targets: DataFrame, cells: DataFrame, pairs: DataFrame, axis: Axis
) -> DataFrame:
    """Inner-join the output of :func:`build_paths` with ``pairs``.

    A pair of best-sellers is a hot join key, so large inputs are materialized and salted.
    """
    paths = build_paths(targets, cells, axis)
    if is_small(targets) and is_small(cells):
        return paths.join(pairs.hint("merge"), PAIR)
    paths = materialize(paths)
    if should_prefilter(pairs, paths):
        pairs = keep_keys(pairs, paths.select(PAIR))
    return lookup(paths, pairs.hint("merge"), PAIR)


def weighted_mean(weight: Column) -> Column:
    """Aggregate the rows of :func:`get_score_sources` into a score, ignoring null weights."""
    return ratio_or_zero(F.sum(weight * col("total")), F.sum(weight * col("n")))


def predict(
    targets: DataFrame, cells: DataFrame, pairs: DataFrame, axis: Axis
) -> DataFrame:
    """Return the unrounded ``score`` of each scorable target cell. ``targets`` must be distinct."""
    sources = get_score_sources(targets.select(CELL_KEYS), cells, pairs, axis)
    return sources.groupBy(CELL_KEYS).agg(
        weighted_mean(col("similarity")).alias("score")
    )


def explain(sources: DataFrame, axis: Axis) -> DataFrame:
    """Return each recommendation with its source count and top contributing source."""
    contribution = rounded(col("similarity") * col("total"))
    top_source = F.max(struct(contribution.alias("contribution"), "src"))["src"]
    return sources.groupBy(*CELL_KEYS, "score", "rank").agg(
        count("*").alias("n_sources"), top_source.alias(f"because_{axis.column}")
    )


def _rated(cells: DataFrame, axis: Axis, *extra_cols: str) -> DataFrame:
    return cells.select(
        axis.other, col(axis.column).alias("src"), "n", "total", *extra_cols
    )


def _linked(edges: DataFrame, axis: Axis, *extra_cols: str) -> DataFrame:
    return edges.select("src", col("dst").alias(axis.column), "similarity", *extra_cols)


def _with_seen_markers(edges: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    return _linked(edges, axis).unionByName(
        seen_markers(cells, axis), allowMissingColumns=True
    )


def _score() -> Column:
    return rounded(ratio_or_zero(col("weighted"), col("weight"))).alias("score")
