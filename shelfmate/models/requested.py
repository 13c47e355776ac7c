"""On-demand scoring that computes only the similarities the requested cells depend on.

A fitted model stores every pair of neighbours, which is worthwhile for top-N recommendations or
for scoring many batches. A single batch needs only the pairs between each requested id and the
other ids in the same profile. Those pairs are listed first and used to filter the ratings before
the self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmate.models.fitting import recommender_from_cells
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.evaluation import with_scores
from shelfmate.operators.matrix import to_interactions
from shelfmate.operators.pairs import PAIR, aggregate_wanted_pairs
from shelfmate.operators.scoring import (
    path_tiles,
    paths_from_tiles,
    build_paths,
    weighted_mean,
)
from shelfmate.operators.similarity import filter_similarity, moment_sums, to_similarity
from shelfmate.operators.skew import keep_keys, lookup
from shelfmate.sources.scratch import materialize


def score_rows(df: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    """Add a user-book ``score`` to a materialized ``df``, or null if no neighbour contributes."""
    return with_scores(df, score_requested_cells(to_interactions(df), cells, axis))


def score_requested_cells(
    requested: DataFrame, cells: DataFrame, axis: Axis
) -> DataFrame:
    """Return the unrounded ``score`` of each scorable cell. ``requested`` must be distinct.

    Many requests against a very large profile produce too many pairs to enumerate. In that case,
    fall back to fitting a model on only the relevant ids, which avoids materializing those pairs.
    """
    tiles = path_tiles(requested.select(CELL_KEYS), cells, axis)
    if tiles.hubs_dominate:
        return recommender_from_cells(
            _filter_relevant_cells(requested, cells, axis), axis
        ).predict(requested)
    sources = _linked(materialize(paths_from_tiles(tiles, axis)), cells, axis)
    return sources.groupBy(CELL_KEYS).agg(
        weighted_mean(col("similarity")).alias("score")
    )


def get_requested_sources(
    requested: DataFrame, cells: DataFrame, axis: Axis
) -> DataFrame:
    """Join each ``requested`` cell to its contributing ratings, with similarity and support."""
    return _linked(materialize(build_paths(requested, cells, axis)), cells, axis)


def compute_requested_similarities(
    paths: DataFrame, cells: DataFrame, axis: Axis
) -> DataFrame:
    """Compute similarity and support for neighbour pairs ``a < b`` in materialized ``paths``."""
    moments = aggregate_wanted_pairs(cells, axis, paths, moment_sums())
    return filter_similarity(to_similarity(moments))


def _linked(paths: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    return lookup(
        paths, compute_requested_similarities(paths, cells, axis).hint("merge"), PAIR
    )


def _filter_relevant_cells(
    requested: DataFrame, cells: DataFrame, axis: Axis
) -> DataFrame:
    """Keep all cells of the ids that are requested or that appear in a profile with a request."""
    source_ids = keep_keys(cells, requested.select(axis.other)).select(axis.column)
    ids = materialize(source_ids.union(requested.select(axis.column)).distinct())
    return materialize(keep_keys(cells, ids))
