"""Select a storage strategy for a recommender's similarities. The choice doesn't affect scores."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfmate.concurrency import run_concurrently
from shelfmate.models.coded import EncodedNeighborModel
from shelfmate.models.implied import LazyNeighborModel
from shelfmate.models.neighbors import NeighborModel, PairMode
from shelfmate.models.recommender import Recommender
from shelfmate.operators.axis import ITEM, Axis
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.pairs import find_skippable_hubs, pair_tiles
from shelfmate.operators.totals import count_if_large
from shelfmate.sources.scratch import materialize


def fit_recommender(
    ratings: DataFrame, axis: Axis = ITEM, pair_mode: PairMode = "all"
) -> Recommender:
    """Fit a recommender to cleaned ratings; see :meth:`NeighborModel.fit` for the pair modes.

    Use this for recommendations or scores. Use ``NeighborModel`` if you need the pairs themselves.
    """
    if pair_mode != "all":
        return NeighborModel.fit(ratings, axis, pair_mode)
    return recommender_from_cells(
        materialize(to_cells(ratings, count_if_large(ratings))), axis
    )


def recommender_from_cells(
    cells: DataFrame, axis: Axis = ITEM, encoder: IdEncoder | None = None
) -> Recommender:
    """Build a recommender, storing all neighbour pairs unless a few hubs generate a large share.

    Models that will be combined must use the same ``encoder`` for the ids in ``cells``.
    """
    tiles, encoder = run_concurrently(
        cells.sparkSession,
        lambda: pair_tiles(cells, axis),
        lambda: encoder or IdEncoder.of_cells(cells),
    )
    hubs = find_skippable_hubs(cells, axis, tiles)
    if hubs is not None:
        return replace(LazyNeighborModel.from_cells(cells, axis, hubs), codes=encoder)
    return EncodedNeighborModel.from_tiles(cells, axis, tiles, encoder)
