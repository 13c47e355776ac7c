"""Item-based and user-based collaborative filtering with a precomputed similarity table."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from shelfmate.models.recommender import Recommender
from shelfmate.operators import scoring
from shelfmate.operators.axis import ITEM, Axis
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.pairs import to_bidirectional_edges
from shelfmate.operators.similarity import (
    cosine,
    drop_self_pairs,
    filter_similarity,
    first_pair_cosine,
    merge_parallel_pairs,
)
from shelfmate.sources.scratch import materialize, materialize_all

PairMode = Literal["all", "first"]


@dataclass(frozen=True)
class NeighborModel(Recommender):
    """A recommender that materializes every pair of neighbours.

    Attributes:
        pairs: neighbour pairs ``a < b`` with their non-negative ``similarity`` and ``support``.
    """

    pairs: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, axis: Axis = ITEM, pairs: PairMode = "all"
    ) -> NeighborModel:
        """Fit similarities on cleaned ratings.

        ``pairs="all"`` uses every co-rating. ``"first"`` uses only the first two ratings by ``seq``
        of each user (item axis) or book (user axis), giving a much sparser model whose cost is
        linear in the ratings. That model has too few paths to benefit from dictionary-encoded ids.
        """
        if pairs not in ("all", "first"):
            raise ValueError(f"pairs must be 'all' or 'first', not {pairs!r}")
        if pairs == "all":
            return cls.from_cells(materialize(to_cells(ratings)), axis)
        similarities = filter_similarity(
            drop_self_pairs(first_pair_cosine(ratings, axis))
        )
        materialized = materialize_all(
            to_cells(ratings), merge_parallel_pairs(similarities)
        )
        return cls(axis, *materialized, codes=IdEncoder({}))

    @classmethod
    def from_cells(cls, cells: DataFrame, axis: Axis = ITEM) -> NeighborModel:
        """Fit similarities on materialized cells, which item and user models can share."""
        return cls(axis, cells, materialize(filter_similarity(cosine(cells, axis))))

    @property
    def edges(self) -> DataFrame:
        """The neighbour pairs as edges in both directions."""
        return to_bidirectional_edges(self.pairs)

    def recommend_from(
        self,
        cells: DataFrame,
        n: int,
        exclude_seen: bool = False,
        per: str | None = None,
    ) -> DataFrame:
        encoder = self._codes_for(cells)
        return scoring.top_scores(
            cells, self.edges, self.axis, n, per, exclude_seen, encoder
        )

    def predict(self, requested: DataFrame) -> DataFrame:
        return scoring.predict(requested, self.cells, self.pairs, self.axis)

    def sources(self, requested: DataFrame) -> DataFrame:
        return scoring.get_score_sources(requested, self.cells, self.pairs, self.axis)
