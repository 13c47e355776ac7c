"""Common interface for fitted neighbourhood recommenders, independent of similarity storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfmate.operators.axis import Axis
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.evaluation import ListSizeHint, with_scores
from shelfmate.operators.matrix import to_interactions
from shelfmate.operators.scoring import LIST_LENGTH
from shelfmate.operators.skew import keep_keys
from shelfmate.sources.scratch import materialize


@dataclass(frozen=True)
class Recommender(ABC):
    """Base class for models that score from materialized ratings and similarities on one axis.

    Attributes:
        axis: ``ITEM`` for item-based similarity, ``USER`` for user-based.
        cells: the ratings, aggregated by user and book.
        codes: encodes the ids in ``cells`` as longs. If ``None``, each scoring call builds its own.
    """

    axis: Axis
    cells: DataFrame
    codes: IdEncoder | None = field(default=None, kw_only=True)

    @abstractmethod
    def recommend_from(
        self,
        cells: DataFrame,
        n: int,
        exclude_seen: bool = False,
        per: str | None = None,
    ) -> DataFrame:
        """Recommend from any materialized cells, such as those of users not seen in training."""

    @abstractmethod
    def predict(self, requested: DataFrame) -> DataFrame:
        """Return the unrounded ``score`` of each scorable cell. ``requested`` must be distinct."""

    @abstractmethod
    def sources(self, requested: DataFrame) -> DataFrame:
        """Join each ``requested`` cell to its contributing ratings and their ``similarity``."""

    def recommend(
        self, n: int = LIST_LENGTH, exclude_seen: bool = False, per: str | None = None
    ) -> DataFrame:
        """Return the top ``n`` recommendations per group as ``user_id, item_id, score, rank``.

        Args:
            exclude_seen: exclude cells that already have a rating.
            per: the id column to group by. By default the item axis ranks books per user and
                the user axis ranks users per book.
        """
        return self.recommend_from(self.cells, n, exclude_seen, per)

    def recommend_for(
        self, targets: DataFrame, n: int = LIST_LENGTH, exclude_seen: bool = False
    ) -> DataFrame:
        """Recommend only for the users (item axis) or books (user axis) in ``targets``."""
        profiles = materialize(keep_keys(self.cells, targets.select(self.axis.other)))
        return self.recommend_from(profiles, n, exclude_seen)

    def extent(self, n: int = LIST_LENGTH) -> ListSizeHint:
        """Return the grouping column of :meth:`recommend` and an upper bound on its row count."""
        per = self.axis.other
        dictionary = self.codes and self.codes.dictionaries.get(per)
        group_keys = (
            dictionary.table if dictionary else self.cells.select(per).distinct()
        )
        return ListSizeHint(per, n * group_keys.count())

    def with_own_ids(self) -> Recommender:
        """Return this model with its internal ids, for metrics that report no user or book ids."""
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` for each row's user and book, or null if no neighbour contributes."""
        return with_scores(df, self.predict(to_interactions(df)))

    def _codes_for(self, cells: DataFrame) -> IdEncoder | None:
        """Return the encoder only for the training cells, since others may contain unseen ids."""
        return self.codes if cells is self.cells else None
