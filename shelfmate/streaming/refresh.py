"""Incremental refresh of each user's recommendations as new ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.models.recommender import Recommender
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.feed import dated_ratings
from shelfmate.operators.lists import USER_LISTS_SCHEMA, lists_by_user
from shelfmate.operators.matrix import CELL_SCHEMA, merge_cells, to_cells
from shelfmate.operators.reshaping import unnest
from shelfmate.operators.skew import keep_keys
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.job import StreamJob


class RecommendationRefresher(StreamJob):
    """Rescores users with new ratings, using the similarities of a fitted item-based model.

    Each user's list is stored as one row, so an upsert drops stale entries even if the new list is
    empty. Ratings from the feed are stored separately, leaving the fitted model unchanged.
    """

    row_id = "event_id"

    def __init__(self, spark: SparkSession, path: str, model: Recommender, n: int = 10):
        super().__init__(spark, path)
        self._model = model
        self._n = n
        self.cells = self._log("cells", CELL_SCHEMA)
        self.lists = self._table("lists", USER_LISTS_SCHEMA, ["user_id"])

    def result(self) -> DataFrame:
        return unnest(self.lists.read(), "recommendations").select(
            *CELL_KEYS, "score", "rank"
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return dated_ratings(feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        self.cells.append(version, to_cells(batch))
        cells = self._model.cells.unionByName(self.cells.read(version))
        profiles = materialize(merge_cells(keep_keys(cells, batch.select("user_id"))))
        recommendations = self._model.recommend_from(
            profiles, self._n, exclude_seen=True
        )
        self.lists.upsert(version, lists_by_user(recommendations, users=batch))
