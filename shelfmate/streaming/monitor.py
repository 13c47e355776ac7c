"""Daily prediction error of a fitted model on incoming ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from shelfmate.models.recommender import Recommender
from shelfmate.operators.feed import dated_ratings
from shelfmate.streaming.job import StreamJob

_DAILY_ERROR_SCHEMA = (
    "day date, n_events bigint, n_scored bigint, total_error double, mae double"
)


class ErrorMonitor(StreamJob):
    """Scores each new rating, however late, with a frozen model and tracks MAE per UTC day."""

    row_id = "event_id"

    def __init__(self, spark: SparkSession, path: str, model: Recommender):
        super().__init__(spark, path)
        self._model = model
        self.days = self._table("days", _DAILY_ERROR_SCHEMA, ["day"])

    def result(self) -> DataFrame:
        return self.days.read().drop("total_error")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return dated_ratings(feed)

    def apply(self, batch: DataFrame, version: int) -> None:
        errors = self._model.transform(batch).select(
            "day",
            lit(1).alias("n_events"),
            col("score").isNotNull().cast("int").alias("n_scored"),
            F.abs(col("score") - col("rating")).alias("total_error"),
        )
        self.days.fold_in(
            version, _aggregate_daily_errors(errors), _aggregate_daily_errors
        )


def _aggregate_daily_errors(days: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("n_events", "n_scored", "total_error"))
    return (
        days.groupBy("day")
        .agg(*sums)
        .withColumn("mae", try_divide("total_error", "n_scored"))
    )
