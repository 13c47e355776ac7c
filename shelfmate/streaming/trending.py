"""Daily ranking of the most-rated books."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shelfmate.functions.times import utc_date, utc_midnight
from shelfmate.operators.feed import MAX_DELAY, on_time, rate_events
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.streaming.job import StreamJob

_RANKING_SCHEMA = "day date, item_id string, n_raters bigint, n_events bigint, rank int"


class TrendingBooks(StreamJob):
    """Publishes the top ``n`` books per UTC day from the on-time events of the rating feed.

    The feed must arrive in ``received_at`` order, to within ``max_out_of_order``. Counts are kept
    in Spark's state store and evicted once no more on-time events can arrive for their day.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n: int = 20,
        max_out_of_order: timedelta = timedelta(days=1),
    ):
        super().__init__(spark, path)
        self._n = n
        self._open_for = timedelta(days=1) + MAX_DELAY + max_out_of_order
        self.charts = self._table("charts", _RANKING_SCHEMA, ["day"])

    def result(self) -> DataFrame:
        return self.charts.read()

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Compute running counts of distinct events and distinct raters per day and book.

        Spark uses the minimum of the two watermarks, so the one on ``received_at`` prevents a
        device whose clock runs ahead from closing a day early.
        """
        events = on_time(rate_events(feed)).withColumn(
            "midnight", utc_midnight(col("rated_at"))
        )
        delay = f"{int(self._open_for.total_seconds())} seconds"

        def deduplicate(
            watermark_col: str, keys: list[str], is_rater: bool
        ) -> DataFrame:
            distinct = events.withWatermark(watermark_col, delay).dropDuplicates(
                [watermark_col, *keys]
            )
            return distinct.select(
                "midnight", "item_id", lit(is_rater).alias("is_rater")
            )

        return (
            deduplicate("midnight", ["item_id", "user_id"], is_rater=True)
            .union(deduplicate("received_at", ["event_id"], is_rater=False))
            .groupBy("midnight", "item_id")
            .agg(
                count_if("is_rater").alias("n_raters"),
                count_if(~col("is_rater")).alias("n_events"),
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge the updated counts into the daily rankings.

        Counts only increase, so reranking needs just the previous top ``n`` and the updated books.
        """
        updated_counts = batch.withColumn("day", utc_date(col("midnight"))).drop(
            "midnight"
        )
        self.charts.fold_in(version, updated_counts, self._charts_of)

    def _charts_of(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("day", "item_id").agg(
            F.max("n_raters").alias("n_raters"), F.max("n_events").alias("n_events")
        )
        order = descending("n_raters", "n_events", "item_id")
        return top_per_group(latest_counts, "day", order, self._n)
