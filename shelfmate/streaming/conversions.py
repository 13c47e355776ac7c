"""Conversion attribution: matching book page views to subsequent ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, collect_list, explode, struct

from shelfmate.functions.times import is_within_delay, time_bucket, utc_date
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.feed import on_time, rate_events
from shelfmate.operators.skew import keep_keys, lookup
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.job import StreamJob

_JOIN_KEYS = [*CELL_KEYS, "slot"]
_REQUEST_COLUMNS = ["request_id", *_JOIN_KEYS, "requested_at"]
_EVENT_SCHEMA = (
    "user_id string, item_id string, slot bigint, rated_at timestamp, event_id bigint"
)
_MATCH_SCHEMA = f"request_id bigint, requested_at timestamp, {_EVENT_SCHEMA}"


class RequestConversions(StreamJob):
    """Matches each request with its user's first on-time rating of the book within ``window``.

    A stream-stream join would need a bound on request lateness, and would pair every view from a
    shared login with every one of its ratings. Instead, both sides are keyed by time bucket, and a
    request is rematched whenever an event arrives for its bucket. Only events from the relevant
    days are read. Matching is idempotent, so the input needs no deduplication.
    """

    inputs = ("page_requests", "rating_feed")

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._window = window
        self.events = self._log("events", f"{_EVENT_SCHEMA}, day date")
        self.matches = self._table("matches", _MATCH_SCHEMA, ["request_id"])

    def result(self) -> DataFrame:
        return self.matches.read().select(
            "request_id", *CELL_KEYS, "event_id", "rated_at"
        )

    def prepare(self, requests: DataFrame, feed: DataFrame) -> DataFrame:
        """Union both streams, replicating each event to every time bucket it can match."""
        views = requests.dropna(subset=CELL_KEYS).withColumn(
            "slot", time_bucket(col("requested_at"), self._window)
        )
        bucket = time_bucket(col("rated_at"), self._window)
        events = on_time(rate_events(feed)).select(
            *CELL_KEYS,
            "rated_at",
            "event_id",
            explode(array(bucket - 1, bucket)).alias("slot"),
        )
        return views.unionByName(events, allowMissingColumns=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        is_request = col("request_id").isNotNull()
        events = batch.where(~is_request)
        day = utc_date(col("rated_at"))
        self.events.append(
            version, _deduplicate_by_timestamp(events).withColumn("day", day)
        )

        to_rematch = keep_keys(
            self.matches.read(version - 1), events.select(_JOIN_KEYS)
        )
        requests = materialize(
            batch.where(is_request)
            .select(_REQUEST_COLUMNS)
            .union(to_rematch.select(_REQUEST_COLUMNS))
            .distinct()
        )
        start = col("requested_at")
        date_range = requests.agg(
            utc_date(F.min(start)), utc_date(F.max(start) + self._window)
        ).first()
        events_in_range = self.events.read(version).where(
            col("day").between(*date_range)
        )
        candidate_events = keep_keys(events_in_range, requests.select(_JOIN_KEYS))
        # Device timestamps have second precision, so a bucket has at most one candidate per second.
        candidates_by_key = (
            _deduplicate_by_timestamp(candidate_events)
            .groupBy(_JOIN_KEYS)
            .agg(collect_list(struct("rated_at", "event_id")).alias("options"))
        )

        def is_in_window(event: Column) -> Column:
            rated_at = event["rated_at"]
            return (rated_at >= start) & is_within_delay(rated_at, start, self._window)

        matches = lookup(requests, candidates_by_key, _JOIN_KEYS, "left").withColumn(
            "match", array_min(F.filter("options", is_in_window))
        )
        self.matches.upsert(version, matches.select(*_REQUEST_COLUMNS, "match.*"))


def _deduplicate_by_timestamp(events: DataFrame) -> DataFrame:
    return events.groupBy(*_JOIN_KEYS, "rated_at").agg(
        F.min("event_id").alias("event_id")
    )
