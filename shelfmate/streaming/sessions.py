"""Sessionization of each user's rating events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, when

from shelfmate.functions.times import is_within_delay, time_bucket, utc_date
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.feed import on_time, rate_events
from shelfmate.operators.skew import lookup, lookup_small
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.job import StreamJob

_VISIT_SCHEMA = (
    "user_id string, item_id string, slot bigint, first_at timestamp, last_at timestamp, "
    "n bigint, day date"
)
_SESSION_SCHEMA = "user_id string, started_at timestamp, ended_at timestamp, n_events bigint, n_books bigint"


class RatingSessions(StreamJob):
    """Sessionizes each user's on-time ratings, splitting on inactivity longer than ``gap``.

    Spark's ``session_window`` emits a session only after it closes and sends all of a user's
    events to one task, which doesn't suit shared logins that never go idle. Instead, events are
    pre-aggregated into *visits* per user, book and time bucket. A batch recomputes only the sessions
    its events can affect, and reads only the days since the earliest of them started.
    """

    row_id = "event_id"

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, path)
        self._gap = gap
        self.visits = self._log("visits", _VISIT_SCHEMA)
        self.sessions = self._table(
            "sessions", _SESSION_SCHEMA, ["user_id", "started_at"]
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def prepare(self, feed: DataFrame) -> DataFrame:
        return on_time(rate_events(feed)).select("event_id", *CELL_KEYS, "rated_at")

    def apply(self, batch: DataFrame, version: int) -> None:
        visits = batch.groupBy(
            *CELL_KEYS, time_bucket(col("rated_at"), self._gap).alias("slot")
        ).agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            count("*").alias("n"),
        )
        self.visits.append(version, visits.withColumn("day", utc_date(col("last_at"))))

        first_event_times = batch.groupBy("user_id").agg(
            F.min("rated_at").alias("since")
        )
        reopened_sessions = materialize(
            lookup_small(self.sessions.read(version - 1), first_event_times, "user_id")
            .where(is_within_delay(col("since"), col("ended_at"), self._gap))
            .select("user_id", "started_at")
        )
        cutoffs = (
            first_event_times.union(reopened_sessions)
            .groupBy("user_id")
            .agg(F.min("since").alias("since"))
        )
        (first_day,) = cutoffs.agg(utc_date(F.min("since"))).first()
        recent_visits = self.visits.read(version).where(col("day") >= first_day)
        affected_visits = lookup_small(recent_visits, cutoffs, "user_id").where(
            col("last_at") >= col("since")
        )
        sessions = _sessionize(materialize(affected_visits), self._gap)
        self.sessions.upsert(version, sessions, deleted=reopened_sessions)


def _sessionize(visits: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate visits into sessions.

    A time bucket is one ``gap`` long and so can't contain a session boundary. The window therefore
    only needs to sort each user's buckets, not individual visits.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = is_within_delay(
        col("first_at"), lag("last_at").over(user_window), gap
    )
    session_starts = (
        visits.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("start", when(is_same_session, None).otherwise(col("first_at")))
        .select("user_id", "slot", F.max("start").over(user_window).alias("started_at"))
    )
    return (
        lookup(visits, session_starts, ["user_id", "slot"])
        .groupBy("user_id", "started_at")
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum("n").alias("n_events"),
            count_distinct("item_id").alias("n_books"),
        )
    )
