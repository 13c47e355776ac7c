"""Streaming aggregation of the rater count and mean rating per book."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.feed import valid_events
from shelfmate.sources.filesystem import get_or_init_number
from shelfmate.streaming.job import StreamJob
from shelfmate.workers import export_package

_RATING_COUNTS_SCHEMA = "item_id string, rating double, times bigint"
_BOOK_STATS_SCHEMA = "item_id string, n_raters bigint, mean_rating double"
_EVENT_COLUMNS = [*CELL_KEYS, "moment", "event_id", "rating"]
_STATE_SCHEMA = (
    "user_id array<string>, item_id array<string>, moment array<bigint>, event_id array<bigint>, "
    "rating array<double>"
)
# Target ratings per state row. Amortizes each Python call, which costs as much as this many events.
_GROUP_SIZE = 128


class BookMeans(StreamJob):
    """Maintains per-book rating statistics as users add, update and delete ratings.

    The latest event per (user, book) is kept in Spark's state store, so a micro-batch only touches
    the state groups its events hash to. A newer event retracts the old rating from the book's
    counts and adds the new one. A built-in aggregate can't do this because it never exposes the
    value it replaces. Counting per rating value avoids the floating-point drift of a running sum.
    Duplicate and stale events leave the state unchanged, so they need no separate filter.

    Args:
        expected_events: sets the number of state groups on the first run. Never affects the result.
    """

    def __init__(self, spark: SparkSession, path: str, expected_events: int = 10**9):
        super().__init__(spark, path)
        self._n_groups = expected_events // _GROUP_SIZE + 1
        self.tallies = self._table("tallies", _RATING_COUNTS_SCHEMA, ["item_id"])
        self.figures = self._table("figures", _BOOK_STATS_SCHEMA)

    def result(self) -> DataFrame:
        return self.figures.read()

    def prepare(self, feed: DataFrame) -> DataFrame:
        export_package(self._spark)
        n_groups = get_or_init_number(
            self._spark, f"{self._path}/state-groups", self._n_groups
        )
        events = valid_events(feed).withColumn("moment", unix_micros("rated_at"))[
            _EVENT_COLUMNS
        ]
        return (
            events.mapInPandas(_keep_latest_per_cell, events.schema)
            .withColumn("group", pmod(xxhash64(*CELL_KEYS), lit(n_groups)))
            .groupBy("group")
            .applyInPandasWithState(
                _update_rating_state,
                _RATING_COUNTS_SCHEMA,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.tallies.fold_in(version, batch, _sum_rating_counts)
        n_raters = F.sum(when(isnull("rating"), 0).otherwise(col("times")))
        mean_rating = try_divide(F.sum(col("rating") * col("times")), n_raters)
        by_book = self.tallies.read(version).groupBy("item_id")
        book_stats = by_book.agg(
            n_raters.alias("n_raters"), mean_rating.alias("mean_rating")
        )
        self.figures.replace(version, book_stats)


def _keep_latest_per_cell(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch before the shuffle to avoid skew from shared accounts."""
    for events in batches:
        sorted_events = events.sort_values(["moment", "event_id"])
        # Use tuple keys: pandas treats ids as equal if they differ only after a NUL character.
        keys = zip(*(sorted_events[name] for name in CELL_KEYS))
        yield sorted_events.iloc[
            list({key: index for index, key in enumerate(keys)}.values())
        ]


def _update_rating_state(
    _: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert a group's newer events into its state and yield the rating count deltas."""
    latest_by_key = {row[:2]: row for row in zip(*state.getOption or ())}
    deltas = []
    for events in batches:
        for event in zip(*(events[name].tolist() for name in _EVENT_COLUMNS)):
            previous = latest_by_key.get(event[:2])
            if previous is None or event[:-1] > previous[:-1]:
                latest_by_key[event[:2]] = event
                deltas += [
                    (row[1], row[-1], delta)
                    for row, delta in ((event, 1), (previous, -1))
                    if row
                ]
    if deltas:
        state.update(tuple(map(list, zip(*latest_by_key.values()))))
        yield pd.DataFrame(deltas, columns=["item_id", "rating", "times"])


def _sum_rating_counts(tallies: DataFrame) -> DataFrame:
    """Sum the counts per book and rating value, keeping only positive totals.

    Deletions are counted under a null rating, so a book stays listed after all its ratings are
    deleted.
    """
    totals = tallies.groupBy("item_id", "rating").agg(F.sum("times").alias("times"))
    return totals.where(col("times") > 0)
