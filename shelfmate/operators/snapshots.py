"""Point-in-time user and book features for each page view.

Views and rating events are unioned into one timeline, and features are read from running
aggregates: by user and book, then by user, then by book. This avoids joining each view with all the
ratings that precede it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when, zeroifnull

from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.feed import history_decisions, valid_events
from shelfmate.operators.running import aggregate_preceding
from shelfmate.sources.scratch import materialize

# History has a null timestamp and sorts first. A view sorts before events with the same timestamp.
_TIMELINE_ORDER = ["moment", "event_id", "request_id"]
# Ratings below this magnitude are summed as decimals, so retracting one leaves no rounding error.
_MAX_REGULAR_RATING = 1e14


def build_point_in_time_features(
    requests: DataFrame, history: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each distinct request with rating features as of just before the request time.

    Features combine the cleaned ``history`` with the raw ``feed`` events received by then. A late
    event that has already been superseded has no effect. The result has the rating count and mean
    for both the user and the book, and the user's ``own_rating`` of the book.
    """
    views = requests.select(
        "request_id", *CELL_KEYS, col("requested_at").alias("moment")
    ).distinct()
    events = valid_events(feed).withColumnRenamed("received_at", "moment")
    rating_version = struct("rated_at", "event_id", "rating")
    all_events = history_decisions(history).unionByName(
        events, allowMissingColumns=True
    )
    timeline = all_events.select(
        *CELL_KEYS,
        "moment",
        "event_id",
        rating_version.alias("new"),
        rating_version.alias("old"),
    ).unionByName(views, allowMissingColumns=True)
    by_cell = materialize(
        aggregate_preceding(
            materialize(timeline), CELL_KEYS, _TIMELINE_ORDER, {"old": F.max}
        )
    )

    new, old = col("new"), col("old")
    added = _terms(new["rating"])
    retracted = _terms(old["rating"])
    deltas = by_cell.where(new.isNotNull() & (old.isNull() | (new > old))).select(
        *CELL_KEYS,
        "moment",
        "event_id",
        *((added[name] - retracted[name]).alias(name) for name in added),
    )
    views = by_cell.where(new.isNull()).select(
        *views.columns, old["rating"].alias("own_rating")
    )
    for axis in (USER, ITEM):
        views = _with_ratings_as_of(views, deltas, axis)
    return views.select(*views.drop("moment", "own_rating").columns, "own_rating")


def _terms(rating: Column) -> dict[str, Column]:
    """Return a rating's term in each sum. Huge values are summed separately to retain precision."""
    is_outsized = F.abs(rating) >= _MAX_REGULAR_RATING
    terms = {
        "n": rating.isNotNull().cast("long"),
        "total": when(~is_outsized, rating).cast("decimal(29, 15)"),
        "n_outsized": is_outsized.cast("long"),
        "outsized": when(is_outsized, rating),
    }
    return {name: zeroifnull(term) for name, term in terms.items()}


def _with_ratings_as_of(views: DataFrame, deltas: DataFrame, axis: Axis) -> DataFrame:
    timeline = materialize(
        deltas.drop(axis.other).unionByName(views, allowMissingColumns=True)
    )
    sums = dict.fromkeys(deltas.drop(*CELL_KEYS, *_TIMELINE_ORDER).columns, F.sum)
    outsized_sum = when(col("n_outsized") > 0, col("outsized")).otherwise(0.0)
    mean = try_divide(col("total").cast("double") + outsized_sum, "n")
    return (
        aggregate_preceding(timeline, axis.column, _TIMELINE_ORDER, sums)
        .dropna(subset="request_id")
        .select(
            *views.columns,
            zeroifnull("n").alias(f"n_{axis.name}_ratings"),
            mean.alias(f"{axis.name}_mean"),
        )
    )
