"""Tests for point-in-time page view features and the running aggregates they use."""

from itertools import accumulate

from pyspark.sql import functions as F

from shelfmate.operators.running import aggregate_preceding
from shelfmate.operators.snapshots import build_point_in_time_features
from tests.comparison import assert_rows
from tests.helpers import at, make_df, get_physical_plan, make_ratings_df


def test_running_sum_splits_hot_keys_into_ranges(spark, tight_limits):
    groups = {None: range(200), "a": range(3), "hot": range(300), "z": range(1)}
    rows = [(key, step, step % 7) for key, steps in groups.items() for step in steps]
    df = make_df(spark, "key string, step int, value long", rows)
    sums_df = aggregate_preceding(df, "key", ["step"], {"value": F.sum})
    assert "_range" in get_physical_plan(sums_df)
    expected = [
        (key, step, total)
        for key, steps in groups.items()
        for step, total in zip(steps, [None, *accumulate(step % 7 for step in steps)])
    ]
    assert_rows(sums_df, expected)


def test_events_apply_after_arrival_and_are_fully_reverted_on_removal(spark):
    history_df = make_ratings_df(
        spark, [("u", "A", 2), ("u", "A", 4), ("u", "B", 7.3), ("v", "A", 9)]
    )
    feed = [
        (1, "u", "A", "rate", "1e300", at(hours=-5), at(hours=1)),
        (2, "u", "A", "remove", None, at(hours=2), at(hours=2)),
        (3, "u", "A", "rate", "8", at(hours=-4), at(hours=3)),
    ]
    requests = [(hour, "u", "A", at(hours=hour)) for hour in (1, 2, 4, 4)]
    requests += [(5, None, "A", at()), (6, "nobody", None, at())]
    features_df = build_point_in_time_features(
        make_df(spark, "page_requests", requests),
        history_df,
        make_df(spark, "rating_feed", feed * 2),
    )
    expected = [
        (1, "u", "A", 2, 5.65, 2, 6.5, 4.0),
        (2, "u", "A", 2, 5e299, 2, 5e299, 1e300),
        (4, "u", "A", 1, 7.3, 1, 9.0, None),
        (5, None, "A", 0, None, 2, 6.5, None),
        (6, "nobody", None, 0, None, 0, None, None),
    ]
    assert_rows(features_df, expected)
