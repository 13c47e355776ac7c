"""Batched aggregates and join statistics for large tables match Spark's native aggregates."""

import re
from dataclasses import replace

from shelfmate.models.fitting import fit_recommender
from shelfmate.operators.axis import USER
from shelfmate.operators.product import paths_for_rows
from shelfmate.operators.tiling import cut_into_tiles
from shelfmate.operators.totals import aggregate_by_key
from tests.comparison import assert_rows
from tests.helpers import (
    make_df,
    limits,
    get_physical_plan,
    random_ratings,
    make_ratings_df,
)

# Half of the rows share one key, and some have a null key or value.
KEYS = ["hot", "", "hot", "é", "hot", None, "hot", "9", "hot", "10"]
ROWS = [
    (KEYS[i % 10], i % 3 or None, i / 4 if i % 10 != 3 else None, i) for i in range(90)
]
SCHEMA = "key string, part int, amount double, at bigint"


def collect_sorted_rows(df):
    return sorted(map(repr, df.collect()))


def test_batched_aggregation_matches_native_aggregation(spark):
    df = make_df(spark, SCHEMA, ROWS)
    keys = ["key", "part"]
    for aggregations in ({"amount": "sum", "at": "max"}, {}):
        with limits(spark, task_rows=4):
            batched_df = aggregate_by_key(df, keys, aggregations, len(ROWS))
            assert_rows(
                aggregate_by_key(df.limit(0), keys, aggregations, len(ROWS)), []
            )
        assert "HashAggregate" not in get_physical_plan(batched_df)
        assert collect_sorted_rows(batched_df) == collect_sorted_rows(
            aggregate_by_key(df, keys, aggregations, 0)
        )


def test_signed_zero_keys_are_grouped_together_as_in_spark(spark):
    df = make_df(spark, "key double, n bigint", [(0.0, 1), (-0.0, 1)] * 10)
    with limits(spark, task_rows=4):
        assert_rows(aggregate_by_key(df, "key", {"n": "sum"}, 20), [(0.0, 20)])


def test_batched_join_statistics_match_unbatched(spark, tight_limits):
    df = make_df(spark, SCHEMA, ROWS)
    left_df = df.select("key", "at")
    for right_df in (df, df.where("at < 25")):
        right_df = right_df.select("key", "at").toDF("key", "partner")
        plain_tiles, batched_tiles = (
            cut_into_tiles(left_df, right_df, "key", is_materialized)
            for is_materialized in (False, True)
        )
        assert replace(batched_tiles, left=None, right=None) == replace(
            plain_tiles, left=None, right=None
        )
        assert batched_tiles.join().count() == left_df.join(right_df, "key").count()


def test_paths_for_heavy_rows_use_batched_join(spark):
    df = make_df(spark, SCHEMA, ROWS)
    left_df = df.select("key", "at")
    right_df = df.select("key", "at").toDF("key", "partner")
    heavy_rows_df = make_df(spark, "at bigint", [(0,), (3,), (5,)])
    with limits(spark, task_rows=20, hot_key_rows=60, pack_rows=8):
        paths_df = paths_for_rows(
            cut_into_tiles(left_df, right_df, "key"), heavy_rows_df
        )
    expected_df = (
        left_df.join(heavy_rows_df, "at").join(right_df, "key").select(paths_df.columns)
    )
    assert "SortMergeJoin" not in get_physical_plan(paths_df)
    assert collect_sorted_rows(paths_df) == collect_sorted_rows(expected_df)


def test_large_ratings_table_avoids_row_level_shuffles(spark, written_plans):
    ratings_df = make_ratings_df(spark, random_ratings(5, 40, 30, 300))
    expected = [
        tuple(row) for row in fit_recommender(ratings_df, USER).recommend(5).collect()
    ]
    written_plans.clear()
    with limits(spark, task_rows=50, broadcast_bytes=1):
        assert_rows(fit_recommender(ratings_df, USER).recommend(5), expected)
    row_shuffle_pattern = re.compile(
        r"Exchange hashpartitioning\((user_id|item_id|id|_tiled_key)#"
    )
    assert not any(map(row_shuffle_pattern.search, written_plans))
