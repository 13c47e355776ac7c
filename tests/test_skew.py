"""Skew handling splits hot keys without changing results."""

import random
import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    inline,
    least,
    lit,
    size,
    struct,
)

from shelfmate import ITEM, USER, NeighborModel
from shelfmate.operators.evaluation import evaluate_lists
from shelfmate.operators.lookalikes import estimate_full_vector_cosine
from shelfmate.operators.matrix import (
    get_latest_explicit_ratings,
    build_profiles,
    to_cells,
    to_interactions,
    to_rating_counts,
)
from shelfmate.operators.pairs import overlaps
from shelfmate.operators.product import sparse_product
from shelfmate.operators.ranking import explode_range, rank_all
from shelfmate.operators.similarity import pearson
from shelfmate.operators.skew import HotKeys, lookup, lookup_small
from shelfmate.operators.tiling import cut_into_tiles, tiled_join
from shelfmate.operators.walks import recommend_by_random_walk
from tests import brute_force
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import (
    make_df,
    limits,
    make_interactions_df,
    get_physical_plan,
    make_ratings_df,
)


def make_skewed_df(spark, id_col, n_rows):
    """Build a DataFrame where every tenth key is null and every third is otherwise ``hot``."""
    keys = (
        None if n % 10 == 1 else "hot" if n % 3 == 0 else str(n % 17)
        for n in range(n_rows)
    )
    return make_df(spark, f"{id_col} bigint, key string", enumerate(keys))


def assert_same_df(actual_df, expected_df):
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, tight_limits, how):
    df = make_skewed_df(spark, "id", 300)
    lookup_df = make_df(
        spark, "key string, label int", [("hot", 1), ("hot", 2), ("4", 3), (None, 4)]
    )
    assert_same_df(lookup(df, lookup_df, "key", how), df.join(lookup_df, "key", how))


def test_salting_splits_only_hot_keys(spark, tight_limits):
    df = make_skewed_df(spark, "id", 300)
    hot_keys = HotKeys(df, "key")
    groups = hot_keys.salt(df).groupBy(hot_keys.join_keys).count().collect()
    assert max(group["count"] for group in groups) <= 35
    assert sum(group.key == "4" for group in groups) == 1


def test_lookup_raises_when_salt_cannot_distinguish_rows(spark, tight_limits):
    df = make_df(
        spark, "key string, rating double", [("hot", n / 7) for n in range(300)]
    )
    with pytest.raises(ValueError, match="can't be told apart"):
        lookup(df, make_df(spark, "key string", [("hot",)]), "key")


def test_salt_uses_exact_typed_struct_fields(spark, tight_limits):
    fields = col("id").alias("a.b"), lit(0.5), create_map(lit(1), lit(2))
    df = make_skewed_df(spark, "id", 300).select("key", struct(*fields).alias("row"))
    hot_keys = HotKeys(df, "key")
    assert (
        hot_keys.salt(df)
        .groupBy(hot_keys.join_keys)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 35
    )


def test_hot_test_set_cell_is_preaggregated_before_join(spark):
    rows = [("guest", "A", n % 10 + 1) for n in range(3000)]
    rows += [(str(n), "Aé", 4) for n in range(6000)]
    rec_rows = [("guest", "A", 1.0), ("7", "A", 6.0), ("7", "B", 9.0)]
    recs_df = make_df(spark, "user_id string, item_id string, score double", rec_rows)
    error_df = evaluate_lists(recs_df, make_ratings_df(spark, rows))
    assert error_df.collect() == [(pytest.approx((3000 * 4.5 + 2) / 3001), 3001)]
    # Adaptive query execution records the actual row count of each shuffle.
    with redirect_stdout(StringIO()) as plan:
        error_df.explain("formatted")
    shuffle_row_counts = [
        float(count) for count in re.findall(r"rowCount=([\d.E+]+)", plan.getvalue())
    ]
    assert 6000 <= max(shuffle_row_counts) <= 6100


def test_lookup_joins_int_and_bigint_keys(spark, tight_limits):
    df = make_df(spark, "id bigint, key int", [(n, 7) for n in range(100)])
    assert lookup(df, make_df(spark, "key bigint", [(7,)]), "key").count() == 100


@pytest.mark.parametrize(
    ("broadcast_bytes", "is_salted"), [(10_000, False), (100, True)]
)
def test_broadcast_depends_on_measured_size(spark, broadcast_bytes, is_salted):
    lookup_df = make_df(spark, "key string, text string", [("hot", "x" * 1000)])
    with limits(spark, task_rows=20, broadcast_bytes=broadcast_bytes):
        plan = get_physical_plan(
            lookup_small(make_skewed_df(spark, "id", 300), lookup_df, "key")
        )
    assert ("_salt" in plan) == is_salted


def test_tiled_join_matches_plain_join(spark, tight_limits):
    left_df = make_skewed_df(spark, "x", 120)
    right_df = make_skewed_df(spark, "y", 90)
    assert_same_df(tiled_join(left_df, right_df, "key"), left_df.join(right_df, "key"))


def test_tile_size_is_at_most_twice_the_limit(spark):
    with limits(spark, hot_key_rows=2500, pack_rows=50):
        tiles = cut_into_tiles(
            make_skewed_df(spark, "x", 1500), make_skewed_df(spark, "y", 1500), "key"
        )
    tile_counts_df = (
        tiles.left.join(tiles.right, tiles.keys).groupBy(tiles.keys).count()
    )
    assert tiles.largest_output == 450 * 450
    assert tile_counts_df.agg(F.max("count")).first()[0] <= 2 * 2500


def test_sparse_product_with_heavy_rows_matches_join_and_aggregate(spark, tight_limits):
    left_df = make_skewed_df(spark, "x", 120).withColumn(
        "row", least(col("x"), lit(60))
    )
    right_df = make_skewed_df(spark, "y", 90).withColumn("column", col("y") % 7)
    total = F.sum(col("x") * col("y")).alias("total")
    product_df = sparse_product(
        left_df,
        right_df,
        "key",
        row="row",
        column="column",
        aggregates=[total],
        where=lambda other: col("x") > other["y"],
    )
    assert "Union" in get_physical_plan(product_df)
    assert_same_df(
        product_df,
        left_df.join(right_df, "key")
        .where("x > y")
        .groupBy("row", "column")
        .agg(total),
    )


def test_rank_all_assigns_global_ranks_across_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        ranked_df = rank_all(spark.range(500, numPartitions=3), [desc("id")])
    finally:
        spark.conf.unset(conf_key)
    assert len(ranked_df.inputFiles()) > 1
    assert_rows(ranked_df, [(n, 500 - n) for n in range(500)])


def test_explode_range_spans_multiple_pages(spark):
    exploded_df = explode_range(
        make_df(spark, "last bigint", [(1,), (9000,)]), col("last"), "n"
    )
    assert_rows(exploded_df, [(1, 1), *((9000, n) for n in range(1, 9001))])


class TestHubShortcut:
    """Most users rated the same book, making it a hub that neighbors nearly every other book."""

    @pytest.fixture(scope="class")
    @classmethod
    def rows(cls):
        rng = random.Random(5)
        rows = []
        for user in map(str, range(150)):
            books = ["hub"] * (rng.random() < 0.9) + rng.sample(
                range(200), rng.randrange(4)
            )
            rows += [
                (user, str(book), rng.choice([-1.0, 1.0, 1.0, 6.0])) for book in books
            ]
        return rows

    @pytest.fixture(autouse=True)
    def low_threshold(self, spark):
        with limits(spark, hot_key_rows=300):
            yield

    @pytest.mark.parametrize("exclude_seen", [False, True])
    def test_top_n_per_rater_matches_brute_force(self, spark, rows, exclude_seen):
        recs_df = NeighborModel.fit(make_ratings_df(spark, rows), ITEM).recommend(
            3, exclude_seen
        )
        assert "_on_hub" in get_physical_plan(recs_df)
        assert_rows(
            recs_df,
            brute_force.top_n_per_key(
                brute_force.compute_scores(rows, exclude_seen), 3
            ),
        )

    def test_multiple_hubs_match_brute_force_without_broadcast(
        self, spark, rows, written_plans
    ):
        rows = [
            (f"{k}{user}", f"{k}{book}", rating)
            for k in "abcd"
            for user, book, rating in rows
        ]
        model = NeighborModel.fit(make_ratings_df(spark, rows), ITEM)
        with limits(spark, task_rows=200, broadcast_bytes=1):
            recs_df = model.recommend(3)
        assert any("_on_hub" in plan for plan in written_plans)
        assert_rows(
            recs_df, brute_force.top_n_per_key(brute_force.compute_scores(rows), 3)
        )

    def test_top_n_per_neighbor_matches_brute_force(self, spark, rows):
        model = NeighborModel.fit(
            make_ratings_df(spark, brute_force.transposed(rows)), USER
        )
        recs_df = model.recommend(3, exclude_seen=True, per="user_id")
        assert "_on_hub" in get_physical_plan(recs_df)
        scores = brute_force.transposed(
            brute_force.compute_scores(rows, exclude_seen=True)
        )
        assert_rows(recs_df, brute_force.top_n_per_key(scores, 3))

    def test_random_walk_matches_unoptimized_result(self, spark, rows):
        interactions_df = make_interactions_df(spark, [row[:2] for row in rows])
        optimized_df = recommend_by_random_walk(interactions_df, 3)
        assert "_on_hub" in get_physical_plan(optimized_df)
        with limits(spark, hot_key_rows=10**9):
            assert_same_df(optimized_df, recommend_by_random_walk(interactions_df, 3))


class TestHotUserWithManyBooks:
    """One user rated every book, so generating all their book pairs would dominate the workload."""

    @pytest.fixture(scope="class")
    @classmethod
    def ratings(cls, spark):
        rng = random.Random(6)
        rows = [("hoarder", str(book), rng.randint(1, 10)) for book in range(150)]
        for user in range(120):
            candidate_books = range(user % 10 * 6, user % 10 * 6 + 6)
            rows += [
                (str(user), str(book), rng.randint(1, 10))
                for book in rng.sample(candidate_books, 3)
            ]
        # Add two books whose only common rater is the hot user, whose ratings outweigh all the others.
        rows += [(f"{book}-{n}", book, 1) for book in "XY" for n in range(4)]
        return make_ratings_df(
            spark, [*rows, ("hoarder", "X", 10), ("hoarder", "Y", 10)]
        )

    @pytest.mark.parametrize(
        "compute",
        [
            pytest.param(
                lambda df: overlaps(to_interactions(df), ITEM, 2), id="overlaps"
            ),
            pytest.param(
                lambda df: pearson(get_latest_explicit_ratings(df), ITEM), id="pearson"
            ),
            pytest.param(
                lambda df: estimate_full_vector_cosine(to_cells(df), ITEM), id="cosine"
            ),
        ],
    )
    def test_skipping_hub_expansion_preserves_results(self, spark, ratings, compute):
        baseline_df = compute(ratings)
        with limits(spark, hot_key_rows=200):
            optimized_df = compute(ratings)
        assert "_pack" in get_physical_plan(baseline_df)
        assert "_pack" not in get_physical_plan(optimized_df)
        assert_same_df(optimized_df, baseline_df)

    def test_random_walk_pairs_users_instead_of_items(
        self, spark, ratings, written_plans
    ):
        def pop_paired_column():
            *_, plan = (
                plan for plan in written_plans if "HashAggregate(keys=[start#" in plan
            )
            written_plans.clear()
            return re.search(r"(\w+)#\d+ AS start#", plan)[1]

        item_based_df = recommend_by_random_walk(to_interactions(ratings), 3)
        assert pop_paired_column() == "item_id"
        with limits(spark, hot_key_rows=200):
            user_based_df = recommend_by_random_walk(to_interactions(ratings), 3)
        assert pop_paired_column() == "user_id"
        assert_same_df(user_based_df, item_based_df)

    def test_profile_pagination_respects_page_size_and_preserves_rows(self, ratings):
        pages_df = build_profiles(ratings, USER, page_size=30)
        assert pages_df.agg(F.max(size("profile"))).first()[0] == 30
        assert pages_df.where("page > 0").select("user_id").distinct().count() == 1
        assert_same_df(
            pages_df.select("user_id", inline("profile")), to_rating_counts(ratings)
        )
