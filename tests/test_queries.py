"""Tests that compare every query with an exactly defined result against its reference SQL."""

import importlib
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, size

from shelfmate.plans import similarities
from shelfmate.plans.catalogue import all_queries
from shelfmate.sources.tables import read_table
from tests.comparison import assert_same_table, run_sql
from tests.helpers import limits, get_physical_plan, write_site_tables

QUERIES = all_queries()


def get_reference_sql(name):
    sql_module = importlib.import_module(f"{QUERIES[name].__module__}_sql")
    return getattr(sql_module, name.upper(), None)


def copy_with_heavy_raters(spark, data_dir, output_dir, assign_books):
    """Copy the tables and add synthetic heavy raters, including duplicate and negative ratings."""
    output_dir = shutil.copytree(data_dir, output_dir, dirs_exist_ok=True)
    ratings, books = (
        read_table(spark, data_dir, name).collect() for name in ("ratings", "books")
    )
    books += [(f"rare-{n}", "", "", "", "", "") for n in range(300)]
    rng = random.Random(4)
    rating_patterns = [["5"]] * 9 + [
        ["7.3"] * 3,
        ["2", "9"],
        ["5", "5.00001"],
        ["-1"],
        ["2", "-2"],
    ]
    for user, user_books in assign_books(books).items():
        for book in user_books:
            for raw_rating in rng.choice(rating_patterns):
                ratings.append((-len(ratings), user, book[0], raw_rating))
    write_site_tables(output_dir, ratings=ratings, books=books)
    return str(output_dir)


@pytest.fixture(scope="module")
def hub_data(spark, odd_data, tmp_path_factory):
    """Dataset with two heavy raters: one rates every book and the other rates a third of them."""

    def assign_books(books):
        return {"hoarder": books, "collector": books[::3]}

    return copy_with_heavy_raters(
        spark, odd_data, tmp_path_factory.mktemp("hubs"), assign_books
    )


@pytest.fixture(scope="module")
def equal_hub_data(spark, odd_data, tmp_path_factory):
    """Dataset with three heavy raters who each rate a third of the books, plus a few in common."""

    def assign_books(books):
        return {f"hoarder {n}": books[n::3] + books[::100] for n in range(3)}

    return copy_with_heavy_raters(
        spark, odd_data, tmp_path_factory.mktemp("equal-hubs"), assign_books
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, odd_data, written_plans, name):
    result = QUERIES[name](spark, odd_data)
    for plan in (*written_plans, get_physical_plan(result)):
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan
        ), plan
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(name), odd_data))


@pytest.mark.parametrize(
    "name",
    [
        "filter_min_ratings",
        "corating_vectors",
        "recommend_hybrid",
        "slope_one_predictions",
        "merge_book_editions",
        "fit_rating_biases",
        "backtest_weekly_rebuilds",
        "user_based_scores",
        "snapshot_page_views",
    ],
)
def test_query_matches_sql_when_keys_are_split(spark, odd_data, name):
    with limits(spark, task_rows=40, hot_key_rows=500, pack_rows=16, broadcast_bytes=1):
        result = QUERIES[name](spark, odd_data).toArrow()
    assert_same_table(result, run_sql(get_reference_sql(name), odd_data))


@pytest.mark.parametrize(
    ("name", "key", "entries"),
    [
        ("item_profiles", ["item_id"], "profile"),
        ("neighbor_lists", ["axis", "src"], "neighbors"),
    ],
)
def test_concatenated_pages_match_unpaginated_lists(
    spark, odd_data, monkeypatch, name, key, entries
):
    monkeypatch.setattr(similarities, "PAGE_SIZE", 7)
    pages = QUERIES[f"paged_{name}"](spark, odd_data)
    assert pages.groupBy(*key, "page").count().where("count > 1").isEmpty()
    assert pages.agg(F.max(size(entries))).first()[0] == 7
    exploded = pages.select(*key, "page", posexplode(entries)).select(
        *key, (7 * col("page") + col("pos") + 1).cast("long").alias("place"), "col.*"
    )
    unpaginated_sql = f"""SELECT {", ".join(key)}, generate_subscripts({entries}, 1) AS place,
        unnest({entries}, recursive := true) FROM ({get_reference_sql(name)})"""
    assert_same_table(exploded.toArrow(), run_sql(unpaginated_sql, odd_data))


@pytest.mark.parametrize(
    "name",
    [
        "similar_books",
        "recommend_nearest_neighbors",
        "slope_one_predictions",
        "tune_neighbor_thresholds",
        "item_candidates",
    ],
)
def test_query_matches_sql_without_materializing_hub_pairs(
    spark, hub_data, written_plans, name
):
    with limits(spark, hot_key_rows=1000):
        result = QUERIES[name](spark, hub_data)
    pair_expansion_pattern = re.compile(r"collect_list\(struct\(b,")
    assert not any(
        map(pair_expansion_pattern.search, (*written_plans, get_physical_plan(result)))
    )
    assert_same_table(result.toArrow(), run_sql(get_reference_sql(name), hub_data))


def test_explanations_match_sql_without_materializing_hub_pairs(
    spark, hub_data, written_plans
):
    with limits(spark, hot_key_rows=1000):
        result = QUERIES["explain_recommendations"](spark, hub_data)
    assert any("relay:" in plan for plan in written_plans)
    assert_same_table(
        result.toArrow(),
        run_sql(get_reference_sql("explain_recommendations"), hub_data),
    )


@pytest.mark.parametrize("name", ["similar_books", "recommend_nearest_neighbors"])
def test_query_matches_sql_with_three_equal_sized_hubs(
    spark, equal_hub_data, written_plans, name
):
    with limits(spark, hot_key_rows=1000):
        result = QUERIES[name](spark, equal_hub_data)
    assert not any(
        "collect_list(struct(b," in plan
        for plan in (*written_plans, get_physical_plan(result))
    )
    assert_same_table(
        result.toArrow(), run_sql(get_reference_sql(name), equal_hub_data)
    )


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
