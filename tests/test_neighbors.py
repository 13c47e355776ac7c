"""Tests for the neighborhood model on matrices small enough to verify by hand or by brute force."""

import pytest
from pyspark.sql.functions import array_join

from shelfmate import ITEM, USER, NeighborModel, evaluate_lists, split_ratings
from shelfmate.operators.lists import lists_by_user
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.scoring import ENTRY_SCHEMA, top_scores
from shelfmate.operators.similarity import cosine, lists_to_edges, neighbor_lists
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import make_df, get_physical_plan, random_ratings, make_ratings_df

# Covers zero and non-numeric ratings, a reversed pair, ties, an isolated user and a user with one rating.
TRAIN = """u1 A 8, u1 B 6, u1 C 0, u2 A 6, u2 B 8, u3 B 4, u3 A x, u3 D 10,
    u4 C 5, u4 D 5, u5 E 7, u6 A 9"""
TEST = "u1 D 9, u2 C 4, u4 A 0, u5 A 6, u6 B 7, u7 A 2"


def parse_rating_matrix(spark, text):
    return make_ratings_df(spark, [cell.split() for cell in text.split(",")])


def format_entries(recs, axis):
    recs_by_key = {}
    for row in recs.orderBy("rank").collect():
        recs_by_key.setdefault(row[axis.other], []).append(
            f"{row[axis.column]} {row.score:.7g}"
        )
    return {key: ", ".join(formatted) for key, formatted in recs_by_key.items()}


@pytest.mark.parametrize(
    ("axis", "pairs", "expected"),
    [
        (
            ITEM,
            "all",
            {
                "u1": "C 7, D 5, B 4.429418, A 3.449585",
                "u2": "A 8, D 7, C 7, B 6",
                "u3": "A 7.060499, B 6.570582, C 5.666667, D 3.5",
                "u4": "D 5, C 5, B 5, A 5",
                "u6": "D 9, C 9, B 9",
            },
        ),
        (
            ITEM,
            "first",
            {
                "u1": "B 8, A 6, D 1",
                "u2": "A 8, B 6",
                "u3": "C 10, A 4, B 3",
                "u4": "D 5, C 5",
                "u6": "B 9",
            },
        ),
        (
            USER,
            "all",
            {
                "A": "u3 7.662162, u2 6.648649, u1 6.041096, u6 5.666667, u4 5.5",
                "B": "u3 7.020408, u6 6, u1 6, u4 5, u2 4.979592",
                "C": "u1 5, u3 3.040816, u6 1, u4 1, u2 1",
                "D": "u6 10, u4 10, u2 10, u1 7.44898, u3 5",
            },
        ),
        (
            USER,
            "first",
            {
                "A": "u2 8, u1 6, u4 5.5",
                "B": "u1 8, u2 6, u4 5",
                "C": "u3 5, u1 5, u4 1, u2 1",
                "D": "u4 10, u3 5, u1 5",
            },
        ),
    ],
)
def test_recommendations_on_small_matrix(spark, axis, pairs, expected):
    model = NeighborModel.fit(parse_rating_matrix(spark, TRAIN), axis, pairs)
    assert format_entries(model.recommend(), axis) == expected


@pytest.mark.parametrize(
    ("pairs", "n", "expected"),
    [
        ("all", 50, (3.25, 4)),
        ("all", 1, (0.0, 0)),
        ("first", 50, (5.0, 2)),
        ("first", 1, (2.0, 1)),
    ],
)
def test_holdout_error_on_small_matrix(spark, pairs, n, expected):
    recs = NeighborModel.fit(parse_rating_matrix(spark, TRAIN), ITEM, pairs).recommend(
        n
    )
    assert_rows(evaluate_lists(recs, parse_rating_matrix(spark, TEST)), [expected])


def test_regrouped_list_can_exceed_per_book_limit(spark):
    lists = lists_by_user(
        NeighborModel.fit(parse_rating_matrix(spark, TRAIN), USER).recommend(n=2)
    )
    books = lists.select("user_id", array_join("recommendations.item_id", ""))
    assert_rows(
        books, [("u1", "C"), ("u2", "A"), ("u3", "ABC"), ("u4", "D"), ("u6", "DB")]
    )


@pytest.mark.parametrize(
    ("ratings", "pairs", "expected"),
    [
        pytest.param("u A 2, u B -2", "all", {}, id="negative similarity"),
        pytest.param(
            "u A 1, u B 1, v A 1, v B -1",
            "all",
            dict.fromkeys("uv", "B 0, A 0"),
            id="zero weight",
        ),
        pytest.param("u A 4, u A 6, u B 5", "first", {}, id="first pair is a repeat"),
        pytest.param(
            "u 10 5, u 9 5", "all", {"u": "9 5, 10 5"}, id="ties break as text"
        ),
        pytest.param("u A 1e200, u B 1e200", "all", {}, id="overflow is no similarity"),
    ],
)
def test_recommendation_edge_cases(spark, ratings, pairs, expected):
    model = NeighborModel.fit(parse_rating_matrix(spark, ratings), ITEM, pairs)
    assert format_entries(model.recommend(), ITEM) == expected


def test_cosine_of_a_zero_vector_is_zero(spark):
    schema = "user_id string, item_id string, rating double"
    raw_ratings = make_df(spark, schema, [("u", "A", 0), ("u", "B", 5)])
    assert_rows(cosine(to_cells(raw_ratings), ITEM), [("A", "B", 0.0, 1)])


def test_holdout_match_ignores_non_ascii_characters(spark):
    recs = make_df(spark, ENTRY_SCHEMA, [("u", "04é5X", 7, 1), ("u", "045X", 4, 2)])
    assert_rows(
        evaluate_lists(recs, parse_rating_matrix(spark, "u 0°45X 5, v 045X 5")),
        [(1.5, 2)],
    )


@pytest.mark.parametrize("axis", [ITEM, USER], ids=lambda axis: axis.name)
@pytest.mark.parametrize("exclude_seen", [False, True])
def test_recommendations_match_brute_force_when_hot_keys_are_split(
    spark, tight_limits, axis, exclude_seen
):
    rows = random_ratings(seed=1, n_users=25, n_books=20, n_rows=120)
    expected = brute_force.top_n_per_key(
        brute_force.compute_scores(rows, exclude_seen), 4
    )
    if axis == USER:
        rows = brute_force.transposed(rows)
        expected = brute_force.transposed(expected)
    model = NeighborModel.fit(make_ratings_df(spark, rows).repartition(3), axis)
    assert_rows(model.recommend(4, exclude_seen), expected)


class TestFittedModel:
    rows = random_ratings(seed=2, n_users=30, n_books=25, n_rows=150)

    @pytest.fixture(scope="class")
    @classmethod
    def model(cls, spark):
        return NeighborModel.fit(make_ratings_df(spark, cls.rows))

    def test_similarities_match_brute_force(self, model):
        pairs = brute_force.similarities(self.rows).items()
        expected = [
            (a, b, weight, n) for (a, b), (weight, n) in pairs if a < b and weight >= 0
        ]
        assert_rows(model.pairs, expected)

    def test_recommendations_for_target_users_match_brute_force(self, spark, model):
        targets = make_df(
            spark, "user_id string", [("3",), ("3",), ("7",), ("nobody",), (None,)]
        )
        all_recs = brute_force.top_n_per_key(brute_force.compute_scores(self.rows), 5)
        expected = [row for row in all_recs if row[0] in ("3", "7")]
        assert_rows(model.recommend_for(targets, 5), expected)

    def test_predictions_match_brute_force(self, spark, model):
        cells = [(str(user), str(book)) for user in range(32) for book in range(27)]
        targets = make_df(spark, "user_id string, item_id string", cells)
        assert_rows(model.predict(targets), brute_force.compute_scores(self.rows))

    def test_scoring_can_read_stored_neighbor_lists(self, model):
        edges = lists_to_edges(neighbor_lists(model.pairs))
        expected = brute_force.top_n_per_key(brute_force.compute_scores(self.rows), 5)
        assert_rows(top_scores(model.cells, edges, ITEM, 5), expected)

    def test_scores_are_aggregated_and_ranked_without_a_shuffle(self, model):
        plan_after_explode = get_physical_plan(model.recommend()).split(
            "Generate posexplode(item_id"
        )[0]
        assert "WindowGroupLimit" in plan_after_explode
        assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize("method", ["hash", "random"])
def test_split_is_disjoint_and_complete(spark, method):
    ratings = make_ratings_df(
        spark, random_ratings(seed=3, n_users=200, n_books=500, n_rows=1000)
    )
    splits = split_ratings(ratings, method=method)
    train, test = ([row.seq for row in split.collect()] for split in splits)
    assert sorted(train + test) == list(range(1000))
    assert 740 < len(train) < 860


def test_hash_split_assigns_duplicates_to_same_split(spark):
    ratings = make_ratings_df(
        spark, random_ratings(seed=4, n_users=5, n_books=9, n_rows=300)
    )
    train, test = split_ratings(ratings.repartition(5))
    assert train.join(test, ["user_id", "item_id"]).isEmpty()


def test_unknown_options_raise_value_error(spark):
    ratings = parse_rating_matrix(spark, TRAIN)
    with pytest.raises(ValueError, match="pairs"):
        NeighborModel.fit(ratings, ITEM, "some")
    with pytest.raises(ValueError, match="method"):
        split_ratings(ratings, method="coin")
