"""Diversification returns the same results on its large-input and small-input code paths."""

import random

import pytest

from shelfmate.operators.lists import diversify
from shelfmate.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.helpers import make_df, limits, get_physical_plan


@pytest.mark.parametrize("penalty", [1, 0.25])
def test_diversify_processes_large_inputs_in_batches(spark, penalty):
    rng = random.Random(3)
    book_ids = [*map(str, range(24)), "é", "Z"]
    scores = [10.0, 10.0, 9.0, 8.75, 8.000000001, 0.0, -2.0]
    rows = [
        (f"u{user}", book, rng.choice(scores))
        for user in range(9)
        for book in book_ids[user * 3 :]
    ]
    candidates_df = materialize(
        make_df(spark, "user_id string, item_id string, score double", rows)
    )
    authors = ["Ann Lee", " ann  LEE", "Bo", "Cy", "", None]
    book_rows = [(book, rng.choice(authors)) for book in book_ids[:-3]]
    books_df = make_df(
        spark, "item_id string, author string", book_rows + book_rows[:4]
    )
    expected = list(
        map(tuple, diversify(candidates_df, books_df, 6, penalty).collect())
    )
    with limits(spark, task_rows=30, broadcast_bytes=1):
        diversified_df = diversify(candidates_df, books_df, 6, penalty)
    assert "Window" not in get_physical_plan(diversified_df)
    assert_rows(diversified_df, expected)
