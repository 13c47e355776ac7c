"""Tests for nesting large recommendation sets into per-user lists in batches."""

import math

import pytest

from shelfmate.operators.evaluation import ListSizeHint
from shelfmate.operators.lists import lists_by_user
from shelfmate.operators.scoring import ENTRY_SCHEMA
from tests.helpers import make_df, limits, get_physical_plan
from tests.many_lists import ENTRY_ROWS

EDGE_CASE_ROWS = [
    ("u1", "nan", math.nan, 1),
    ("u1", "none", None, 1),
    (None, "1", 2.0, 1),
]


@pytest.mark.parametrize("page_size", [None, 2])
@pytest.mark.parametrize("users", [None, ["u1", "u1", "u2", "idle", None]])
def test_batched_nesting_matches_unbatched(spark, users, page_size):
    recs = make_df(spark, ENTRY_SCHEMA, ENTRY_ROWS + EDGE_CASE_ROWS)
    users = users and make_df(spark, "user_id string", zip(users))
    expected = lists_by_user(recs, users, page_size)
    with limits(spark, task_rows=15):
        actual = lists_by_user(
            recs, users, page_size, ListSizeHint("user_id", len(ENTRY_ROWS))
        )
    assert "MapInArrow" in get_physical_plan(actual)
    assert actual.dtypes == expected.dtypes
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))
