"""Tests for matching large recommendation sets against held-out ratings."""

from shelfmate.operators.evaluation import ListSizeHint, match_holdout
from shelfmate.operators.scoring import ENTRY_SCHEMA
from tests.helpers import make_df, limits, get_physical_plan
from tests.many_lists import ENTRY_ROWS, TEST_ROWS, TEST_SCHEMA


def test_batched_holdout_join_matches_unbatched(spark):
    recs = make_df(spark, ENTRY_SCHEMA, ENTRY_ROWS)
    holdout = make_df(spark, TEST_SCHEMA, TEST_ROWS)
    expected = match_holdout(recs, holdout)
    with limits(spark, task_rows=10):
        matches = match_holdout(recs, holdout, ListSizeHint("user_id", len(ENTRY_ROWS)))
    assert "MapInArrow" in get_physical_plan(matches)
    assert matches.dtypes == expected.dtypes
    assert sorted(matches.collect()) == sorted(expected.collect())
