"""Tests for paginating large recommendation sets that are not skewed by user."""

from shelfmate.operators.lists import lists_by_user
from tests.helpers import make_df, limits, get_physical_plan


def test_pagination_uses_single_shuffle(spark, written_plans):
    rows = [(f"u{i % 9}" if i else None, f"b{i}", float(i % 4)) for i in range(60)]
    recs = make_df(spark, "user_id string, item_id string, score double", rows)
    expected = lists_by_user(recs, page_size=3).collect()
    written_plans.clear()
    with limits(spark, task_rows=20):
        pages = lists_by_user(recs, page_size=3)
    assert not any("rangepartitioning" in plan for plan in written_plans)
    assert get_physical_plan(pages).count("Exchange") == 1
    assert sorted(pages.collect()) == sorted(expected)
