"""Tests for regrouping per-book lists into per-user pages, which is batched unless a user is a hot key."""

from shelfmate.operators import evaluation
from shelfmate.plans.recommendations import regroup_by_user
from tests.helpers import get_physical_plan, random_ratings, write_site_tables


def test_batched_regrouping_matches_unbatched(spark, tmp_path, monkeypatch):
    rows = random_ratings(seed=9, n_users=6, n_books=400, n_rows=500)
    write_site_tables(
        tmp_path, ratings=[(seq, *row[:2], str(row[2])) for seq, row in enumerate(rows)]
    )
    expected = sorted(regroup_by_user(spark, str(tmp_path)).collect())
    monkeypatch.setattr(evaluation, "fill_a_block", lambda *_: True)
    pages = regroup_by_user(spark, str(tmp_path))
    assert "MapInArrow" in get_physical_plan(pages)
    assert sorted(pages.collect()) == expected
    assert max(row.page for row in expected) > 0
