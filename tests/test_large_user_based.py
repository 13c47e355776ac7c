"""Tests that the user-based job regroups and evaluates large recommendation sets in batches."""

import pytest

from shelfmate.jobs import recommend
from shelfmate.operators import evaluation
from tests.helpers import get_physical_plan, random_ratings


def test_batched_recommendations_and_error_match_unbatched(
    spark, tmp_path, monkeypatch
):
    rows = random_ratings(seed=6, n_users=12, n_books=15, n_rows=120)
    path = tmp_path / "ratings.csv"
    path.write_text(
        "".join(f'"{user}";"{book}";"{rating}"\n' for user, book, rating in rows)
    )
    expected = recommend.run_user_based(spark, str(path), str(tmp_path / "plain"))

    plans, original_write = {}, recommend.write_table

    def capture_plan_and_write(df, output_dir, *args, **kwargs):
        plans[output_dir.rpartition("/")[2]] = get_physical_plan(df)
        return original_write(df, output_dir, *args, **kwargs)

    monkeypatch.setattr(recommend, "write_table", capture_plan_and_write)
    monkeypatch.setattr(evaluation, "fill_a_block", lambda *_: True)
    actual = recommend.run_user_based(spark, str(path), str(tmp_path / "bundled"))
    assert "MapInArrow" in plans["recommendations"] and "MapInArrow" in plans["error"]
    assert sorted(actual.recommendations.collect()) == sorted(
        expected.recommendations.collect()
    )
    assert tuple(actual.error.first()) == pytest.approx(tuple(expected.error.first()))
