"""Tests that user-based recommendation error is computed in batches for large inputs."""

import pytest

from shelfmate.operators import evaluation
from shelfmate.plans.evaluations import evaluate_user_based
from tests.helpers import random_ratings, write_site_tables


def test_batched_saved_error_matches_unbatched(
    spark, tmp_path, monkeypatch, written_plans
):
    rows = random_ratings(seed=10, n_users=12, n_books=15, n_rows=120)
    write_site_tables(
        tmp_path, ratings=[(seq, *row[:2], str(row[2])) for seq, row in enumerate(rows)]
    )
    expected = evaluate_user_based(spark, str(tmp_path)).first()
    monkeypatch.setattr(evaluation, "fill_a_block", lambda *_: True)
    actual = evaluate_user_based(spark, str(tmp_path)).first()
    assert "MapInArrow" in written_plans[-1]
    assert actual.n_matched > 0 and tuple(actual) == pytest.approx(tuple(expected))
