"""Tests for recommendation error on large inputs, which are joined to held-out ratings in batches."""

import pytest

from shelfmate.operators.evaluation import ListSizeHint, evaluate_lists
from shelfmate.operators.scoring import ENTRY_SCHEMA
from shelfmate.sources.sinks import write_table
from tests.helpers import make_df, limits, get_physical_plan
from tests.many_lists import ENTRY_ROWS, TEST_ROWS, TEST_SCHEMA


@pytest.mark.parametrize("per", ["user_id", "item_id"])
def test_batched_error_matches_unbatched(spark, per):
    recs = make_df(spark, ENTRY_SCHEMA, ENTRY_ROWS)
    holdout = make_df(spark, TEST_SCHEMA, TEST_ROWS)
    with limits(spark, task_rows=10):
        error = evaluate_lists(recs, holdout, ListSizeHint(per, len(ENTRY_ROWS)))
    assert "MapInArrow" in get_physical_plan(error)
    assert tuple(error.first()) == pytest.approx(
        tuple(evaluate_lists(recs, holdout).first())
    )


def test_json_can_be_compressed(spark, tmp_path):
    recs = make_df(spark, ENTRY_SCHEMA, ENTRY_ROWS)
    saved = write_table(
        recs, str(tmp_path / "out"), file_format="json", compression="gzip"
    )
    assert {path.suffix for path in (tmp_path / "out").glob("part-*")} == {".gz"}
    assert sorted(map(tuple, saved.collect())) == sorted(ENTRY_ROWS)
