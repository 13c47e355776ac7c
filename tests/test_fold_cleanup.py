"""Tests that cross-validation deletes each fold's scratch tables to limit disk usage."""

from pathlib import Path

from shelfmate.models import validation
from shelfmate.sources.scratch import get_shared_folder
from tests.helpers import random_ratings, make_ratings_df


def test_fold_cleanup_retains_only_error_metrics(spark):
    scratch_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    tables_before = set(scratch_dir.rglob("table-*"))
    errors = validation.cross_validate(
        make_ratings_df(spark, random_ratings(8, 9, 9, 60)), folds=2
    )
    assert sorted(row.fold for row in errors.collect()) == [0, 1]
    assert len(set(scratch_dir.rglob("table-*")) - tables_before) == 1
