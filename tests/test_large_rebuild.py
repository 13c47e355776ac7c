"""Tests that a large rebuild runs on encoded IDs but still saves and publishes string IDs."""

from shelfmate.jobs.rebuild import RebuildJob
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import limits, random_ratings, make_ratings_df

ROWS = random_ratings(seed=8, n_users=20, n_books=25, n_rows=90)


def test_packed_arrays_are_not_shuffled_per_rating(spark, tmp_path, written_plans):
    job = RebuildJob(spark, str(tmp_path))
    with limits(spark, task_rows=20, broadcast_bytes=1):
        job.run(make_ratings_df(spark, ROWS), build=1, n=3)
    assert not any("collect_list" in plan for plan in written_plans)
    cosines = brute_force.similarities(ROWS).items()
    expected_pairs = [
        (a, b, *stats) for (a, b), stats in cosines if a < b and stats[0] >= 0
    ]
    assert_rows(job.similarity.read(), expected_pairs)
    assert_rows(
        job.published_lists(),
        brute_force.top_n_per_key(brute_force.compute_scores(ROWS, True), 3),
    )
    assert {path.suffixes[-2] for path in tmp_path.rglob("part-*.parquet")} == {".zstd"}
