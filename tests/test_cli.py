"""Tests for the CLI. The rating files, including the malformed line, are synthetic."""

import json

import pytest

from shelfmate.cli import main
from shelfmate.jobs.rebuild import RebuildJob
from shelfmate.plans.updates_sql import (
    PUBLISH_LIST_CHANGES,
    PURGE_CLOSED_ACCOUNTS,
)
from shelfmate.streaming.item_cosine import StreamingItemCosine
from tests.comparison import assert_rows, run_sql
from tests.helpers import at, make_df

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


@pytest.fixture
def files(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("u;A;5\nu;B;0\nv;B;n/a")
    (tmp_path / "in" / "bad.csv").write_text("u,C,5")
    return tmp_path / "in"


def test_recommender_writes_output_and_refuses_to_overwrite(files, tmp_path, capsys):
    command = ["user-based", files, tmp_path / "out", "--format=json", "--top=1"]
    assert run(*command) == 0
    assert "mean absolute error" in capsys.readouterr().out
    (metrics_file,) = (tmp_path / "out" / "error").glob("*.json")
    assert json.loads(metrics_file.read_text()).keys() == {"mae", "n_matched"}
    assert run(*command) == 1
    assert "refusing to overwrite" in capsys.readouterr().err


def test_validation_report(spark, files, tmp_path):
    assert run("validate", files, tmp_path / "report") == 0
    report = spark.read.json(str(tmp_path / "report")).select("file_name", "passed")
    assert_rows(report, [("good.csv", True), ("bad.csv", False)])


def test_strict_ingest_reports_invalid_file(files, tmp_path, capsys):
    assert run("ingest", files, tmp_path / "out", "--strict") == 1
    assert "bad.csv" in capsys.readouterr().err


def test_landing_files_to_streaming_model_end_to_end(spark, files, tmp_path):
    site_dir, landing_dir, stream_dir = (
        tmp_path / name for name in ("site", "landing", "live")
    )
    event = (1, "v", "A", "rate", "4", at(), at())
    make_df(spark, "rating_feed", [event]).write.parquet(
        str(landing_dir / "rating_feed")
    )
    assert (
        run("stream", "item-cosine", landing_dir, stream_dir, "--model", site_dir) == 1
    )

    assert run("watch", files, tmp_path / "loaded") == 0
    assert run("rebuild", tmp_path / "loaded" / "ratings", site_dir, "--build=1") == 0
    assert_rows(
        RebuildJob(spark, str(site_dir)).published_lists(), [("v", "A", 3.0, 1)]
    )

    assert (
        run("stream", "item-cosine", landing_dir, stream_dir, "--model", site_dir) == 0
    )
    assert_rows(
        StreamingItemCosine(spark, str(stream_dir)).result(),
        [("A", "B", 17 / (41 * 10) ** 0.5, 2)],
    )


def test_purge_reports_directories_pending_deletion(small_data, tmp_path, capsys):
    assert run("purge", small_data, tmp_path) == 0
    summary, ratings, similarity = capsys.readouterr().out.splitlines()
    assert (
        summary
        == f"{run_sql(PURGE_CLOSED_ACCOUNTS, small_data).num_rows} book pairs changed"
    )
    assert f"{tmp_path}/ratings/version=0000000000-" in ratings
    assert f"{tmp_path}/similarity/version=0000000000-" in similarity


def test_publish(small_data, tmp_path, capsys):
    assert run("publish", small_data, tmp_path) == 0
    n_changes = run_sql(PUBLISH_LIST_CHANGES, small_data).num_rows
    assert capsys.readouterr().out == f"{n_changes} list entries changed\n"


def test_query_by_name(spark, small_data, tmp_path, capsys):
    assert run("list") == 0
    assert "baseline_errors" in capsys.readouterr().out
    assert run("query", "baseline_errors", small_data, tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
