"""Tests for the consolidation job's output tables, using synthetic site data."""

from shelfmate import fit_recommender
from shelfmate.cli import main
from tests.comparison import assert_rows
from tests.helpers import at, write_site_tables


def test_row_counts_reconcile_and_output_can_train_a_model(spark, tmp_path, capsys):
    editions = [
        ("0000000019", "Salt"),
        ("000000006X", " SALT"),
        ("B", "Sea"),
        ("C", "Sky"),
    ]
    history = [
        ("u", "0000000019"),
        ("u", "B"),
        ("v", "C"),
        ("gone", "B"),
        ("u", "?"),
        (None, "B"),
    ]
    fraud_ring = [
        (f"r{user}", f"paid {book}", "10", at())
        for user in range(4)
        for book in range(3)
    ]
    widget = [
        ("u", "0-00-00006-x", "3", at()),
        ("v", "B", "0", at()),
        ("v", "B", "5", None),
        *fraud_ring,
    ]
    feed = [
        ("u", "000000006X", "rate", "8"),
        ("v", "C", "remove", None),
        ("v", "B", "RATE", "5"),
    ]
    write_site_tables(
        tmp_path,
        books=[(isbn, title, "Lund", None, None, None) for isbn, title in editions * 2],
        readers=[(user, None, None) for user in ("u", "v", "r0")],
        ratings=[(n, *row, "6") for n, row in enumerate(history)],
        widget_ratings=[(n, *row) for n, row in enumerate(widget)] * 2,
        rating_feed=[(n, *row, at(), at()) for n, row in enumerate(feed)] * 2,
    )
    command = ["consolidate", str(tmp_path), str(tmp_path / "out")]
    assert main(command) == 0
    counts = {
        "closed": 1,
        "invalid": 3,
        "kept": 3,
        "removal": 1,
        "ring": 12,
        "superseded": 3,
    }
    report = [
        f"{count} rows {status}" for status, count in (counts | {"unlisted": 1}).items()
    ]
    assert capsys.readouterr().out.splitlines() == report

    valid_df = spark.read.parquet(f"{tmp_path}/out/ratings")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(
        valid_df, [(1, "u", "B", 6.0), (2, "v", "B", 1.0), (3, "u", "0000000019", 8.0)]
    )
    reasons = [("invalid", 3), ("ring", 12), ("unlisted", 1)]
    assert_rows(quarantine_df.groupBy("reason").count(), reasons)
    assert_rows(
        fit_recommender(valid_df).recommend(exclude_seen=True),
        [("v", "0000000019", 1.0, 1)],
    )
    assert main(command) == 1
