"""Rating ring detection separates rings from similar legitimate groups. All data is synthetic."""

import random

from shelfmate.operators import rings as ring_search
from shelfmate.plans.insights import detect_rating_rings
from shelfmate.plans.insights_sql import DETECT_RATING_RINGS
from shelfmate.sources.tables import SCHEMAS
from tests.comparison import assert_rows, assert_same_table, run_sql
from tests.helpers import at, limits, write_site_tables


def group(user_prefix, size, ratings_by_book, hours_apart=1):
    """Build one rating per member and book, staggering members in time and cycling through each book's ratings."""
    return [
        (
            f"{user_prefix}{n}",
            book,
            ratings.split()[n % len(ratings.split())],
            at(hours=n * hours_apart),
        )
        for n in range(size)
        for book, ratings in ratings_by_book.items()
    ]


def test_detects_rings_without_flagging_legitimate_groups(spark, tmp_path):
    shill_rows = group(
        "shill", 6, {"own-1": "10", "own-2": "9 10", "rival": "1 2", "hit": "10"}
    )
    downvote_rows = group(
        "hater", 4, {"foe-1": "1", "foe-2": "1", "foe-3": "2", "hit": "10"}
    )
    staggered_rows = group(
        "relay", 4, dict.fromkeys(["slow-1", "slow-2", "slow-3"], "9"), 48
    )
    rotating_rows = [
        (f"turn{(book + n) % 9}", f"paid-{book}", "10", at(days=3 * book, hours=5 * n))
        for book in range(9)
        for n in range(5)
    ]
    legitimate_rows = [
        *group("bystander", 1, dict.fromkeys(["own-1", "hit", "classic-1"], "10")),
        *group(
            "friend", 2, dict.fromkeys(["classic-1", "classic-2", "classic-3"], "10")
        ),
        *group(
            "fan",
            8,
            dict.fromkeys(["saga-1", "saga-2", "saga-3", "saga-4"], "10"),
            48.001,
        ),
        *group("home", 3, dict.fromkeys(["cook-1", "cook-2", "cook-3", "cook-4"], "1")),
        *group("crowd", 30, dict.fromkeys(["hit", "sequel"], "10")),
        *group(
            "club", 6, {f"read-{n}": "9 10" if n < 2 else "4 6 7" for n in range(7)}
        ),
        *group("logger", 5, dict.fromkeys(["log-1", "log-2", "log-3"], "0")),
        *group("shill", 1, {"cover": "9"}) * 2,
    ]
    widget_rows = [
        (n, *row)
        for n, row in enumerate(
            shill_rows
            + downvote_rows
            + staggered_rows
            + rotating_rows
            + legitimate_rows
        )
    ]
    history = [
        ("critic", "6"),
        ("critic", "8"),
        ("critic", "0"),
        ("hater0", "1"),
        (None, "1"),
    ]
    ratings = [(n, user, "rival", rating) for n, (user, rating) in enumerate(history)]
    write_site_tables(
        tmp_path,
        widget_ratings=widget_rows + widget_rows[:5],
        rating_feed=[],
        ratings=ratings,
    )

    flagged_df = detect_rating_rings(spark, str(tmp_path))
    rings = {
        ("shill0", 6): shill_rows,
        ("hater0", 4): downvote_rows,
        ("relay0", 4): staggered_rows,
    }
    rings[("turn0", 9)] = rotating_rows
    expected = [
        (*ring, user, book) for ring, rows in rings.items() for user, book, *_ in rows
    ]
    assert_rows(
        flagged_df.select("ring_id", "ring_size", "user_id", "item_id"), expected
    )
    assert_rows(
        flagged_df.select("item_id", "history_mean").dropna().distinct(),
        [("rival", 7.0)],
    )


def test_rings_match_pairwise_sql_reference(spark, tmp_path, tight_limits):
    """Use skewed data: one user accounts for a third of the rows, as does one book."""
    rng, rows = random.Random(2), []
    for i in range(900):
        cluster = rng.randrange(6)
        user = "guest" if i % 3 == 0 else f"{cluster}-{rng.randrange(8)}"
        book = (
            "hit" if i % 9 < 3 else f"{cluster * (user != 'guest')}-{rng.randrange(4)}"
        )
        event_time = at(hours=12 * rng.randrange(20))
        rows.append(
            (i // 2, user, book, rng.choice(["10", "9", "9.5", "1", "5"]), event_time)
        )
    feed = [
        (n, user, book, "rate", rating, ts, at())
        for n, user, book, rating, ts in rows[::2]
    ]
    tables = {"widget_ratings": rows[1::2], "rating_feed": feed + feed[:9]}
    write_site_tables(tmp_path, **dict.fromkeys(SCHEMAS, []) | tables)
    expected = run_sql(DETECT_RATING_RINGS, tmp_path)
    assert len(expected["ring_id"].unique()) > 1
    assert_same_table(detect_rating_rings(spark, str(tmp_path)).toArrow(), expected)


def test_large_ring_avoids_all_pairs_expansion(spark, tmp_path, monkeypatch):
    """One small ring connects to the large ring through a single user; another is disconnected."""
    large_ring = group("bot", 400, dict.fromkeys(["A", "B", "C", "D"], "10"), 0.01)
    connected_ring = [
        (f"bot{n}", book, "1", at()) for n in (7, 900, 901) for book in "XYZ"
    ]
    isolated_ring = group("club", 5, {"D": "10", "P": "9", "Q": "9", "R": "9"})
    widget_rows = [
        (n, *row) for n, row in enumerate(large_ring + connected_ring + isolated_ring)
    ]
    write_site_tables(
        tmp_path, **dict.fromkeys(SCHEMAS, []) | {"widget_ratings": widget_rows}
    )
    edge_counts = []
    original_connected_components = ring_search.connected_components

    def spy_connected_components(edges_df):
        edge_counts.append(edges_df.count())
        return original_connected_components(edges_df)

    monkeypatch.setattr(ring_search, "connected_components", spy_connected_components)
    with limits(spark, hot_key_rows=2000):
        flagged_df = detect_rating_rings(spark, str(tmp_path))
    assert max(edge_counts) < 10 * 400
    assert_rows(flagged_df.select("ring_size").distinct(), [(402,), (5,)])
    assert_same_table(flagged_df.toArrow(), run_sql(DETECT_RATING_RINGS, tmp_path))
