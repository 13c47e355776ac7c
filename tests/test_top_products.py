"""Tile scoring emits only candidates that can still reach the top N."""

import pyarrow as pa

from shelfmate.operators.top_products import _score_tile


def test_score_tile_excludes_seen_items_and_scores_below_threshold():
    users = {
        "user_id": ["a", "b", "a", "absent"],
        "user_factors": [[1.0], [1.0], None, None],
        "bar": [2.0, None, None, None],
        "seen": [None, None, [0], [1]],
    }
    items = {
        "item_id": ["x", "y", "z"],
        "item_factors": [[3.0], [2.0], [1.0]],
        "slot": [0, 1, 2],
    }
    candidates = _score_tile(pa.table(users), pa.table(items), 2).to_pylist()
    assert sorted(tuple(row.values()) for row in candidates) == [
        ("a", "y", 2.0),
        ("b", "x", 3.0),
        ("b", "y", 2.0),
    ]
