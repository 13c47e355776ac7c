"""Synthetic recommendations and held-out ratings with non-ASCII IDs, ties, duplicates and skew."""

BOOKS = ["1", "1é", "2", "3", "é", "ü", "4"]
ENTRY_ROWS = [
    (f"u{user}", book, float((user + i) % 3), i + 1)
    for user in range(14)
    for i, book in enumerate(BOOKS)
    if (user + i) % 5
]
TEST_SCHEMA = "seq bigint, user_id string, item_id string, rating double"
TEST_ROWS = [
    *(
        (seq, f"u{seq % 16}", [*BOOKS, "ñ2"][seq % 7 + seq % 2], seq % 4 + 1.0)
        for seq in range(60)
    ),
    *((100 + seq, "u1", "1", seq / 4) for seq in range(30)),
    *((200 + seq, "u2", str(seq), 5.0) for seq in range(30)),
    (300, None, "1", 5.0),
    (301, "u3", None, 5.0),
]
