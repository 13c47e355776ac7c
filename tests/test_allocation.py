"""Tests for review copy allocation against a sequential greedy reference."""

from collections import Counter
from hashlib import md5
from shelfmate.plans.recommendations import allocate_review_copies
from shelfmate.plans.recommendations_sql import RECOMMEND_UNSEEN_BOOKS
from tests.comparison import assert_rows, run_sql

OFFERS_SCHEMA = "user_id string, item_id string, turn int"


def reference_allocation(offers, max_per_book, max_per_user):
    book_counts = Counter()
    user_counts = Counter()
    allocations = []
    for user, book, value in offers:
        if book_counts[book] < max_per_book and user_counts[user] < max_per_user:
            book_counts[book] += 1
            user_counts[user] += 1
            allocations.append((user, book, value, book_counts[book]))
    return allocations


def test_allocates_by_score_with_hash_tiebreak(spark, odd_data):
    offers_sql = f"""SELECT user_id, item_id, score FROM ({RECOMMEND_UNSEEN_BOOKS})
        SEMI JOIN readers USING (user_id) SEMI JOIN books USING (item_id)"""
    offers = [tuple(row.values()) for row in run_sql(offers_sql, odd_data).to_pylist()]
    offers.sort(
        key=lambda row: (-row[2], md5(f"11|{row[0]}|{row[1]}".encode()).hexdigest())
    )
    assert_rows(
        allocate_review_copies(spark, odd_data), reference_allocation(offers, 5, 3)
    )
