"""Random walks with multiple heavy users match brute-force path enumeration."""

from collections import Counter, defaultdict

from shelfmate.operators import walks
from tests.comparison import assert_rows
from tests.helpers import limits, make_interactions_df

HEAVY_USER_ITEM_COUNT = 100


def brute_force_random_walk(interactions, n):
    books_by_user = defaultdict(set)
    users_by_book = defaultdict(set)
    for user, book in interactions:
        books_by_user[user].add(book)
        users_by_book[book].add(user)
    for user, seen_books in books_by_user.items():
        probabilities = Counter()
        for book in seen_books:
            for neighbor in users_by_book[book]:
                prob = 1 / (
                    len(seen_books)
                    * len(users_by_book[book])
                    * len(books_by_user[neighbor])
                )
                probabilities.update(
                    dict.fromkeys(books_by_user[neighbor] - seen_books, prob)
                )
        ranked = sorted(
            ((round(prob, 12), target) for target, prob in probabilities.items()),
            reverse=True,
        )
        yield from (
            (user, target, probabilities[target], rank)
            for rank, (_, target) in enumerate(ranked[:n], 1)
        )


def test_avoids_item_pair_expansion_for_equally_heavy_users(spark, monkeypatch):
    interactions = [
        (f"hoarder {n}", str(90 * n + book))
        for n in range(4)
        for book in range(HEAVY_USER_ITEM_COUNT)
    ]
    interactions += [
        (str(user), str(book))
        for user in range(30)
        for book in (7 * user, 11 * user + 3)
    ]
    join_row_counts = []
    original_aggregate_paths = walks.aggregate_paths

    def spy_aggregate_paths(tiles, **kwargs):
        join_row_counts.append(tiles.total_rows)
        return original_aggregate_paths(tiles, **kwargs)

    monkeypatch.setattr(walks, "aggregate_paths", spy_aggregate_paths)
    with limits(spark, hot_key_rows=500):
        recs_df = walks.recommend_by_random_walk(
            make_interactions_df(spark, interactions), 3
        )
    assert max(join_row_counts) < HEAVY_USER_ITEM_COUNT**2
    assert_rows(recs_df, list(brute_force_random_walk(interactions, 3)))
