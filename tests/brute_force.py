"""Brute-force reference implementation of the item-based recommender. For tiny inputs only.

Rows are ``(user, book, rating)``. Swap the first two fields to get the user-based recommender.
"""

from __future__ import annotations

import math


def transposed(rows: list[tuple]) -> list[tuple]:
    """Return the rows with their first two fields swapped."""
    return [(second, first, *rest) for first, second, *rest in rows]


def similarities(rows: list[tuple]) -> dict[tuple[str, str], tuple[float, int]]:
    """Return the cosine similarity and support for every ordered pair of co-rated books."""
    co_rated: dict[tuple[str, str], list] = {}
    for user, book, x in rows:
        for other_user, other_book, y in rows:
            if user == other_user and book != other_book:
                co_rated.setdefault((book, other_book), []).append((x, y))
    return {
        pair: (
            sum(x * y for x, y in co_ratings)
            / math.sqrt(
                sum(x * x for x, _ in co_ratings) * sum(y * y for _, y in co_ratings)
            ),
            len(co_ratings),
        )
        for pair, co_ratings in co_rated.items()
    }


def compute_scores(
    rows: list[tuple], exclude_seen: bool = False, decimals: int = 9
) -> list[tuple]:
    """Return ``(user, book, score)`` for every user-book pair that can be scored."""
    weights = {
        pair: cosine for pair, (cosine, _) in similarities(rows).items() if cosine >= 0
    }
    books = {book for _, book, _ in rows}
    scores = []
    for user in {user for user, _, _ in rows}:
        user_ratings = [(book, rating) for rater, book, rating in rows if rater == user]
        for target in books - {book for book, _ in user_ratings if exclude_seen}:
            terms = [
                (weights[book, target], r)
                for book, r in user_ratings
                if (book, target) in weights
            ]
            if terms:
                total_weight = sum(w for w, _ in terms)
                mean = (
                    sum(w * r for w, r in terms) / total_weight if total_weight else 0.0
                )
                scores.append((user, target, round(mean, decimals)))
    return scores


def top_n_per_key(scores: list[tuple], n: int) -> list[tuple]:
    """Return the top ``n`` rows per key (the first field), with their rank appended."""
    rows_by_key: dict[str, list] = {}
    for row in sorted(scores, key=lambda row: (row[2], row[1]), reverse=True):
        rows_by_key.setdefault(row[0], []).append(row)
    return [
        (*row, rank)
        for rows in rows_by_key.values()
        for rank, row in enumerate(rows[:n], 1)
    ]


def recommend_hybrid(rows: list[tuple], n: int) -> list[tuple]:
    """Return each user's top ``n`` unrated books by the mean of the item- and user-based scores.

    Output rows are ``(user, book, item_score, user_score, hybrid_score, rank)``.
    """
    model_scores = compute_scores(rows, True, 15), transposed(
        compute_scores(transposed(rows), True, 15)
    )
    scores_by_axis = [
        {(user, book): score for user, book, score in scores} for scores in model_scores
    ]
    hybrid_scores = []
    for cell in scores_by_axis[0] | scores_by_axis[1]:
        cell_scores = [scores[cell] for scores in scores_by_axis if cell in scores]
        hybrid_scores.append((*cell, round(sum(cell_scores) / len(cell_scores), 9)))
    return [
        (
            user,
            book,
            *(scores.get((user, book)) for scores in scores_by_axis),
            hybrid_score,
            rank,
        )
        for user, book, hybrid_score, rank in top_n_per_key(hybrid_scores, n)
    ]
