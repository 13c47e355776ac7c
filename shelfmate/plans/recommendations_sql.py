"""DuckDB SQL equivalents of the queries in :mod:`shelfmate.plans.recommendations`."""

from shelfmate.plans.fragments_sql import (
    ALL_ENTRIES,
    IS_EXPLICIT_RATING,
    RATED,
    USER_PAGES,
    best,
    cosine,
    lists,
    normalize_name_sql,
    query,
    score_ctes,
    weighted_mean_ctes,
)

_AUTHORS = f"authors AS (SELECT DISTINCT item_id, {normalize_name_sql('author')} AS author FROM books)"

_REQUESTED_SEMI_JOIN = "SEMI JOIN page_requests USING (user_id, item_id)"

_BOTH_SCORES = (
    score_ctes("item", "rated"),
    score_ctes("user", "rated"),
    """both_scores AS MATERIALIZED (
        SELECT user_id, item_id, round(i.score, 9) AS item_score, round(u.score, 9) AS user_score,
            list_avg([i.score, u.score]) AS score
        FROM item_scores i FULL JOIN user_scores u USING (user_id, item_id))""",
)


def _candidates_sql(axis: str) -> str:
    return query(
        RATED,
        score_ctes(axis, "rated"),
        f"""SELECT user_id, item_id, src, similarity, n AS n_ratings, total / n AS mean_rating
        FROM {axis}_terms {_REQUESTED_SEMI_JOIN}""",
    )


def _scores(axis: str, which: str = _REQUESTED_SEMI_JOIN) -> str:
    select = (
        f"SELECT user_id, item_id, round(score, 9) AS score FROM {axis}_scores {which}"
    )
    return query(RATED, score_ctes(axis, "rated"), select)


ITEM_CANDIDATES = _candidates_sql("item")
USER_CANDIDATES = _candidates_sql("user")
ALL_ITEM_BASED_SCORES = _scores("item", which="")
ITEM_BASED_SCORES = _scores("item")
USER_BASED_SCORES = _scores("user")
TOP_ITEMS_PER_USER = query(RATED, lists("item", "rated"), ALL_ENTRIES)
TOP_USERS_PER_ITEM = query(RATED, lists("user", "rated"), ALL_ENTRIES)
REGROUP_BY_USER = query(RATED, lists("user", "rated"), USER_PAGES)
FLATTEN_RECOMMENDATIONS = query(RATED, lists("user", "rated", unseen=True), ALL_ENTRIES)
RECOMMEND_UNSEEN_BOOKS = query(RATED, lists("item", "rated", unseen=True), ALL_ENTRIES)

RECOMMEND_BY_SIMILAR_READERS = query(
    RATED,
    score_ctes("user", "rated"),
    best("user_scores", "user", 50, "rated"),
    ALL_ENTRIES,
)

RECOMMEND_NEAREST_NEIGHBORS = query(
    RATED,
    cosine("item", "rated"),
    """kept_edges AS (
        SELECT * FROM item_edges WHERE support >= 2 AND similarity > 0
        QUALIFY row_number() OVER (
            PARTITION BY src ORDER BY round(similarity, 9) DESC, support DESC, dst DESC) <= 20)""",
    weighted_mean_ctes("item", "rated", "kept_edges"),
    best("item_scores", "user", 50, "rated"),
    ALL_ENTRIES,
)

RECOMMEND_HYBRID = query(
    RATED,
    *_BOTH_SCORES,
    best("both_scores", "user", 50, "rated"),
    """SELECT user_id, item_id, item_score, user_score, entries.score, rank
    FROM entries JOIN both_scores USING (user_id, item_id)""",
)

RECOMMEND_WITH_FALLBACK = query(
    RATED,
    lists("item", "rated", n=10, unseen=True),
    "longest AS (SELECT count(DISTINCT item_id) AS n_books FROM rated GROUP BY user_id)",
    """chart AS (
        SELECT item_id, count(DISTINCT user_id) AS n_raters FROM rated GROUP BY item_id
        QUALIFY row_number() OVER (ORDER BY n_raters DESC, item_id DESC)
            <= 10 + (SELECT max(n_books) FROM longest))""",
    """offers AS (
        SELECT * RENAME (rank AS place), 'personal' AS source
        FROM entries SEMI JOIN readers USING (user_id)
        UNION ALL BY NAME
        SELECT *, 'popular' AS source FROM (SELECT user_id, chart.* FROM readers, chart)
        ANTI JOIN rated USING (user_id, item_id) ANTI JOIN entries USING (user_id, item_id))""",
    """SELECT user_id, item_id, score,
        row_number() OVER (
            PARTITION BY user_id ORDER BY place NULLS LAST, n_raters DESC, item_id DESC)::INT
            AS rank,
        source
    FROM offers QUALIFY rank <= 10""",
)

RECOMMEND_FOR_TARGETS = query(
    RATED,
    lists("item", "rated", unseen=True),
    """SELECT * FROM entries
    LEFT JOIN (SELECT DISTINCT item_id, title, author FROM books) USING (item_id)
    WHERE user_id IN (SELECT user_id FROM page_requests WHERE item_id IS NULL)""",
)

PREDICT_REQUESTED_RATINGS = query(
    RATED,
    *_BOTH_SCORES,
    """SELECT DISTINCT user_id, item_id, item_score, user_score
    FROM page_requests LEFT JOIN both_scores USING (user_id, item_id)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL""",
)

EXPLAIN_RECOMMENDATIONS = query(
    RATED,
    lists("item", "rated", n=10, unseen=True),
    """SELECT user_id, item_id, score, rank, count(*) AS n_sources,
        first(src ORDER BY round(similarity * total, 9) DESC, src DESC) AS because_item_id
    FROM entries JOIN item_terms USING (user_id, item_id) GROUP BY ALL""",
)

DIVERSIFY_RECOMMENDATIONS = query(
    RATED,
    lists("item", "rated", unseen=True),
    _AUTHORS,
    "offers AS MATERIALIZED (SELECT * FROM entries LEFT JOIN authors USING (item_id))",
    """picks AS (
        SELECT DISTINCT user_id, 0::DOUBLE AS score, []::VARCHAR[] AS taken, []::VARCHAR[] AS names
        FROM offers
        UNION ALL
        SELECT user_id, o.score, list_append(taken, item_id), list_append(names, author)
        FROM picks JOIN offers o USING (user_id)
        WHERE len(taken) < 10 AND NOT list_contains(taken, item_id)
        QUALIFY 1 = row_number() OVER (PARTITION BY user_id ORDER BY
            round(o.score - len([name FOR name IN names IF name = author]), 9) DESC, item_id DESC))
    """,
    """SELECT user_id, taken[-1] AS item_id, score, len(taken)::INT AS rank
    FROM picks WHERE len(taken) > 0""",
)

RECOMMEND_UNRATED_BOOKS = query(
    RATED,
    _AUTHORS,
    f"""offers AS (
        SELECT user_id, fresh.item_id, avg(number) AS score, count(*) AS n_marks
        FROM rated JOIN authors known USING (item_id)
        JOIN (SELECT * FROM authors ANTI JOIN rated USING (item_id)) fresh USING (author)
        WHERE {IS_EXPLICIT_RATING} GROUP BY ALL HAVING score >= 8)""",
    best("offers", "user", 10),
    "SELECT entries.*, n_marks FROM entries JOIN offers USING (user_id, item_id)",
)
