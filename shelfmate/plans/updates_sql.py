"""DuckDB SQL batch queries that reproduce the final results of :mod:`shelfmate.plans.updates`."""

from shelfmate.plans.fragments_sql import (
    ALL_ENTRIES,
    EVENTS,
    RATE_EVENTS,
    RATED,
    RATED_LINES,
    best,
    coratings,
    cosine,
    lists,
    parse_number_sql,
    query,
    score_ctes,
    weighted_mean_ctes,
)
from shelfmate.plans.insights_sql import DETECT_RATING_RINGS
from shelfmate.plans.preparation_sql import MERGE_BOOK_EDITIONS

_HISTORY_AND_FEED = """together AS MATERIALIZED (
    SELECT user_id, item_id, rating FROM rated
    UNION ALL
    SELECT user_id, item_id, rating FROM rates)"""

_LATEST_EVENTS = """deciding AS (
    SELECT * FROM feed_events QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC))"""

MERGE_RATING_FEED = query(
    RATED,
    EVENTS,
    _LATEST_EVENTS,
    """SELECT user_id, item_id, rating, event_id, rated_at FROM deciding WHERE kind = 'rate'
    UNION ALL
    SELECT user_id, item_id, arg_max(rating, seq), NULL, NULL
    FROM rated ANTI JOIN deciding USING (user_id, item_id) GROUP BY user_id, item_id""",
)

CONSOLIDATE_RATINGS = query(
    f"withheld AS MATERIALIZED ({DETECT_RATING_RINGS})",
    f"catalogue AS MATERIALIZED ({MERGE_BOOK_EDITIONS})",
    """raw_rows AS (
        SELECT 'feed' AS source, event_id AS row_id, user_id, item_id, kind, rating_text, rated_at
        FROM rating_feed
        UNION
        SELECT 'widget', entry_id, user_id, item_id, 'rate', rating_text, rated_at
        FROM widget_ratings
        UNION
        SELECT 'history', seq, user_id, item_id, 'rate', rating_text, NULL FROM ratings)""",
    f"""normalised AS (
        SELECT *, {parse_number_sql("rating_text")} AS number,
            regexp_replace(replace(item_id, 'x', 'X'), '[^0-9X]', '', 'g') AS digits,
            if(length(digits) BETWEEN 7 AND 9, lpad(digits, 10, '0'), digits) AS normal
        FROM raw_rows)""",
    """screened AS (
        SELECT r.*, coalesce(typed.work_id, repaired.work_id) AS work, CASE
            WHEN r.user_id IS NULL OR r.item_id IS NULL
                OR (rated_at IS NULL AND r.source <> 'history')
                OR coalesce(kind, '') NOT IN ('rate', 'remove') THEN 'invalid'
            WHEN w.ring_id IS NOT NULL THEN 'ring'
            WHEN r.user_id NOT IN (SELECT user_id FROM readers) THEN 'closed'
            WHEN work IS NULL THEN 'unlisted' END AS reason
        FROM normalised r
        LEFT JOIN withheld w ON w.source = r.source AND w.row_id = r.row_id
        LEFT JOIN catalogue typed ON typed.item_id = r.item_id
        LEFT JOIN catalogue repaired ON repaired.item_id = r.normal)""",
    """placed AS (
        SELECT *, row_number() OVER (
            PARTITION BY user_id, work, reason
            ORDER BY rated_at DESC NULLS LAST, source = 'feed' DESC, row_id DESC) AS age
        FROM screened)""",
    """SELECT source, row_id, user_id, work AS work_id,
        CASE WHEN reason IS NOT NULL THEN reason WHEN age > 1 THEN 'superseded'
             WHEN kind = 'remove' THEN 'removal' ELSE 'kept' END AS fate,
        CASE WHEN fate <> 'kept' THEN NULL WHEN number IS NULL THEN 3 WHEN number = 0 THEN 1
             ELSE number END AS rating
    FROM placed""",
)

_LATEST_RATINGS = query(
    RATED,
    "SELECT user_id, item_id, arg_max(rating, seq) AS rating FROM rated GROUP BY ALL",
)


def _recommendation_ranks_sql(ratings_sql: str) -> str:
    ratings_cte = f"held AS MATERIALIZED ({ratings_sql})"
    select = "SELECT user_id, item_id, rank FROM entries"
    return query(ratings_cte, lists("item", "held", unseen=True), select)


PUBLISH_LIST_CHANGES = query(
    f"old_lists(user_id, item_id, old_rank) AS ({_recommendation_ranks_sql(_LATEST_RATINGS)})",
    f"new_lists(user_id, item_id, new_rank) AS ({_recommendation_ranks_sql(MERGE_RATING_FEED)})",
    """SELECT user_id, item_id,
        CASE WHEN old_rank IS NULL THEN 'insert' WHEN new_rank IS NULL THEN 'delete' ELSE 'move' END
            AS change,
        old_rank, new_rank
    FROM old_lists FULL JOIN new_lists USING (user_id, item_id)
    WHERE old_rank IS DISTINCT FROM new_rank""",
)

PURGE_CLOSED_ACCOUNTS = query(
    RATED,
    coratings("item", "rated"),
    """weighed AS (
        SELECT *, if(shared IN (SELECT user_id FROM readers), times, 0) AS kept
        FROM item_coratings)""",
    """SELECT a AS item_a, b AS item_b, if(sum(kept) = 0, 'delete', 'update') AS change,
        sum(times * x * y) / sqrt(sum(times * x * x) * sum(times * y * y)) AS old_similarity,
        sum(times)::BIGINT AS old_support,
        sum(kept * x * y) / nullif(sqrt(sum(kept * x * x) * sum(kept * y * y)), 0)
            AS new_similarity,
        sum(kept)::BIGINT AS new_support
    FROM weighed GROUP BY a, b HAVING new_support < old_support""",
)

STREAM_INGEST_RATINGS = query(
    RATED_LINES,
    "SELECT user_id, item_id, rating, count(*) AS n_lines FROM rated GROUP BY ALL",
)

STREAM_BOOK_MEANS = query(
    EVENTS,
    _LATEST_EVENTS,
    """SELECT item_id, count(*) FILTER (kind = 'rate') AS n_raters,
        avg(rating) FILTER (kind = 'rate') AS mean_rating
    FROM deciding GROUP BY item_id""",
)

STREAM_TRENDING_BOOKS = query(
    RATE_EVENTS,
    """SELECT day, item_id, count(DISTINCT user_id) AS n_raters, count(*) AS n_events,
        row_number() OVER (
            PARTITION BY day ORDER BY n_raters DESC, n_events DESC, item_id DESC)::INT AS rank
    FROM timely GROUP BY day, item_id QUALIFY rank <= 20""",
)

STREAM_RATING_SESSIONS = query(
    RATE_EVENTS,
    """paused AS (
        SELECT *, epoch_us(rated_at)
            - epoch_us(lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) AS pause
        FROM timely)""",
    """numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY rated_at)
            AS sitting
        FROM paused)""",
    """SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_events,
        count(DISTINCT item_id) AS n_books
    FROM numbered GROUP BY user_id, sitting""",
)

STREAM_ITEM_COSINE = query(
    RATED,
    RATE_EVENTS,
    _HISTORY_AND_FEED,
    cosine("item", "together"),
    "SELECT a AS item_a, b AS item_b, similarity, support FROM item_cosine",
)

STREAM_REFRESH_RECOMMENDATIONS = query(
    RATED,
    RATE_EVENTS,
    _HISTORY_AND_FEED,
    cosine("item", "rated"),
    "active AS (SELECT * FROM together SEMI JOIN rates USING (user_id))",
    weighted_mean_ctes("item", "active"),
    best("item_scores", "user", 10, "active"),
    ALL_ENTRIES,
)

STREAM_ERROR_MONITOR = query(
    RATED,
    RATE_EVENTS,
    score_ctes("item", "rated"),
    """SELECT day, count(*) AS n_events, count(score) AS n_scored, avg(abs(score - rating)) AS mae
    FROM rates LEFT JOIN item_scores USING (user_id, item_id) GROUP BY day""",
)

STREAM_SERVE_REQUESTS = query(
    RATED,
    cosine("item", "rated"),
    """SELECT request_id, dst AS item_id, similarity, support,
        row_number() OVER (
            PARTITION BY request_id ORDER BY round(similarity, 9) DESC, support DESC, dst DESC)::INT
            AS rank
    FROM (SELECT DISTINCT * FROM page_requests) asked JOIN item_edges ON asked.item_id = src
    ANTI JOIN rated ON rated.user_id = asked.user_id AND rated.item_id = dst
    QUALIFY rank <= 5""",
)

STREAM_REQUEST_CONVERSIONS = query(
    RATE_EVENTS,
    """SELECT request_id, r.user_id, r.item_id, event_id, rated_at
    FROM page_requests r LEFT JOIN timely e ON r.user_id = e.user_id AND r.item_id = e.item_id
        AND epoch_us(rated_at) - epoch_us(requested_at) BETWEEN 0 AND 1800000000
    WHERE r.user_id IS NOT NULL AND r.item_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id)""",
)
