"""DuckDB SQL reference queries for :mod:`shelfmate.plans.insights`."""

from shelfmate.plans.fragments_sql import (
    EVENTS,
    IS_EXPLICIT_RATING,
    EXPLICIT_RATINGS,
    RATED,
    normalize_name_sql,
    query,
    cleaned_ratings_cte,
)
from shelfmate.plans.preparation_sql import CLEAN_READERS

_PUBLISHER = normalize_name_sql("replace(publisher, '&amp;', '&')")

BOOK_RATING_STATS = query(
    RATED,
    f"""kept AS (
        SELECT item_id, if({IS_EXPLICIT_RATING}, number, NULL) AS mark FROM rated
        QUALIFY seq = max(seq) OVER (PARTITION BY user_id, item_id))""",
    """per_book AS (
        SELECT item_id, count(*) AS n_raters, count(mark) AS n_marks, avg(mark) AS mean_mark,
            (coalesce(sum(mark), 0) + 10 * (SELECT avg(mark) FROM kept)) / (count(mark) + 10)
                AS damped_mean
        FROM kept GROUP BY item_id)""",
    """SELECT *,
        row_number() OVER (ORDER BY round(damped_mean, 9) DESC, n_raters DESC, item_id DESC) AS rank
    FROM per_book""",
)

TOP_BOOKS_BY_SEGMENT = query(
    RATED,
    f"""fans AS (
        SELECT coalesce(country, 'unknown') AS country,
            CASE WHEN age <= 24 THEN '5-24' WHEN age <= 44 THEN '25-44'
                 WHEN age <= 100 THEN '45-100' ELSE 'unknown' END AS age_band,
            item_id, count(DISTINCT user_id) AS n_fans
        FROM rated JOIN ({CLEAN_READERS}) USING (user_id)
        WHERE number BETWEEN 8 AND 10 GROUP BY ALL)""",
    """SELECT *, row_number() OVER (
        PARTITION BY country, age_band ORDER BY n_fans DESC, item_id DESC)::INT AS rank
    FROM fans QUALIFY rank <= 10""",
)

RATING_MATRIX_SUMMARY = query(
    RATED,
    f"""SELECT (SELECT count(*) FROM ratings) AS n_rows,
        (SELECT count(*) FROM ratings) - count(*) AS n_null_ids,
        count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_books,
        count(DISTINCT (user_id, item_id)) AS n_cells,
        (SELECT count(*) FROM (SELECT 1 FROM rated GROUP BY user_id, item_id HAVING count(*) > 1))
            AS n_repeated_cells,
        n_cells / nullif(n_users * n_books, 0) AS density,
        count(*) FILTER (number = 0) AS n_zero, count(*) FILTER (number IS NULL) AS n_imputed,
        count(*) FILTER (number <> 0 AND NOT {IS_EXPLICIT_RATING}) AS n_out_of_range,
        (SELECT count(DISTINCT user_id) FROM rated ANTI JOIN readers USING (user_id))
            AS n_unknown_users,
        (SELECT count(DISTINCT item_id) FROM rated ANTI JOIN books USING (item_id))
            AS n_unknown_books
    FROM rated""",
)

FLAG_OUTLIER_RATERS = query(
    RATED,
    EXPLICIT_RATINGS,
    """deviations AS (
        SELECT own.user_id, own.mark - avg(other.mark) AS deviation
        FROM marks own JOIN marks other
            ON own.item_id = other.item_id AND own.user_id <> other.user_id
        GROUP BY own.user_id, own.item_id, own.mark)""",
    """SELECT user_id, count(*) AS n_books, round(avg(deviation), 9) AS mean_deviation,
        round(avg(abs(deviation)), 9) AS mean_abs_deviation, mean_abs_deviation >= 3 AS flagged
    FROM deviations GROUP BY user_id HAVING n_books >= 3""",
)

# Exact counts used to validate the approximate publisher reach.
EXACT_PUBLISHER_REACH = query(
    RATED,
    f"""SELECT coalesce({_PUBLISHER}, 'unknown') AS publisher, count(*) AS n_ratings,
        count(DISTINCT user_id) AS n_users
    FROM rated JOIN (SELECT DISTINCT item_id, publisher FROM books) USING (item_id) GROUP BY ALL""",
)

_TIMED_RATINGS = """(
    SELECT 'widget' AS source, entry_id AS row_id, user_id, item_id, rating_text, rated_at
    FROM widget_ratings
    UNION
    SELECT 'feed', event_id, user_id, item_id, rating_text, rated_at
    FROM rating_feed WHERE kind = 'rate')"""

DETECT_RATING_RINGS = query(
    RATED,
    cleaned_ratings_cte("timed", _TIMED_RATINGS),
    "pushes AS (FROM timed WHERE number BETWEEN 9 AND 10 OR number BETWEEN 1 AND 2)",
    """matched AS MATERIALIZED (
        SELECT x.source, x.row_id, x.user_id, x.item_id, x.number AS mark, y.user_id AS ally
        FROM pushes x JOIN pushes y ON x.item_id = y.item_id AND (x.number > 2) = (y.number > 2)
        WHERE x.user_id <> y.user_id
            AND abs(epoch_us(x.rated_at) - epoch_us(y.rated_at)) <= 48 * 3600000000)""",
    """linked AS MATERIALIZED (
        SELECT user_id, ally FROM matched GROUP BY ALL HAVING count(DISTINCT item_id) >= 3)""",
    """reached(user_id, member) AS (
        SELECT user_id, user_id FROM linked
        UNION
        SELECT r.user_id, l.ally FROM reached r JOIN linked l ON r.member = l.user_id)""",
    """members AS MATERIALIZED (
        SELECT user_id, min(member) AS ring_id, count(*) AS ring_size
        FROM reached GROUP BY user_id HAVING ring_size >= 4)""",
    f"""means AS (
        SELECT item_id, avg(number) AS history_mean
        FROM rated ANTI JOIN members USING (user_id) WHERE {IS_EXPLICIT_RATING} GROUP BY item_id)""",
    """SELECT DISTINCT source, row_id, m.user_id, item_id, mark, own.ring_id, own.ring_size,
        history_mean
    FROM matched m JOIN members own ON own.user_id = m.user_id
    JOIN members other ON other.user_id = m.ally AND other.ring_id = own.ring_id
    LEFT JOIN means USING (item_id)""",
)


def _known(side: str) -> str:
    """Build CTEs that aggregate the user's or book's latest ratings as of each request."""
    return f"""known_of_{side} AS (
        SELECT request_id, rating, d.item_id = v.item_id AS is_own
        FROM views v JOIN decisions d ON d.{side}_id = v.{side}_id
        WHERE received_at IS NULL OR received_at < requested_at
        QUALIFY 1 = row_number() OVER (
            PARTITION BY request_id, d.user_id, d.item_id
            ORDER BY rated_at DESC NULLS LAST, turn DESC)),
    of_{side} AS (
        SELECT request_id, count(rating) AS n, avg(rating) AS mean,
            max(rating) FILTER (is_own) AS own_rating
        FROM known_of_{side} GROUP BY request_id)"""


SNAPSHOT_PAGE_VIEWS = query(
    RATED,
    EVENTS,
    "views AS MATERIALIZED (SELECT DISTINCT * FROM page_requests)",
    """decisions AS MATERIALIZED (
        SELECT user_id, item_id, if(kind = 'rate', rating, NULL) AS rating, event_id AS turn,
            rated_at, received_at
        FROM feed_events
        UNION ALL
        SELECT user_id, item_id, rating, seq, NULL, NULL FROM rated)""",
    _known("user"),
    _known("item"),
    """SELECT request_id, user_id, item_id, coalesce(u.n, 0) AS n_user_ratings, u.mean AS user_mean,
        coalesce(i.n, 0) AS n_item_ratings, i.mean AS item_mean, u.own_rating
    FROM views LEFT JOIN of_user u USING (request_id) LEFT JOIN of_item i USING (request_id)""",
)
