"""DuckDB SQL equivalents of the queries in :mod:`shelfmate.plans.preparation`."""

from shelfmate.plans.fragments_sql import (
    OPPOSITE_AXIS,
    PARSED_LINES,
    RATED,
    RATED_LINES,
    SPLIT_BUCKET,
    normalize_name_sql,
    parse_number_sql,
    query,
    union,
)

_NUMBER = parse_number_sql("rating_text")


def _unescape_ampersands(column: str) -> str:
    return f"replace({column}, '&amp;', '&')"


def _clean_text_column(column: str) -> str:
    collapsed = (
        f"regexp_replace({_unescape_ampersands(column)}, '[[:space:]]+', ' ', 'g')"
    )
    return f"nullif(trim({collapsed}, ' '), '') AS {column}"


SCAN_RATING_LINES = "SELECT file_name, line_text FROM rating_lines"

INGEST_RATINGS = query(
    RATED_LINES,
    """SELECT user_id, item_id, rating,
        CASE WHEN number IS NULL THEN 'imputed' WHEN number = 0 THEN 'zero' ELSE 'given' END
            AS origin
    FROM rated""",
)

VALIDATE_RATING_FILES = query(
    PARSED_LINES,
    f"""placed AS (
        SELECT *, {_NUMBER} AS number, status IN ('malformed', 'missing_id') AS is_bad,
            row_number() OVER (PARTITION BY file_name ORDER BY seq) AS place
        FROM parsed)""",
    """SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (status = 'malformed') AS n_malformed,
        count(*) FILTER (status = 'header') AS n_headers,
        count(*) FILTER (status = 'missing_id') AS n_missing_id,
        count(*) FILTER (status = 'rating') AS n_ratings,
        count(*) FILTER (status = 'rating' AND number = 0) AS n_zero,
        count(*) FILTER (status = 'rating' AND number IS NULL) AS n_imputed,
        min(place) FILTER (is_bad) AS first_bad_line, NOT bool_or(is_bad) AS passed
    FROM placed GROUP BY file_name""",
)

IMPUTE_INVALID_RATINGS = f"SELECT seq, coalesce({_NUMBER}, 3) AS rating FROM ratings"

FLOOR_ZERO_RATINGS = (
    f"SELECT seq, if({_NUMBER} = 0, 1, {_NUMBER}) AS rating FROM ratings"
)

CLEAN_BOOKS = f"""
    SELECT DISTINCT item_id, {_clean_text_column("title")}, {_clean_text_column("author")},
        if(regexp_full_match(year_text, ' *[0-9]{{4}} *')
           AND TRY_CAST(year_text AS INT) BETWEEN 1450 AND 2025,
           TRY_CAST(year_text AS INT), NULL) AS pub_year,
        {_clean_text_column("publisher")}
    FROM books"""

CLEAN_READERS = """
    SELECT user_id, piece[1] AS town,
        if(len(piece) >= 3, piece[-2], NULL) AS region,
        if(len(piece) >= 3, piece[-1], NULL) AS country,
        if(regexp_full_match(age_text, ' *[0-9]+ *')
           AND TRY_CAST(age_text AS INT) BETWEEN 5 AND 100, TRY_CAST(age_text AS INT), NULL) AS age
    FROM (SELECT *, [nullif(nullif(trim(part, ' '), ''), 'n/a')
                     FOR part IN string_split(lower(location), ',')] AS piece
          FROM readers)"""

REPAIR_BOOK_IDS = query(
    """typed AS (
        SELECT item_id, count(*) AS n_ratings,
            regexp_replace(replace(item_id, 'x', 'X'), '[^0-9X]', '', 'g') AS kept,
            if(length(kept) BETWEEN 7 AND 9, lpad(kept, 10, '0'), kept) AS normal
        FROM ratings WHERE item_id IS NOT NULL GROUP BY item_id)""",
    """checked AS (
        SELECT *, CASE
            WHEN item_id IN (SELECT item_id FROM books) THEN 'listed'
            WHEN normal IN (SELECT item_id FROM books) THEN 'repaired'
            WHEN regexp_full_match(normal, '[0-9]{9}[0-9X]') AND list_sum(
                [(11 - k) * (strpos('0123456789X', normal[k]) - 1) FOR k IN range(1, 11)]) % 11 = 0
                THEN 'unlisted'
            ELSE 'invalid' END AS status
        FROM typed)""",
    """SELECT item_id,
        CASE status WHEN 'listed' THEN item_id WHEN 'invalid' THEN NULL ELSE normal END AS isbn,
        status, n_ratings
    FROM checked""",
)

MERGE_BOOK_EDITIONS = query(
    RATED,
    f"""editions AS (
        SELECT DISTINCT item_id, {normalize_name_sql(_unescape_ampersands("title"))} AS title_key,
            {normalize_name_sql(_unescape_ampersands("author"))} AS author_key
        FROM books)""",
    """works AS (
        SELECT item_id, if(title_key IS NULL OR author_key IS NULL, item_id,
                           min(item_id) OVER (PARTITION BY title_key, author_key)) AS work_id
        FROM editions)""",
    """pooled AS (
        SELECT work_id, count(DISTINCT item_id) AS n_editions, count(DISTINCT user_id) AS n_raters,
            avg(rating) AS mean_rating
        FROM works LEFT JOIN rated USING (item_id) GROUP BY work_id)""",
    "SELECT * FROM works JOIN pooled USING (work_id)",
)

TRAIN_TEST_SPLIT = query(
    RATED,
    f"""SELECT seq, user_id, item_id, rating, if({SPLIT_BUCKET} < 80, 'train', 'test') AS side
    FROM rated""",
)

FILTER_MIN_RATINGS = query(
    RATED,
    union(f"""SELECT '{axis}' AS axis, seq, user_id, item_id, rating,
            count(*) OVER (PARTITION BY {axis}_id) AS group_size
        FROM rated QUALIFY group_size >= 2""" for axis in OPPOSITE_AXIS),
)
