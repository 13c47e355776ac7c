"""Shared DuckDB CTEs and SQL fragments for the reference queries in the ``*_sql`` modules.

They follow the definitions as literally as possible and share no logic with the Spark code. An
``axis`` is ``"item"`` or ``"user"`` and selects which entities are compared.
"""

OPPOSITE_AXIS = {"item": "user", "user": "item"}

SPLIT_BUCKET = (
    "('0x' || substr(md5('11|' || user_id || '|' || item_id), 1, 8))::BIGINT % 100"
)
IS_EXPLICIT_RATING = "number BETWEEN 1 AND 10"
ERROR_METRICS = """count(score) AS n_scored, avg(abs(score - rating)) AS mae,
    sqrt(avg((score - rating) ** 2)) AS rmse"""
LIST_ERROR_METRICS = (
    "coalesce(avg(abs(score - rating)), 0) AS mae, count(*) AS n_matched"
)


def query(*parts: str) -> str:
    """Build a query from CTEs followed by the final ``SELECT``."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def union(selects) -> str:
    """Combine ``SELECT`` statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a finite decimal number, or null if it is invalid."""
    pattern = (
        r"[[:space:]]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[[:space:]]*"
    )
    number = f"TRY_CAST({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def normalize_name_sql(expr: str) -> str:
    """Build SQL that lowercases ``expr``, collapses and trims spaces, and yields null if empty."""
    return f"nullif(trim(regexp_replace(lower({expr}), ' +', ' ', 'g'), ' '), '')"


def cleaned_ratings_cte(cte_name: str, source: str) -> str:
    """Build a CTE that drops ``source`` rows with a null id and adds ``number`` and ``rating``."""
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, CASE WHEN number IS NULL THEN 3 WHEN number = 0 THEN 1 ELSE number END AS rating
        FROM (SELECT *, {parse_number_sql("rating_text")} AS number FROM {source})
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""


RATED = cleaned_ratings_cte("rated", "ratings")

SPLIT = f"""train AS MATERIALIZED (SELECT * FROM rated WHERE {SPLIT_BUCKET} < 80),
    test AS MATERIALIZED (SELECT * FROM rated WHERE {SPLIT_BUCKET} >= 80)"""

INTERACTIONS = """links AS MATERIALIZED (
    SELECT DISTINCT user_id, item_id FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"""

SHARED_READERS = """shared AS MATERIALIZED (
    SELECT x.item_id AS src, y.item_id AS dst, count(*) AS n_shared
    FROM links x JOIN links y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL)"""

EXPLICIT_RATINGS = f"""marks AS MATERIALIZED (
    SELECT user_id, item_id, number AS mark FROM rated WHERE {IS_EXPLICIT_RATING}
    QUALIFY seq = max(seq) OVER (PARTITION BY user_id, item_id))"""

PARSED_LINES = """unwrapped AS (
        SELECT *, if(regexp_full_match(line_text, '"([^"]|"")*"'),
                     replace(line_text[2:-2], '""', '"'), line_text) AS record
        FROM rating_lines),
    fields AS (
        SELECT *, if(regexp_full_match(record, '("[^";]*"|[^";]*)(;("[^";]*"|[^";]*)){2}'),
                     [trim(field, '"') FOR field IN string_split(record, ';')], NULL) AS value
        FROM unwrapped),
    parsed AS (
        SELECT line_id AS seq, file_name, value[1] AS user_id, value[2] AS item_id,
            value[3] AS rating_text,
            CASE WHEN value IS NULL THEN 'malformed' WHEN value[1] = 'User-ID' THEN 'header'
                 WHEN '' IN (value[1], value[2]) THEN 'missing_id' ELSE 'rating' END AS status
        FROM fields)"""

RATED_LINES = (
    PARSED_LINES
    + ",\n"
    + cleaned_ratings_cte("rated", "parsed WHERE status = 'rating'")
)

EVENTS = cleaned_ratings_cte(
    "feed_events",
    """(SELECT DISTINCT * FROM rating_feed
        WHERE rated_at IS NOT NULL AND kind IN ('rate', 'remove'))""",
)

RATE_EVENTS = f"""{EVENTS},
    rates AS (
        SELECT *, make_timestamp(epoch_us(rated_at))::DATE AS day
        FROM feed_events WHERE kind = 'rate'),
    timely AS (
        SELECT * FROM rates WHERE epoch_us(received_at) - epoch_us(rated_at) <= 86400000000)"""


def coratings(axis: str, source: str) -> str:
    """Build ``<axis>_coratings``, which counts ratings ``(x, y)`` for each pair of distinct ids."""
    join_key = f"{OPPOSITE_AXIS[axis]}_id"
    return f"""{axis}_tallies AS MATERIALIZED (
            SELECT user_id, item_id, rating, count(*) AS times FROM {source} GROUP BY ALL),
        {axis}_coratings AS (
            SELECT l.{axis}_id AS a, r.{axis}_id AS b, l.{join_key} AS shared,
                l.rating AS x, r.rating AS y, l.times * r.times AS times
            FROM {axis}_tallies l JOIN {axis}_tallies r
                ON l.{join_key} = r.{join_key} AND l.{axis}_id < r.{axis}_id)"""


def first_coratings(axis: str, source: str) -> str:
    """Build ``<axis>_coratings`` from only the first two rows per join key, ordered by ``seq``."""
    join_key = f"{OPPOSITE_AXIS[axis]}_id"
    return f"""{axis}_placed AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY {join_key} ORDER BY seq) AS place
            FROM {source}),
        {axis}_coratings AS (
            SELECT l.{axis}_id AS a, r.{axis}_id AS b, l.{join_key} AS shared,
                l.rating AS x, r.rating AS y, 1 AS times
            FROM {axis}_placed l JOIN {axis}_placed r
                ON l.{join_key} = r.{join_key} AND l.place = 1 AND r.place = 2)"""


def cosine(axis: str, source: str, first: bool = False) -> str:
    """Build ``<axis>_cosine`` (pair similarities) and ``<axis>_edges`` (bidirectional edges)."""
    return f"""{(first_coratings if first else coratings)(axis, source)},
        {axis}_cosine AS MATERIALIZED (
            SELECT a, b, sum(times)::BIGINT AS support, count(DISTINCT shared) AS n_shared,
                sum(times * x * y) / sqrt(sum(times * x * x) * sum(times * y * y)) AS similarity
            FROM {axis}_coratings GROUP BY a, b),
        {axis}_edges AS (
            SELECT unnest([a, b]) AS src, unnest([b, a]) AS dst, similarity, support, n_shared
            FROM {axis}_cosine WHERE similarity >= 0 AND a <> b)"""


def weighted_mean_ctes(axis: str, source: str, edges_table: str = "") -> str:
    """Build ``<axis>_terms`` (per rated cell and neighbor) and weighted-mean ``<axis>_scores``."""
    opposite_key = f"{OPPOSITE_AXIS[axis]}_id"
    return f"""{axis}_terms AS (
            SELECT {opposite_key}, dst AS {axis}_id, src, similarity, support, n, total
            FROM (SELECT user_id, item_id, count(*) AS n, sum(rating) AS total
                  FROM {source} GROUP BY ALL)
            JOIN {edges_table or f"{axis}_edges"} ON {axis}_id = src),
        {axis}_scores AS (
            SELECT user_id, item_id,
                coalesce(sum(similarity * total) / nullif(sum(similarity * n), 0), 0) AS score
            FROM {axis}_terms GROUP BY ALL)"""


def score_ctes(axis: str, source: str, first: bool = False) -> str:
    """Build ``<axis>_scores``, using ``source`` for both the similarities and the ratings."""
    return cosine(axis, source, first) + ",\n" + weighted_mean_ctes(axis, source)


def best(scores_table: str, axis: str, n: int, seen_table: str = "") -> str:
    """Build ``entries``: the top ``n`` scores per ``axis``, excluding any ``seen_table`` pairs."""
    anti_join = f"ANTI JOIN {seen_table} USING (user_id, item_id)" if seen_table else ""
    return f"""entries AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY {axis}_id ORDER BY score DESC, {OPPOSITE_AXIS[axis]}_id DESC)::INT AS rank
        FROM (SELECT user_id, item_id, round(score, 9) AS score FROM {scores_table} {anti_join})
        QUALIFY rank <= {n})"""


def lists(
    axis: str, source: str, n: int = 50, unseen: bool = False, first: bool = False
) -> str:
    """Build the scoring CTEs and top-N ``entries`` for the item-based or user-based recommender."""
    top_n_cte = best(f"{axis}_scores", OPPOSITE_AXIS[axis], n, source if unseen else "")
    return score_ctes(axis, source, first) + ",\n" + top_n_cte


MATCHES = """matches AS (
    SELECT t.seq, e.*, t.rating FROM entries e JOIN test t ON e.user_id = t.user_id
        AND regexp_replace(e.item_id, '[^[:ascii:]]', '', 'g')
            = regexp_replace(t.item_id, '[^[:ascii:]]', '', 'g'))"""

USER_LISTS = """user_lists AS (
    SELECT user_id, list({'score': score, 'item_id': item_id} ORDER BY score DESC, item_id DESC)
        AS recommendations
    FROM entries GROUP BY user_id)"""

USER_PAGES = """SELECT user_id, ((place - 1) // 128)::INT AS page,
        list({'score': score, 'item_id': item_id} ORDER BY place) AS recommendations
    FROM (SELECT *, row_number() OVER (
              PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS place FROM entries)
    GROUP BY user_id, page"""

ALL_ENTRIES = "SELECT * FROM entries"
SELECT_MATCH_ERROR = f"SELECT {LIST_ERROR_METRICS} FROM matches"
