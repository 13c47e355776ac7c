"""DuckDB reference implementations of the corpus queries expressible in SQL, used in tests."""

from shelfmate.llm.quality import STOP_WORDS

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), held AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM held
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

SITE_RULE_VERDICTS = """
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_ASSIGNMENT_STEP_SQL = """
nearest_{now} AS MATERIALIZED (
    SELECT vec_id, part, point, entry,
           list_sum([(x[1] - x[2]) * (x[1] - x[2]) FOR x IN list_zip(point, centre)]) AS distance
    FROM parts JOIN codebooks_{now} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
),"""

_UPDATE_STEP_SQL = """
codebooks_{next} AS MATERIALIZED (
    WITH components AS (
        SELECT part, entry, generate_subscripts(point, 1) AS place, unnest(point) AS x
        FROM nearest_{now}
    ), totals AS (
        SELECT part, entry, place, sum(x)::BIGINT AS total, count(*) AS n
        FROM components GROUP BY ALL
    ), means AS (
        SELECT part, entry, list(total // n - (total % n < 0)::INT ORDER BY place) AS mean
        FROM totals GROUP BY part, entry
    )
    SELECT part, entry, coalesce(mean, centre) AS centre
    FROM codebooks_{now} LEFT JOIN means USING (part, entry)
),"""

_KMEANS_ITERATIONS_SQL = "".join(
    (_ASSIGNMENT_STEP_SQL + _UPDATE_STEP_SQL).format(now=n, next=n + 1)
    for n in range(6)
)

EMBEDDING_CODES = f"""
WITH kept AS (
    SELECT vec_id, label, [floor(4096 * x::DOUBLE)::BIGINT FOR x IN embedding] AS whole
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), parts AS MATERIALIZED (
    SELECT vec_id, part, whole[part * len(whole) // 8 + 1 : (part + 1) * len(whole) // 8] AS point
    FROM kept, range(8) AS numbers(part)
), codebooks_0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 16
), {_KMEANS_ITERATIONS_SQL} {_ASSIGNMENT_STEP_SQL.format(now=6)}
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error
    FROM nearest_6 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM codebooks_6) AS codebooks_sha256
FROM coded JOIN kept USING (vec_id)
"""

DOCUMENT_QUALITY = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\s\v]+') AS words,
           [line FOR line IN split(whole, chr(10)) IF regexp_matches(line, '[^\s\v]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, place, list(word) OVER five AS run
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeats AS (
    FROM runs WHERE len(run) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeats, range(5) AS steps(step) GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(whole, '[\s\v]', '', 'g')) AS word_chars,
           length(regexp_replace(whole, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           len([x FOR x IN words IF NOT regexp_matches(x, '\pL')]) AS n_letterless,
           len([x FOR x IN words IF lower(x) IN {sorted(STOP_WORDS)}]) AS n_stop_words,
           len([x FOR x IN lines IF regexp_matches(x, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS n_bullets,
           len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses
    FROM texts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       [rule FOR rule IN [
           if(n_words < 10, 'too_short', NULL),
           if(5 * n_repeat_words > n_words, 'repetitive', NULL),
           if(word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words, 'word_length', NULL),
           if(10 * n_symbols > n_words, 'symbols', NULL),
           if(n_words >= 25 AND 10 * n_letterless > 3 * n_words, 'few_letters', NULL),
           if(n_words >= 50 AND 50 * n_stop_words < n_words, 'few_stop_words', NULL),
           if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
           if(10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
           if(10 * n_ellipses > 3 * n_lines, 'ellipsis_lines', NULL)
       ] IF rule IS NOT NULL] AS failed_rules,
       len(failed_rules) = 0 AS kept
FROM counts
"""
