"""DuckDB SQL reference queries for :mod:`shelfmate.plans.evaluations`."""

from shelfmate.plans.fragments_sql import (
    SELECT_MATCH_ERROR,
    ERROR_METRICS,
    EVENTS,
    IS_EXPLICIT_RATING,
    LIST_ERROR_METRICS,
    MATCHES,
    OPPOSITE_AXIS,
    RATED,
    SPLIT,
    SPLIT_BUCKET,
    coratings,
    lists,
    query,
    score_ctes,
    union,
)

MATCH_HOLDOUT = query(
    RATED, SPLIT, lists("item", "train"), MATCHES, "SELECT * FROM matches"
)
MEAN_ABSOLUTE_ERROR = query(
    RATED, SPLIT, lists("item", "train"), MATCHES, SELECT_MATCH_ERROR
)
EVALUATE_USER_BASED = query(
    RATED, SPLIT, lists("user", "train"), MATCHES, SELECT_MATCH_ERROR
)

HOLDOUT_PREDICTION_ERROR = union(
    query(
        RATED,
        SPLIT,
        score_ctes(axis, "train"),
        f"""SELECT '{axis}' AS method, count(*) AS n_test, {ERROR_METRICS}
        FROM test LEFT JOIN {axis}_scores USING (user_id, item_id)""",
    )
    for axis in OPPOSITE_AXIS
)

BASELINE_ERRORS = query(
    RATED,
    SPLIT,
    union(
        f"""SELECT '{method}' AS method, count(*) AS n_test, avg(abs(miss)) AS mae,
            sqrt(avg(miss * miss)) AS rmse
        FROM (SELECT coalesce((SELECT avg(rating) FROM train WHERE {condition}),
                              (SELECT avg(rating) FROM train)) - rating AS miss
              FROM test)"""
        for method, condition in {
            "global_mean": "true",
            "user_mean": "train.user_id = test.user_id",
            "item_mean": "train.item_id = test.item_id",
        }.items()
    ),
)

SLOPE_ONE_PREDICTIONS = query(
    RATED,
    SPLIT,
    coratings("item", "train"),
    """gaps AS (
        SELECT unnest([a, b]) AS wanted, unnest([b, a]) AS known, unnest([d, -d]) AS gap, c
        FROM (SELECT a, b, sum(times) AS c, sum(times * (x - y)) / sum(times) AS d
              FROM item_coratings GROUP BY ALL))""",
    """predicted AS (
        SELECT user_id, wanted AS item_id, round(sum(c * (rating + gap)) / sum(c), 9) AS score
        FROM train JOIN gaps ON item_id = known GROUP BY ALL)""",
    """SELECT seq, user_id, item_id, rating, score
    FROM test LEFT JOIN predicted USING (user_id, item_id)""",
)

RANKING_QUALITY = query(
    RATED,
    SPLIT,
    lists("item", "train", unseen=True),
    "relevant AS (SELECT DISTINCT user_id, item_id FROM test WHERE rating >= 8)",
    union(
        f"""SELECT {k} AS k, count(*) AS n_users, avg(hits / {k}) AS "precision",
            avg(hits / wanted) AS recall,
            avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least({k}, wanted))])) AS ndcg
        FROM (SELECT count(*) AS wanted, count(*) FILTER (rank <= {k}) AS hits,
                  sum(if(rank <= {k}, 1 / log2(rank + 1), 0)) AS gain
              FROM relevant LEFT JOIN entries USING (user_id, item_id) GROUP BY user_id)"""
        for k in (5, 10, 50)
    ),
)

CROSS_VALIDATE_ITEM_BASED = union(
    query(
        RATED,
        f"train AS (SELECT * FROM rated WHERE ({SPLIT_BUCKET}) // 20 <> {fold})",
        f"test AS (SELECT * FROM rated WHERE ({SPLIT_BUCKET}) // 20 = {fold})",
        lists("item", "train"),
        MATCHES,
        f"SELECT {fold} AS fold, {LIST_ERROR_METRICS} FROM matches",
    )
    for fold in range(5)
)

TUNE_NEIGHBOR_THRESHOLDS = query(
    RATED,
    SPLIT,
    score_ctes("item", "train"),
    "asked AS MATERIALIZED (SELECT * FROM item_terms SEMI JOIN test USING (user_id, item_id))",
    union(
        f"""SELECT {support} AS min_support, {percent} AS min_similarity_pct, {ERROR_METRICS}
        FROM test JOIN (
            SELECT user_id, item_id,
                coalesce(sum(similarity * total) / nullif(sum(similarity * n), 0), 0) AS score
            FROM asked WHERE support >= {support} AND round(similarity, 9) >= {percent} / 100
            GROUP BY ALL) USING (user_id, item_id)"""
        for support in (1, 2, 3)
        for percent in (0, 90, 99)
    ),
)

ERROR_BY_PROFILE_SIZE = query(
    RATED,
    SPLIT,
    score_ctes("item", "train"),
    f"""SELECT CASE WHEN n IS NULL THEN '0' WHEN n = 1 THEN '1' WHEN n <= 4 THEN '2-4'
                    WHEN n <= 19 THEN '5-19' ELSE '20+' END AS band,
        count(DISTINCT user_id) AS n_users, count(*) AS n_test, {ERROR_METRICS}
    FROM test LEFT JOIN item_scores USING (user_id, item_id)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY ALL) USING (user_id)
    GROUP BY band""",
)

CATALOG_COVERAGE = query(
    RATED,
    lists("item", "rated"),
    """spread AS (
        SELECT count(rank) AS c, row_number() OVER (ORDER BY count(rank)) AS k,
            count(*) OVER () AS n
        FROM (SELECT DISTINCT item_id FROM rated) LEFT JOIN entries USING (item_id)
        GROUP BY item_id)""",
    """SELECT (SELECT count(*) FROM entries) AS n_entries,
        (SELECT count(*) FROM entries SEMI JOIN rated USING (user_id, item_id)) AS n_already_rated,
        count(*) AS n_books, count(*) FILTER (c > 0) AS n_listed,
        sum((2 * k - n - 1) * c) / nullif(count(*) * sum(c), 0) AS gini
    FROM spread""",
)

COMPARE_ZERO_HANDLING = union(
    query(
        RATED,
        SPLIT,
        f"used AS (SELECT * FROM train WHERE {condition})",
        score_ctes("item", "used"),
        f"""SELECT '{variant}' AS variant, count(*) AS n_test, {ERROR_METRICS}
        FROM test LEFT JOIN item_scores USING (user_id, item_id) WHERE {IS_EXPLICIT_RATING}""",
    )
    for variant, condition in {
        "filled": "true",
        "marks_only": IS_EXPLICIT_RATING,
    }.items()
)

# Two-step regression: residualize the user score on the item score, then fit each weight.
LEARN_SCORE_BLEND = query(
    RATED,
    SPLIT,
    score_ctes("item", "train"),
    score_ctes("user", "train"),
    """points AS (
        SELECT rating, i.score AS x, u.score AS y FROM test
        JOIN item_scores i USING (user_id, item_id) JOIN user_scores u USING (user_id, item_id))""",
    "rest AS (SELECT *, y - regr_slope(y, x) OVER () * x AS new_y FROM points)",
    """step_one AS (
        SELECT *, regr_slope(rating, new_y) OVER () AS user_weight FROM rest
        QUALIFY var_pop(x) OVER () > 1e-18 AND var_pop(new_y) OVER () > 1e-18)""",
    """step_two AS (
        SELECT *, regr_slope(rating - user_weight * y, x) OVER () AS item_weight,
            rating - item_weight * x - user_weight * y AS leftover
        FROM step_one)""",
    """SELECT (SELECT count(*) FROM points) AS n_rows, avg(leftover) AS intercept,
        min(item_weight) AS item_weight, min(user_weight) AS user_weight,
        stddev_pop(leftover) AS rmse
    FROM step_two""",
)

BACKTEST_WEEKLY_REBUILDS = query(
    RATED,
    EVENTS,
    """dated AS MATERIALIZED (
        SELECT *, date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start
        FROM feed_events)""",
    "tests AS (SELECT * FROM dated WHERE kind = 'rate')",
    "builds AS (SELECT week_start AS built FROM tests UNION SELECT '-infinity'::DATE)",
    """known AS MATERIALIZED (
        SELECT built, user_id, item_id, rating FROM (
            SELECT * FROM builds JOIN dated ON week_start < built
            UNION ALL BY NAME
            SELECT *, 'rate' AS kind FROM builds, rated)
        QUALIFY kind = 'rate' AND 1 = row_number() OVER (
            PARTITION BY built, user_id, item_id
            ORDER BY rated_at DESC NULLS LAST, event_id DESC, seq DESC))""",
    """similarities AS (
        SELECT built, x.item_id AS src, y.item_id AS dst,
            sum(x.rating * y.rating) / sqrt(sum(x.rating ** 2) * sum(y.rating ** 2)) AS similarity
        FROM known x JOIN known y USING (built, user_id) WHERE x.item_id <> y.item_id
        GROUP BY ALL HAVING similarity >= 0)""",
    """built_scores AS MATERIALIZED (
        SELECT k.built, k.user_id, dst AS item_id,
            coalesce(sum(similarity * rating) / nullif(sum(similarity), 0), 0) AS score
        FROM known k JOIN similarities s ON k.built = s.built AND k.item_id = src
        GROUP BY k.built, k.user_id, dst)""",
    """SELECT week_start, count(*) AS n_test,
        count(fresh.score) AS n_scored, avg(abs(fresh.score - rating)) AS mae,
        count(stale.score) AS n_scored_stale, avg(abs(stale.score - rating)) AS mae_stale
    FROM tests t
    LEFT JOIN built_scores fresh
        ON fresh.built = week_start AND fresh.user_id = t.user_id AND fresh.item_id = t.item_id
    LEFT JOIN built_scores stale
        ON isinf(stale.built) AND stale.user_id = t.user_id AND stale.item_id = t.item_id
    GROUP BY week_start""",
)
