"""DuckDB SQL reference query for the only exact result in :mod:`shelfmate.plans.learning`."""

from shelfmate.plans.fragments_sql import OPPOSITE_AXIS, RATED, query, union

FIT_RATING_BIASES = query(
    RATED,
    "centred AS MATERIALIZED (SELECT *, rating - avg(rating) OVER () AS gap FROM rated)",
    "user_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM rated)",
    *(
        f"""item_{step + 1} AS MATERIALIZED (
            SELECT item_id, count(*) AS n_ratings, sum(gap - u.bias) / (10 + count(*)) AS bias
            FROM centred JOIN user_{step} u USING (user_id) GROUP BY item_id),
        user_{step + 1} AS MATERIALIZED (
            SELECT user_id, count(*) AS n_ratings, sum(gap - i.bias) / (15 + count(*)) AS bias
            FROM centred JOIN item_{step + 1} i USING (item_id) GROUP BY user_id)"""
        for step in range(10)
    ),
    union(
        f"SELECT '{axis}' AS axis, {axis}_id AS node_id, n_ratings, bias FROM {axis}_10"
        for axis in OPPOSITE_AXIS
    ),
)
