"""DuckDB SQL reference queries for :mod:`shelfmate.plans.graphs`."""

from shelfmate.plans.fragments_sql import (
    INTERACTIONS,
    OPPOSITE_AXIS,
    SHARED_READERS,
    query,
    union,
)

_DEGREES = """count(*) OVER (PARTITION BY user_id) AS user_degree,
    count(*) OVER (PARTITION BY item_id) AS item_degree"""

RATING_CORE = query(
    INTERACTIONS,
    f"""peeled AS (
        SELECT 0 AS step, user_id, item_id FROM links
        UNION ALL
        SELECT step + 1, user_id, item_id
        FROM (SELECT *, {_DEGREES}, least(user_degree, item_degree) >= 4 AS stays FROM peeled)
        QUALIFY stays AND NOT bool_and(stays) OVER ())""",
    f"""SELECT user_id, item_id, {_DEGREES} FROM peeled
    WHERE step = (SELECT max(step) FROM peeled) QUALIFY least(user_degree, item_degree) >= 4""",
)

RATING_COMPONENTS = query(
    INTERACTIONS,
    """spread AS (
        SELECT 0 AS step, user_id, item_id, user_id AS component FROM links
        UNION ALL
        SELECT step + 1, user_id, item_id, smallest
        FROM (SELECT *, least(min(component) OVER (PARTITION BY user_id),
                              min(component) OVER (PARTITION BY item_id)) AS smallest
              FROM spread)
        QUALIFY bool_or(smallest <> component) OVER ())""",
    "settled AS MATERIALIZED (SELECT * FROM spread WHERE step = (SELECT max(step) FROM spread))",
    """sizes AS (
        SELECT component, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_books
        FROM settled GROUP BY ALL)""",
    union(f"""SELECT DISTINCT '{axis}' AS axis, {axis}_id AS node_id, sizes.*
        FROM settled JOIN sizes USING (component)""" for axis in OPPOSITE_AXIS),
)

BOOK_PAGERANK = query(
    INTERACTIONS,
    SHARED_READERS,
    """ranks_0 AS MATERIALIZED (
        SELECT src AS item_id, sum(n_shared)::BIGINT AS strength, 1 / count(*) OVER () AS pagerank
        FROM shared GROUP BY src)""",
    *(
        f"""ranks_{step + 1} AS MATERIALIZED (
            SELECT dst AS item_id, sum(n_shared)::BIGINT AS strength,
                0.15 / count(*) OVER () + 0.85 * sum(r.pagerank * n_shared / r.strength) AS pagerank
            FROM shared JOIN ranks_{step} r ON src = r.item_id GROUP BY dst)"""
        for step in range(20)
    ),
    "SELECT * FROM ranks_20",
)

BOOK_COMMUNITIES = query(
    INTERACTIONS,
    SHARED_READERS,
    """voters AS MATERIALIZED (
        SELECT * FROM shared WHERE n_shared >= 2
        UNION ALL
        SELECT src, src, max(n_shared) FROM shared WHERE n_shared >= 2 GROUP BY src)""",
    "labels_0 AS (SELECT DISTINCT src AS item_id, src AS community FROM voters)",
    *(
        f"""labels_{step + 1} AS MATERIALIZED (
            SELECT dst AS item_id, community FROM voters JOIN labels_{step} ON src = item_id
            GROUP BY dst, community
            QUALIFY 1 = row_number() OVER (
                PARTITION BY dst ORDER BY sum(n_shared) DESC, community))"""
        for step in range(10)
    ),
    "SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_10",
)

RECOMMEND_RANDOM_WALK = query(
    INTERACTIONS,
    f"steps AS MATERIALIZED (SELECT *, {_DEGREES} FROM links)",
    """at_user AS (
        SELECT x.user_id, y.user_id AS reached, sum(1 / x.user_degree / y.item_degree) AS chance
        FROM steps x JOIN steps y USING (item_id) GROUP BY ALL)""",
    """at_book AS (
        SELECT at_user.user_id, item_id, sum(chance / user_degree) AS score
        FROM at_user JOIN steps ON reached = steps.user_id GROUP BY ALL)""",
    """SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id DESC)::INT AS rank
    FROM at_book ANTI JOIN links USING (user_id, item_id) QUALIFY rank <= 10""",
)

BOOK_ASSOCIATION_RULES = query(
    INTERACTIONS,
    """held AS (
        SELECT user_id, [item_id] AS members FROM links
        QUALIFY count(*) OVER (PARTITION BY item_id) >= 5
        UNION ALL
        SELECT user_id, list_append(members, item_id) FROM held JOIN links USING (user_id)
        WHERE item_id > members[-1] QUALIFY count(*) OVER (PARTITION BY members, item_id) >= 5)""",
    "frequent AS MATERIALIZED (SELECT members, count(*) AS n FROM held GROUP BY ALL)",
    """splits AS (
        SELECT [m FOR m IN members IF m <> consequent] AS antecedent, consequent, n AS n_users
        FROM (SELECT *, unnest(members) AS consequent FROM frequent))""",
    """SELECT splits.*, n_users / given.n AS confidence,
        confidence / (alone.n / (SELECT count(DISTINCT user_id) FROM links)) AS lift
    FROM splits JOIN frequent given ON antecedent = given.members
    JOIN frequent alone ON [consequent] = alone.members WHERE confidence >= 0.5""",
)
