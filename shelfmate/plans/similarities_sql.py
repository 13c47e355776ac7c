"""DuckDB SQL equivalents of the queries in :mod:`shelfmate.plans.similarities`."""

from shelfmate.plans.fragments_sql import (
    INTERACTIONS,
    EXPLICIT_RATINGS,
    OPPOSITE_AXIS,
    RATED,
    SHARED_READERS,
    coratings,
    cosine,
    first_coratings,
    query,
    union,
)


def _profiles_sql(axis: str) -> str:
    other_key = f"{OPPOSITE_AXIS[axis]}_id"
    return query(
        RATED,
        f"""SELECT {axis}_id, sum(times)::BIGINT AS n_ratings,
            list(struct_pack({other_key}, rating, times) ORDER BY {other_key}, rating) AS profile
        FROM (SELECT user_id, item_id, rating, count(*) AS times FROM rated GROUP BY ALL)
        GROUP BY {axis}_id""",
    )


def _pairs_sql(axis: str) -> str:
    return query(
        RATED,
        coratings(axis, "rated"),
        f"""SELECT a AS {axis}_a, b AS {axis}_b, x AS rating_a, y AS rating_b,
            sum(times)::BIGINT AS times
        FROM {axis}_coratings GROUP BY ALL""",
    )


def _first_pair_sql(axis: str) -> str:
    return query(
        RATED,
        first_coratings(axis, "rated"),
        f"""SELECT shared AS {OPPOSITE_AXIS[axis]}_id, a AS {axis}_a, b AS {axis}_b,
            x AS rating_a, y AS rating_b
        FROM {axis}_coratings""",
    )


def _cosine(axis: str) -> str:
    select = (
        f"SELECT a AS {axis}_a, b AS {axis}_b, similarity, support FROM {axis}_cosine"
    )
    return query(RATED, cosine(axis, "rated"), select)


_BOOK_EDGES = "SELECT src, dst, similarity, support FROM item_edges"

USER_PROFILES = _profiles_sql("user")
ITEM_PROFILES = _profiles_sql("item")
ITEM_PAIRS = _pairs_sql("item")
USER_PAIRS = _pairs_sql("user")
FIRST_ITEM_PAIR = _first_pair_sql("item")
FIRST_USER_PAIR = _first_pair_sql("user")
ITEM_COSINE = _cosine("item")
USER_COSINE = _cosine("user")
FILTER_SIMILARITY = f"SELECT * FROM ({ITEM_COSINE}) WHERE similarity >= 0"
SYMMETRIZE_SIMILARITY = query(RATED, cosine("item", "rated"), _BOOK_EDGES)
DROP_SELF_NEIGHBORS = query(RATED, cosine("item", "rated", first=True), _BOOK_EDGES)

PAIRABLE_GROUPS = query(
    RATED,
    union(
        f"""SELECT '{axis}' AS axis, {axis}_id AS group_id, count(*) AS n_ratings,
            count(DISTINCT {other_axis}_id) AS n_partners, (sum(n_others) // 2)::BIGINT AS n_pairs
        FROM (SELECT *, count(*) OVER (PARTITION BY {axis}_id)
                  - count(*) OVER (PARTITION BY user_id, item_id) AS n_others
              FROM rated)
        GROUP BY {axis}_id HAVING n_ratings >= 2"""
        for axis, other_axis in OPPOSITE_AXIS.items()
    ),
)

CORATING_VECTORS = union(
    f"""SELECT '{axis}' AS axis, {axis}_a AS a, {axis}_b AS b, sum(times)::BIGINT AS support,
        list(struct_pack(rating_a, rating_b, times) ORDER BY rating_a, rating_b) AS coratings
    FROM ({_pairs_sql(axis)}) GROUP BY ALL"""
    for axis in OPPOSITE_AXIS
)

NEIGHBOR_LISTS = query(
    RATED,
    cosine("item", "rated"),
    cosine("user", "rated"),
    union(f"""SELECT '{axis}' AS axis, src, count(*) AS n_neighbors,
            list(struct_pack(dst, similarity, support) ORDER BY round(similarity, 9) DESC, dst DESC)
                AS neighbors
        FROM {axis}_edges GROUP BY src""" for axis in OPPOSITE_AXIS),
)

ITEM_ADJUSTED_COSINE = query(
    RATED,
    EXPLICIT_RATINGS,
    "centred AS (SELECT *, mark - avg(mark) OVER (PARTITION BY user_id) AS gap FROM marks)",
    """SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS n_shared,
        round(coalesce(
            sum(x.gap * y.gap) / nullif(sqrt(sum(x.gap * x.gap) * sum(y.gap * y.gap)), 0), 0), 9)
            AS similarity
    FROM centred x JOIN centred y ON x.user_id = y.user_id AND x.item_id < y.item_id
    GROUP BY ALL HAVING n_shared >= 2""",
)

USER_PEARSON = query(
    RATED,
    EXPLICIT_RATINGS,
    """SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n_shared,
        if(min(x.mark) < max(x.mark) AND min(y.mark) < max(y.mark),
           round(corr(x.mark, y.mark), 9), NULL) AS correlation
    FROM marks x JOIN marks y ON x.item_id = y.item_id AND x.user_id < y.user_id
    GROUP BY ALL HAVING n_shared >= 3""",
)

SIMILAR_BOOKS = query(
    RATED,
    cosine("item", "rated"),
    """SELECT src AS item_id, dst AS similar_item_id, title, n_shared,
        round(similarity * n_shared / (n_shared + 10), 9) AS score,
        row_number() OVER (PARTITION BY src ORDER BY score DESC, dst DESC)::INT AS rank
    FROM item_edges JOIN (SELECT DISTINCT item_id AS dst, title FROM books) USING (dst)
    WHERE similarity > 0 AND src IN (SELECT item_id FROM books) QUALIFY rank <= 10""",
)

ALSO_RATED_BOOKS = query(
    INTERACTIONS,
    SHARED_READERS,
    "sizes AS (SELECT item_id, count(*) AS n FROM links GROUP BY ALL)",
    """SELECT src AS item_id, dst AS other_item_id, n_shared,
        n_shared / (x.n + y.n - n_shared) AS jaccard,
        n_shared * (SELECT count(DISTINCT user_id) FROM links) / (x.n * y.n) AS lift,
        row_number() OVER (PARTITION BY src ORDER BY jaccard DESC, n_shared DESC, dst DESC)::INT
            AS rank
    FROM shared JOIN sizes x ON src = x.item_id JOIN sizes y ON dst = y.item_id
    WHERE n_shared >= 2 QUALIFY rank <= 10""",
)

# Exact results used as ground truth for the two approximate queries.
WHOLE_COLUMN_COSINE = query(
    RATED,
    """unit AS (
        SELECT *, mean / nullif(sqrt(sum(mean * mean) OVER (PARTITION BY item_id)), 0) AS value
        FROM (SELECT user_id, item_id, avg(rating) AS mean FROM rated GROUP BY ALL)
        QUALIFY count(*) OVER (PARTITION BY item_id) >= 5 AND value IS NOT NULL)""",
    """SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.value * y.value) AS similarity
    FROM unit x JOIN unit y ON x.user_id = y.user_id AND x.item_id < y.item_id GROUP BY ALL""",
)

ALL_DUPLICATE_READERS = query(
    INTERACTIONS,
    "sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM links QUALIFY n >= 5)",
    """SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n_shared,
        count(*) / (min(x.n) + min(y.n) - count(*)) AS jaccard
    FROM sized x JOIN sized y ON x.item_id = y.item_id AND x.user_id < y.user_id
    GROUP BY ALL HAVING jaccard >= 0.5""",
)
