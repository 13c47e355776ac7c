"""DuckDB SQL reference queries for :mod:`shelfmate.plans.end_to_end`."""

from shelfmate.plans.fragments_sql import (
    ALL_ENTRIES,
    SELECT_MATCH_ERROR,
    MATCHES,
    RATED_LINES,
    SPLIT,
    USER_LISTS,
    USER_PAGES,
    lists,
    query,
)

_ITEM_LISTS = (RATED_LINES, SPLIT, lists("item", "train"))
_USER_LISTS = (RATED_LINES, SPLIT, lists("user", "train"))
_FIRST_ITEM_LISTS = (RATED_LINES, SPLIT, lists("item", "train", first=True))
_FIRST_USER_LISTS = (RATED_LINES, SPLIT, lists("user", "train", first=True))

RECOMMEND_ITEM_BASED = query(*_ITEM_LISTS, ALL_ENTRIES)
RECOMMEND_USER_BASED = query(*_USER_LISTS, ALL_ENTRIES)
EVALUATE_ITEM_BASED = query(*_ITEM_LISTS, MATCHES, SELECT_MATCH_ERROR)
RECOMMEND_ITEM_BASED_FIRST_PAIR = query(*_FIRST_ITEM_LISTS, ALL_ENTRIES)
RECOMMEND_USER_BASED_FIRST_PAIR = query(*_FIRST_USER_LISTS, ALL_ENTRIES)
EVALUATE_ITEM_BASED_FIRST_PAIR = query(*_FIRST_ITEM_LISTS, MATCHES, SELECT_MATCH_ERROR)

WRITE_ITEM_BASED = query(
    *_ITEM_LISTS,
    USER_LISTS,
    """SELECT user_id, coalesce(recommendations, []) AS recommendations
    FROM (SELECT DISTINCT user_id FROM train) LEFT JOIN user_lists USING (user_id)""",
)
WRITE_USER_BASED = query(*_USER_LISTS, USER_PAGES)
WRITE_METRIC = query(*_USER_LISTS, MATCHES, SELECT_MATCH_ERROR)

COMPARE_PAIR_MODES = query(
    RATED_LINES,
    SPLIT,
    f"""all_lists AS (
        SELECT user_id, list(item_id ORDER BY rank) AS with_all
        FROM ({RECOMMEND_ITEM_BASED}) GROUP BY ALL)""",
    f"""first_lists AS (
        SELECT user_id, list(item_id ORDER BY rank) AS with_first
        FROM ({RECOMMEND_ITEM_BASED_FIRST_PAIR}) GROUP BY ALL)""",
    """SELECT user_id, coalesce(len(with_all), 0) AS n_all, coalesce(len(with_first), 0) AS n_first,
        coalesce(len(list_intersect(with_all, with_first)), 0) AS n_common,
        coalesce(with_all[1] = with_first[1], false) AS same_top
    FROM (SELECT DISTINCT user_id FROM train)
    LEFT JOIN all_lists USING (user_id) LEFT JOIN first_lists USING (user_id)""",
)
