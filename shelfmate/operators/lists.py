"""Post-processing for recommendation lists: nesting, enrichment, backfill and diversification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from shelfmate.functions.numbers import rounded
from shelfmate.functions.ratings import is_explicit_rating
from shelfmate.functions.text import match_key
from shelfmate.operators.axis import CELL_KEYS, ITEM
from shelfmate.operators.bundles import (
    block_count,
    bundled_lookup,
    cogroup_by_key,
    pays_to_bundle,
    run_starts,
)
from shelfmate.operators.cleaning import deduplicate_books
from shelfmate.operators.evaluation import ListSizeHint
from shelfmate.operators.matrix import group_sizes, to_cells
from shelfmate.operators.ranking import (
    explode_range,
    descending,
    rank_all,
    top_per_group,
)
from shelfmate.operators.reshaping import group_with_pagination, collect_sorted_list
from shelfmate.operators.scoring import top_n
from shelfmate.operators.skew import HotKeys, is_small, lookup, lookup_small
from shelfmate.operators.variety import diversify_in_blocks
from shelfmate.sources.scratch import materialize

USER_LISTS_SCHEMA = (
    "user_id string, recommendations array<struct<score: double, item_id: string>>"
)
BOOK_LISTS_SCHEMA = (
    "item_id string, readers array<struct<score: double, user_id: string>>"
)
CHANGE_SCHEMA = (
    "user_id string, item_id string, change string, old_rank int, new_rank int"
)

_PAGES_SCHEMA = USER_LISTS_SCHEMA.replace(",", ", page int,", 1)
_FLAT_TYPES = [("user_id", "string"), ("item_id", "string"), ("score", "double")]
_EMPTY_ENTRIES = pa.schema(_FLAT_TYPES).empty_table()
_LISTS_PER_BATCH = 4_096


def lists_by_user(
    entries: DataFrame,
    users: DataFrame | None = None,
    page_size: int | None = None,
    size_hint: ListSizeHint | None = None,
) -> DataFrame:
    """Collect each user's ``recommendations`` by descending score, optionally paginated.

    Users in ``users`` with no entries get an empty list. ``size_hint`` enables a bundled shuffle
    for large inputs, unless a single user would have too many pages for one task.
    """
    flat_entries = entries.select(*CELL_KEYS, "score")
    if (
        size_hint
        and size_hint.pays_to_bundle(flat_entries)
        and flat_entries.dtypes == _FLAT_TYPES
    ):
        if (
            page_size is None
            or size_hint.per == "user_id"
            or not HotKeys(flat_entries, "user_id")
        ):
            inputs = (
                [flat_entries]
                if users is None
                else [flat_entries, users.select("user_id").distinct()]
            )
            n_blocks = block_count(flat_entries.sparkSession, size_hint.n_entries)
            schema = USER_LISTS_SCHEMA if page_size is None else _PAGES_SCHEMA
            return cogroup_by_key(
                inputs, "user_id", n_blocks, partial(_nest_block, page_size), schema
            )
    sorted_entries = collect_sorted_list("score", "item_id", descending=True)
    pages = group_with_pagination(
        entries, "user_id", descending("score", "item_id"), page_size
    )
    lists = pages.agg(sorted_entries.alias("recommendations"))
    if users is None:
        return lists
    # Force a sort-merge join: the planner estimates the lists' size from the much smaller ratings
    # input and would otherwise broadcast them.
    all_user_lists = (
        users.select("user_id").distinct().join(lists.hint("merge"), "user_id", "left")
    )
    return all_user_lists.fillna(0).withColumn(
        "recommendations", coalesce("recommendations", array())
    )


def lists_by_book(entries: DataFrame) -> DataFrame:
    """Collect entries ranked per book into a ``readers`` array sorted by descending score."""
    sorted_entries = collect_sorted_list("score", "user_id", descending=True)
    return entries.groupBy("item_id").agg(sorted_entries.alias("readers"))


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``insert``, ``delete`` and ``move`` changes that turn ``old`` into ``new``."""
    old_rank = col("old_rank")
    new_rank = col("new_rank")
    ranks = old.select(*CELL_KEYS, col("rank").alias("old_rank")).join(
        new.select(*CELL_KEYS, col("rank").alias("new_rank")), CELL_KEYS, "full"
    )
    change_type = (
        when(old_rank.isNull(), "insert")
        .when(new_rank.isNull(), "delete")
        .otherwise("move")
    )
    changed = ranks.where(~old_rank.eqNullSafe(new_rank))
    return changed.select(*CELL_KEYS, change_type.alias("change"), old_rank, new_rank)


def with_book_details(entries: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``title`` and ``author``, leaving nulls for books missing from the catalogue."""
    details = deduplicate_books(books, "title", "author")
    return lookup(entries, details, "item_id", "left").select(
        *entries.columns, "title", "author"
    )


def get_popular_backfill(
    entries: DataFrame, users: DataFrame, links: DataFrame, n: int
) -> DataFrame:
    """Return the most popular books needed to backfill each user's list to ``n`` entries.

    Books already rated by or recommended to the user are excluded, and ``rank`` continues from
    their existing list. For a user with ``k`` rated books, only the ``n + k`` most popular books
    need to be considered.
    """
    popularity = rank_all(
        materialize(group_sizes(links, ITEM)), descending("group_size", "item_id")
    )
    excluded = entries.select(*CELL_KEYS, lit(True).alias("is_entry")).union(
        links.select(*CELL_KEYS, lit(False))
    )
    counts = excluded.groupBy("user_id").agg(
        count_if("is_entry").alias("n_entries"),
        count_if(~col("is_entry")).alias("n_rated"),
    )
    backfill_users = materialize(
        users.select("user_id")
        .join(counts, "user_id", "left")
        .fillna(0)
        .where(col("n_entries") < n)
    )
    max_rank = n + (backfill_users.agg(F.max("n_rated")).first()[0] or 0)
    top_books = popularity.where(col("rank") <= max_rank).select(
        "item_id", col("rank").alias("place")
    )
    candidate_ranks = explode_range(backfill_users, n + col("n_rated"), "place")
    if pays_to_bundle(excluded):
        # Exclusions matter only for users who need backfill.
        excluded = bundled_lookup(
            excluded.select(CELL_KEYS),
            backfill_users.select("user_id"),
            "user_id",
            "left_semi",
        )
    candidates = lookup_small(candidate_ranks, top_books, "place").join(
        excluded, CELL_KEYS, "left_anti"
    )
    return (
        top_per_group(candidates, "user_id", [col("place")], n)
        .select(*CELL_KEYS, (col("rank") + col("n_entries")).cast("int").alias("rank"))
        .where(col("rank") <= n)
    )


def diversify(
    entries: DataFrame, books: DataFrame, n: int = 10, penalty: float = 1
) -> DataFrame:
    """Select ``n`` books per user, subtracting ``penalty`` per earlier book by the same author.

    Greedy selection takes an author's books in score order, so each book's penalty is known in
    advance and the result is simply the top ``n`` by penalised score.
    """
    entries = entries.select(*CELL_KEYS, "score")
    if _is_large_without_nulls(entries):
        return diversify_in_blocks(entries, _book_author_keys(books), n, penalty)
    score_order = descending("score", "item_id")
    n_preceding = (
        row_number().over(Window.partitionBy("user_id", "author").orderBy(*score_order))
        - 1
    )
    author_repeats = when(col("author").isNotNull(), n_preceding).otherwise(0)
    rescored = (
        lookup(entries, _book_author_keys(books), "item_id", "left")
        .repartition("user_id")
        .withColumn("repeats", author_repeats)
        .withColumn("value", rounded(col("score") - penalty * col("repeats")))
    )
    top_entries = top_per_group(rescored, "user_id", descending("value", "item_id"), n)
    return top_entries.select(*CELL_KEYS, "score", "rank")


def recommend_cold_start_by_author(
    ratings: DataFrame, books: DataFrame, n: int = 10, min_score: float = 8
) -> DataFrame:
    """Recommend books with no ratings to users who rate their authors highly.

    All unrated books by an author have the same score for a user, and ties go to the larger id.
    Only the ``n`` largest ids per author can therefore be recommended, which bounds the join size.
    """
    authors = materialize(_book_author_keys(books))
    explicit_cells = materialize(to_cells(ratings.where(is_explicit_rating())))
    author_affinity = (
        lookup(explicit_cells, authors, "item_id")
        .groupBy("user_id", "author")
        .agg(
            rounded(F.sum("total") / F.sum("n")).alias("score"),
            F.sum("n").alias("n_marks"),
        )
        .where(col("score") >= min_score)
    )
    unrated = authors.join(ratings.select("item_id").distinct(), "item_id", "left_anti")
    candidates = top_per_group(unrated, "author", descending("item_id"), n).drop("rank")
    scores = lookup(materialize(author_affinity), candidates, "author")
    return top_n(scores, "user_id", n).select(*CELL_KEYS, "score", "rank", "n_marks")


def _nest_block(
    page_size: int | None, entries: pa.Table | None, *users: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    """Compute :func:`lists_by_user` for one block. As in Spark, NaN sorts as the highest score."""
    entries, users_without_entries = (
        entries or _EMPTY_ENTRIES,
        _EMPTY_ENTRIES["user_id"],
    )
    if users or page_size is not None:
        entries = entries.filter(pc.is_valid(entries["user_id"]))
    if users:
        requested_users = (users[0] or _EMPTY_ENTRIES)["user_id"]
        entries = entries.filter(pc.is_in(entries["user_id"], requested_users))
        users_without_entries = requested_users.filter(
            pc.invert(pc.is_in(requested_users, entries["user_id"]))
        )
    user_codes = pc.rank(entries["user_id"].combine_chunks(), tiebreaker="dense")
    sort_keys = {
        "owner": user_codes,
        "is_nan": pc.is_nan(entries["score"]).fill_null(False),
    }
    sort_keys |= {name: entries[name] for name in ("score", "item_id")}
    order = pc.sort_indices(
        pa.table(sort_keys), [(name, "descending") for name in sort_keys]
    )
    entries = entries.take(order)
    user_starts = run_starts(user_codes.take(order).to_numpy().astype(np.int64))
    positions = np.arange(len(entries)) - np.repeat(
        user_starts, np.diff(np.r_[user_starts, len(entries)])
    )
    list_starts = (
        user_starts if page_size is None else np.flatnonzero(positions % page_size == 0)
    )
    fields = {name: entries[name].combine_chunks() for name in ("score", "item_id")}
    offsets = np.r_[
        list_starts, np.full(len(users_without_entries) + 1, len(entries))
    ].astype(np.int32)
    user_ids = pa.concat_arrays(
        [
            entries["user_id"].take(list_starts).combine_chunks(),
            *users_without_entries.chunks,
        ]
    )
    columns = {"user_id": user_ids}
    if page_size is not None:
        columns["page"] = np.r_[
            positions[list_starts] // page_size, np.zeros(len(users_without_entries))
        ].astype(np.int32)
    entry_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    columns["recommendations"] = pa.ListArray.from_arrays(offsets, entry_structs)
    yield from pa.table(columns).to_batches(_LISTS_PER_BATCH)


def _is_large_without_nulls(entries: DataFrame) -> bool:
    if is_small(entries) or [dtype for _, dtype in entries.dtypes] != [
        "string",
        "string",
        "double",
    ]:
        return False
    return entries.where(
        isnull("user_id") | isnull("item_id") | isnull("score")
    ).isEmpty()


def _book_author_keys(books: DataFrame) -> DataFrame:
    return (
        books.select("item_id", match_key(col("author")).alias("author"))
        .dropna()
        .distinct()
    )
