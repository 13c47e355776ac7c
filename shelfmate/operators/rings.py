"""Detect rating rings: groups of accounts that push the same books up or down at the same time.

A *push* is an extreme rating. Two accounts' pushes *match* if they have the same book and direction
and fall within a time window. Accounts that match on several books are linked, and a ring is a
sufficiently large connected component of those links, so members need not all match each other.

Timestamps are bucketed into window-sized slots, and pushes are aggregated into one *span* per
account, book, direction and slot. Matching runs on spans, so repeated pushes don't inflate joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    max_by,
    sequence,
    xxhash64,
)

from shelfmate.functions.ratings import is_explicit_rating
from shelfmate.functions.times import is_within_delay, time_bucket
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.cleaning import clean_ratings
from shelfmate.operators.feed import rate_events
from shelfmate.operators.graph import connected_components
from shelfmate.operators.pairs import PAIR
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.reshaping import union_with_label
from shelfmate.operators.skew import drop_keys, keep_keys, lookup
from shelfmate.operators.tiling import Tiles, cut_into_tiles
from shelfmate.sources.scratch import materialize, materialize_all

# Inclusive rating thresholds for upward and downward pushes.
PUSH_UP_MARK = 9
PUSH_DOWN_MARK = 2

WITHHELD_SCHEMA = (
    "source string, row_id bigint, user_id string, item_id string, mark double, ring_id string, "
    "ring_size bigint, history_mean double"
)

_PLACE = ["item_id", "is_up", "slot"]
# Number of seed accounts per book and slot compared with all others to detect very large rings.
_SCOUTS = 3


@dataclass(frozen=True)
class RingCriteria:
    """Thresholds that distinguish rings from legitimate groups with similar behaviour.

    Attributes:
        window: maximum time between matching pushes. Excludes fans who rate weeks apart.
        min_books: minimum matching books to link two accounts. Excludes spikes on a book or two.
        min_members: minimum accounts in a ring. Excludes households.
    """

    window: timedelta = timedelta(hours=48)
    min_books: int = 3
    min_members: int = 4


def find_push_ratings(widget: DataFrame, feed: DataFrame) -> DataFrame:
    """Return distinct timestamped pushes from both raw tables, with ``source`` and ``row_id``."""
    sources = {
        "widget": clean_ratings(widget).withColumnRenamed("entry_id", "row_id"),
        "feed": rate_events(feed).withColumnRenamed("event_id", "row_id"),
    }
    rating = col("rating")
    is_up = rating >= PUSH_UP_MARK
    is_push = (
        is_explicit_rating()
        & (is_up | (rating <= PUSH_DOWN_MARK))
        & isnotnull("rated_at")
    )
    columns = [
        "row_id",
        *CELL_KEYS,
        rating.alias("mark"),
        is_up.alias("is_up"),
        "rated_at",
    ]
    pushes = {name: df.where(is_push).select(columns) for name, df in sources.items()}
    return union_with_label(pushes, "source").distinct()


def find_ring_members(
    pushes: DataFrame, criteria: RingCriteria = RingCriteria()
) -> DataFrame:
    """Return each ring member's ``user_id``, ``ring_id`` (smallest member id) and ``ring_size``."""
    links = _links(
        materialize(_aggregate_time_spans(pushes, criteria.window)), criteria
    )
    members = materialize(connected_components(links).toDF("user_id", "label"))
    components = members.groupBy("label").agg(
        F.min("user_id").alias("ring_id"), count("*").alias("ring_size")
    )
    rings = components.where(col("ring_size") >= criteria.min_members)
    return materialize(lookup(members, rings, "label").drop("label"))


def find_ring_pushes(
    pushes: DataFrame, members: DataFrame, criteria: RingCriteria = RingCriteria()
) -> DataFrame:
    """Return pushes that match a push by another member of the same ring, with the ring columns.

    If any other member has a match in a slot, so does one of that slot's two earliest or two latest
    members. Each push therefore joins with at most 12 spans, regardless of ring size.
    """
    window = criteria.window
    join_keys = ["ring_id", *_PLACE]
    member_pushes = materialize(lookup(pushes, members, "user_id"))
    spans = _aggregate_time_spans(member_pushes, window, "ring_id").withColumnRenamed(
        "user_id", "ally"
    )
    earliest, latest = (
        top_per_group(spans, join_keys, [time_order, col("ally")], 2).drop("rank")
        for time_order in (asc("first"), desc("last"))
    )
    rated_at = col("rated_at")
    bucketed = member_pushes.withColumn("slot", time_bucket(rated_at, window))
    return (
        lookup(bucketed, _with_adjacent_slots(earliest.union(latest)), join_keys)
        .where(col("ally") != col("user_id"))
        .where(is_within_delay(col("first"), rated_at, window))
        .where(is_within_delay(rated_at, col("last"), window))
        .select(member_pushes.columns)
        .distinct()
    )


def with_history_mean(
    rows: DataFrame, history: DataFrame, members: DataFrame
) -> DataFrame:
    """Add each book's mean rating from the cleaned ``history``, excluding all ring members."""
    ratings_by_cell = history.where(is_explicit_rating()).groupBy(CELL_KEYS)
    cells = materialize(
        ratings_by_cell.agg(count("*").alias("n"), F.sum("rating").alias("total"))
    )
    by_book = drop_keys(cells, members.select("user_id")).groupBy("item_id")
    means = by_book.agg((F.sum("total") / F.sum("n")).alias("history_mean"))
    return lookup(materialize(rows), means, "item_id", "left")


def _aggregate_time_spans(pushes: DataFrame, window: timedelta, *by: str) -> DataFrame:
    bucketed = pushes.withColumn("slot", time_bucket(col("rated_at"), window))
    return bucketed.groupBy("user_id", *_PLACE, *by).agg(
        F.min("rated_at").alias("first"), F.max("rated_at").alias("last")
    )


def _with_adjacent_slots(spans: DataFrame) -> DataFrame:
    return spans.withColumn("slot", explode(sequence(col("slot") - 1, col("slot") + 1)))


def _links(spans: DataFrame, criteria: RingCriteria) -> DataFrame:
    """Return linked account pairs ``a < b``, avoiding a full self-join on popular books.

    The least popular book on which two linked accounts match cannot be among either account's
    ``min_books - 1`` most popular. Candidate pairs are therefore generated from the other books
    only, then checked against the popular ones (prefix filtering; Chaudhuri et al., 2006).
    """
    span_counts = spans.groupBy("item_id").agg(count("*").alias("crowd"))
    books = lookup(spans, span_counts, "item_id").select(*CELL_KEYS, "crowd").distinct()
    top_books = top_per_group(
        books, "user_id", descending("crowd", "item_id"), criteria.min_books - 1
    )
    popular_books = materialize(top_books.select(CELL_KEYS))
    prefix_spans = materialize(spans.join(popular_books, CELL_KEYS, "left_anti"))

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        matches = materialize(
            _filter_within_window(candidates, criteria.window).distinct()
        )
        pairs = materialize(matches.select(PAIR).distinct())
        popular_a, popular_b = (
            lookup(pairs, _rename_for_side(popular_books, side), side) for side in PAIR
        )
        spans_a = lookup(
            materialize(popular_a.unionByName(popular_b)),
            _rename_for_side(spans, "a"),
            ["a", "item_id"],
        )
        span_pairs = lookup(
            materialize(spans_a),
            _with_adjacent_slots(_rename_for_side(spans, "b")),
            ["b", *_PLACE],
        )
        n_books = count_distinct("item_id").alias("n_books")
        match_counts = (
            matches.union(_filter_within_window(span_pairs, criteria.window))
            .groupBy(PAIR)
            .agg(n_books)
        )
        return match_counts.where(col("n_books") >= criteria.min_books)

    tiles = _candidate_tiles(prefix_spans, prefix_spans)
    if not tiles.hubs_dominate:
        return verify_candidates(tiles.join())

    # Find very large rings from a few seed accounts, then skip comparisons among their members.
    seeds = top_per_group(prefix_spans, _PLACE, [xxhash64("user_id")], _SCOUTS).drop(
        "rank"
    )
    seed_links = materialize(
        verify_candidates(_join_both_directions(materialize(seeds), prefix_spans))
    )
    components = connected_components(seed_links).toDF("user_id", "group")
    labelled_spans = materialize(lookup(prefix_spans, components, "user_id", "left"))
    sizes = labelled_spans.dropna(subset="group").groupBy("item_id", "group").count()
    largest = materialize(
        sizes.groupBy("item_id").agg(max_by("group", "count").alias("group"))
    )
    member_spans, other_spans = materialize_all(
        *(
            key_filter(labelled_spans, largest).drop("group")
            for key_filter in (keep_keys, drop_keys)
        )
    )
    candidates = _join_both_directions(other_spans, member_spans).unionByName(
        _candidate_tiles(other_spans, other_spans).join()
    )
    return seed_links.union(verify_candidates(candidates))


def _rename_for_side(spans: DataFrame, name: str) -> DataFrame:
    renames = {bound: f"{bound}_{name}" for bound in ("first", "last")}
    return spans.withColumnsRenamed({"user_id": name, **renames})


def _candidate_tiles(left: DataFrame, right: DataFrame) -> Tiles:
    return cut_into_tiles(
        _rename_for_side(left, "a"),
        _with_adjacent_slots(_rename_for_side(right, "b")),
        _PLACE,
    )


def _join_both_directions(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        _candidate_tiles(left, right)
        .join()
        .unionByName(_candidate_tiles(right, left).join())
    )


def _filter_within_window(span_pairs: DataFrame, window: timedelta) -> DataFrame:
    in_window = is_within_delay(
        greatest("first_a", "first_b"), least("last_a", "last_b"), window
    )
    return span_pairs.where((col("a") < col("b")) & in_window).select(*PAIR, "item_id")
