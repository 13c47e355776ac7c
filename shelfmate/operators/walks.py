"""Recommendations from short random walks on the user-book interaction graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfmate.functions.numbers import rounded
from shelfmate.operators.axis import ITEM, USER, Axis
from shelfmate.operators.hubs import RankedProduct
from shelfmate.operators.matrix import group_sizes
from shelfmate.operators.product import aggregate_paths
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.shortlists import TopNSelector
from shelfmate.operators.skew import lookup
from shelfmate.operators.tiling import Tiles, cut_into_tiles
from shelfmate.sources.scratch import materialize

# Probabilities are small, so they are compared at a finer precision than scores.
_DECIMALS = 12


def recommend_by_random_walk(links: DataFrame, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` unrated books by user -> book -> user -> book walk probability.

    Two of the three steps are joined first. By default these are the last two, which pairs up each
    user's books. If some users have so many books that it is cheaper, the first two are joined
    instead, which pairs up each book's users. Either way, a walk that backtracks to its previous
    node identifies its final book as one the user has already rated.
    """
    to_book = _transitions_from(links, USER)
    to_user = _transitions_from(links, ITEM)
    book_to_book = _two_step_tiles(to_user, to_book)
    user_to_user = (
        _two_step_tiles(to_book, to_user) if book_to_book.hubs_dominate else None
    )
    if user_to_user is not None and user_to_user.total_rows < book_to_book.total_rows:
        first = _compose_transitions(user_to_user).toDF("user_id", "via", "p")
        last = to_book.toDF("via", "item_id", "q")
    else:
        first = to_book.toDF("user_id", "via", "p")
        last = _compose_transitions(book_to_book).toDF("via", "item_id", "q")
    probability = col("p") * col("q")
    walks = RankedProduct(
        on="via",
        row="user_id",
        column="item_id",
        terms={"score": probability, "seen": probability.isNull().cast("int")},
        solo_orders=[descending(rounded(col("q"), _DECIMALS), "item_id")],
    )
    order = descending(rounded(col("score"), _DECIMALS), "item_id")

    def rank_unseen(candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates.where(col("seen") == 0).drop("seen"), "user_id", order, n
        )

    selector = TopNSelector("user_id", "item_id", n, ("p", "q"), decimals=_DECIMALS)
    return walks.lists(first, last, selector, rank_unseen)


def _transitions_from(links: DataFrame, axis: Axis) -> DataFrame:
    """Return the source, destination and probability of each transition from a user or book."""
    with_degree = lookup(links, group_sizes(links, axis), axis.column)
    return materialize(
        with_degree.select(
            axis.column, axis.other, (1 / with_degree.group_size).alias("p")
        )
    )


def _two_step_tiles(first: DataFrame, second: DataFrame) -> Tiles:
    return cut_into_tiles(
        first.toDF("start", "via", "p"), second.toDF("via", "end", "q"), "via"
    )


def _compose_transitions(two_steps: Tiles) -> DataFrame:
    """Compute two-step probabilities. Self-loops get null to flag walks ending on a rated book."""
    probability = F.sum(col("p") * col("q")).alias("p")
    transitions = aggregate_paths(
        two_steps, row="start", column="end", aggregates=[probability]
    )
    return materialize(
        transitions.withColumn("p", when(col("start") != col("end"), col("p")))
    )
