"""Metrics for evaluating recommendations against held-out ratings."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    least,
    lit,
    log2,
    nullif,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from shelfmate.functions.text import ascii_only
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.bundles import (
    block_count,
    bundled_join,
    fill_a_block,
    cogroup_by_key,
    is_plain,
)
from shelfmate.operators.ranking import rank_all
from shelfmate.operators.reshaping import report
from shelfmate.operators.skew import HotKeys, lookup
from shelfmate.sources.scratch import materialize

ERROR_SCHEMA = "mae double, n_matched bigint"

_MATCH_KEY = ["user_id", "item_key"]


class ListSizeHint(NamedTuple):
    """Size hint for short lists ``per`` user or book, with at most ``n_entries`` rows in total.

    The hint affects only the execution strategy, not the result.
    """

    per: str
    n_entries: int

    def pays_to_bundle(self, entries: DataFrame) -> bool:
        """Return whether there are enough entries to bundle and all columns have simple types."""
        return is_plain(entries) and fill_a_block(entries.sparkSession, self.n_entries)


def match_holdout(
    entries: DataFrame, test_df: DataFrame, size_hint: ListSizeHint | None = None
) -> DataFrame:
    """Join recommendation entries to test rows on user and book.

    Non-ASCII characters in a book id are ignored, so one test row can match several entries.
    The output ``item_id`` comes from the entry. ``size_hint`` enables a bundled shuffle for
    large inputs.
    """
    join_keys = _MATCH_KEY
    item_key = ascii_only(col("item_id"))
    test_df = materialize(test_df.withColumn("item_key", item_key).drop("item_id"))
    test_keys = test_df.select(join_keys).distinct()
    if size_hint and size_hint.pays_to_bundle(entries):
        hits = _join_lists(entries, materialize(test_keys), size_hint)
    else:
        hits = entries.withColumn("item_key", item_key).join(
            test_keys, join_keys, "semi"
        )
    return lookup(test_df, hits, join_keys).drop("item_key")


def evaluate_lists(
    entries: DataFrame, test_df: DataFrame, size_hint: ListSizeHint | None = None
) -> DataFrame:
    """One row: the mean absolute error over the ``n_matched`` test rows that the lists hit.

    Without matches the error is 0, so it should never be read without the count. Books match as
    in :func:`match_holdout`. Equal test rows are counted before the join, so a shared login's
    repeats meet its entry as a few rows. Given their ``extent``, many lists travel in bundles.
    """
    item_key = ascii_only(col("item_id")).alias("item_key")
    rating_counts = test_df.groupBy("user_id", item_key, "rating").agg(
        count("*").alias("times")
    )
    entries = entries.select(*CELL_KEYS, "score")
    if size_hint and size_hint.pays_to_bundle(entries) and is_plain(rating_counts):
        matches = _join_lists(entries, materialize(rating_counts), size_hint)
    else:
        matches = entries.select("user_id", item_key, "score").join(
            rating_counts, _MATCH_KEY
        )
    mae = F.sum(col("times") * F.abs(col("score") - col("rating"))) / F.sum("times")
    return matches.agg(
        coalesce(mae, lit(0.0)).alias("mae"),
        zeroifnull(F.sum("times")).alias("n_matched"),
    )


def with_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join ``scores`` on exact user and book ids, leaving nulls for unscored rows."""
    return lookup(rows, scores, CELL_KEYS, "left")


def prediction_errors(score: str = "score") -> list[Column]:
    """Return aggregate expressions for ``n_scored``, ``mae`` and ``rmse`` over scored ratings."""
    error = col(score) - col("rating")
    return [
        count(error).alias("n_scored"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the test row count, scored row count, MAE and RMSE."""
    return scored.agg(count("*").alias("n_test"), *prediction_errors())


def ranking_quality(
    entries: DataFrame, relevant: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall and nDCG at each cutoff ``k`` over users with relevant books.

    ``relevant`` must contain distinct user-book pairs. Users without recommendations score zero.
    """
    gain = 1 / log2(col("rank") + 1)
    per_user = (
        relevant.join(entries.select(*CELL_KEYS, "rank"), CELL_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            *(count_if(col("rank") <= k).alias(f"hits_{k}") for k in cutoffs),
            *(F.sum(when(col("rank") <= k, gain)).alias(f"gain_{k}") for k in cutoffs),
        )
    )

    def build_metrics_at_k(k: int) -> list[Column]:
        ideal_dcgs = list(
            accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
        )
        ideal_dcg = element_at(lit(ideal_dcgs), least("n_relevant", lit(k)).cast("int"))
        return [
            lit(k).alias("k"),
            count("*").alias("n_users"),
            avg(col(f"hits_{k}") / k).alias("precision"),
            avg(col(f"hits_{k}") / col("n_relevant")).alias("recall"),
            avg(zeroifnull(f"gain_{k}") / ideal_dcg).alias("ndcg"),
        ]

    return report(per_user, [build_metrics_at_k(k) for k in cutoffs])


def catalog_coverage(
    entries: DataFrame, cells: DataFrame, size_hint: ListSizeHint | None = None
) -> DataFrame:
    """Return one row summarising how evenly the recommendations cover the rated books.

    ``gini`` is 0 if all books are recommended equally often and approaches 1 if a few dominate.
    """
    per_book = _count_book_occurrences(
        entries.select(CELL_KEYS), cells.select(CELL_KEYS), size_hint
    )
    n_books, n_entries = count("*"), F.sum("times")
    mean_rank = try_divide(F.sum(col("rank").cast("double") * col("times")), n_entries)
    return rank_all(materialize(per_book), ["times", "item_id"]).agg(
        zeroifnull(n_entries).alias("n_entries"),
        zeroifnull(F.sum("times_rated")).alias("n_already_rated"),
        n_books.alias("n_books"),
        count_if(col("times") > 0).alias("n_listed"),
        try_divide(2 * mean_rank - n_books - 1, n_books).alias("gini"),
    )


def compare_lists(users: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two lists per user by length, overlap and whether the top-ranked book matches."""
    ranks = left.select(*CELL_KEYS, col("rank").alias("left_rank")).join(
        right.select(*CELL_KEYS, col("rank").alias("right_rank")), CELL_KEYS, "full"
    )
    in_both = col("left_rank").isNotNull() & col("right_rank").isNotNull()
    top_in_both = (col("left_rank") == 1) & (col("right_rank") == 1)
    return (
        ranks.unionByName(users.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            count("left_rank").alias("n_left"),
            count("right_rank").alias("n_right"),
            count_if(in_both).alias("n_common"),
            (count_if(top_in_both) > 0).alias("same_top"),
        )
    )


def errors_by_profile_size(
    scored: DataFrame, cells: DataFrame, bucket_starts: Sequence[int] = (0, 1, 2, 5, 20)
) -> DataFrame:
    """Compute test coverage and error, bucketed by each user's number of training rows."""
    profile_sizes = cells.groupBy("user_id").agg(F.sum("n").alias("n_ratings"))
    profile_size = zeroifnull("n_ratings")
    bucket = lit(f"{bucket_starts[-1]}+")
    for start, end in reversed(list(zip(bucket_starts, bucket_starts[1:]))):
        label = str(start) if end == start + 1 else f"{start}-{end - 1}"
        bucket = when(profile_size < end, label).otherwise(bucket)
    return (
        lookup(scored, profile_sizes, "user_id", "left")
        .groupBy(bucket.alias("band"))
        .agg(
            count_distinct("user_id").alias("n_users"),
            count("*").alias("n_test"),
            *prediction_errors(),
        )
    )


def _count_book_occurrences(
    entries: DataFrame, cells: DataFrame, size_hint: ListSizeHint | None
) -> DataFrame:
    """Count recommendations for each recommended or rated book.

    ``times`` is the total, and ``times_rated`` counts those where the user already rated the book.
    Large inputs are aggregated per block, and the partial counts are also shuffled in bundles.
    """
    if (
        size_hint
        and size_hint.pays_to_bundle(entries)
        and entries.dtypes == cells.dtypes
    ):
        n_blocks = block_count(
            entries.sparkSession, size_hint.n_entries + cells.count()
        )
        schema = (
            f"item_id {dict(cells.dtypes)['item_id']}, times bigint, times_rated bigint"
        )
        partial_counts = cogroup_by_key(
            [entries, cells], CELL_KEYS, n_blocks, _count_block, schema
        )
        return cogroup_by_key(
            [partial_counts], "item_id", n_blocks, _sum_counts, schema
        )
    flagged = entries.withColumn("listed", lit(True)).join(
        cells.withColumn("rated", lit(True)), CELL_KEYS, "full"
    )
    return flagged.groupBy("item_id").agg(
        count("listed").alias("times"),
        count_if(col("listed") & col("rated")).alias("times_rated"),
    )


def _count_block(
    entries: pa.Table | None, cells: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    entries, cells = entries or cells[:0], cells or entries[:0]
    recommended = entries.append_column("times", [np.ones(len(entries), np.int64)])
    rated = cells.append_column("rated", [np.ones(len(cells), np.int64)])
    flagged = recommended.join(
        rated, CELL_KEYS, join_type="full outer", use_threads=False
    )
    occurrences, is_rated = (
        flagged[name].fill_null(0).to_numpy() for name in ("times", "rated")
    )
    counts = {
        "item_id": flagged["item_id"],
        "times": occurrences,
        "times_rated": occurrences * is_rated,
    }
    return _sum_counts(pa.table(counts))


def _sum_counts(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    count_cols = ["times", "times_rated"]
    by_book = counts.group_by("item_id", use_threads=False)
    sums = by_book.aggregate([(name, "sum") for name in count_cols])
    sums = sums.select(["item_id", *(f"{name}_sum" for name in count_cols)]).sort_by(
        "item_id"
    )
    yield from sums.rename_columns(["item_id", *count_cols]).to_batches()


def _join_lists(
    entries: DataFrame, test_df: DataFrame, size_hint: ListSizeHint
) -> DataFrame:
    """Join entries to materialized test rows on ``user_id`` and ``item_key``, partitioned by list.

    A list's entries compress much better when co-located. Hot keys are salted. Any number of book
    ids with non-ASCII characters may share an ``item_key``, so their lists are also partitioned
    by user to avoid skew.
    """
    item_key = ascii_only(col("item_id"))
    non_ascii_id = nullif(col("item_id"), item_key)
    keyed = entries.withColumns({"item_key": item_key, "item_id": non_ascii_id})
    group_key = "user_id" if size_hint.per == "user_id" else "item_key"
    hot_keys = HotKeys(test_df, group_key)
    n_rows = size_hint.n_entries + test_df.count()
    keyed = hot_keys.replicate(keyed)
    test_df = hot_keys.salt(test_df)
    partition_keys = hot_keys.join_keys
    extra_keys = hot_keys.join_keys[1:]
    if group_key == "item_key":
        keyed = keyed.withColumn("_is_stray", col("item_id").isNotNull())
        test_df = test_df.withColumn("_is_stray", explode(lit([False, True])))
        partition_keys = [*partition_keys, when(col("_is_stray"), col("user_id"))]
        extra_keys = [*extra_keys, "_is_stray"]
    joined = bundled_join(
        keyed, test_df, [*_MATCH_KEY, *extra_keys], n_rows, by=partition_keys
    )
    return joined.drop(*extra_keys).withColumn(
        "item_id", coalesce("item_id", "item_key")
    )
