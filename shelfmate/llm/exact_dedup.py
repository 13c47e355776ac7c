"""Exact deduplication that is robust to hash collisions and to skew from large duplicate groups.

Duplicates are aggregated in three stages: within each partition, by digest and salt, then by
digest. The full text is always part of the grouping key, so a hash collision can't merge different
texts. Rows with a unique digest have no duplicates, so their text skips these shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnull,
    lit,
    max_by,
    sha2,
    spark_partition_id,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from shelfmate.llm.columns import text_or_empty
from shelfmate.operators.ranking import explode_range
from shelfmate.operators.skew import lookup, lookup_small
from shelfmate.sources.scratch import materialize

Digest = Callable[[Column], Column]

NUM_SALTS = 64


def exact_duplicates(
    documents_df: DataFrame, num_salts: int = NUM_SALTS, hash_fn: Digest = xxhash64
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Full texts are compared without normalisation, treating null as the empty string. Each duplicate
    group keeps the row with the largest ``doc_id``, with nulls ordered lowest; if several rows tie,
    exactly one is kept. Other columns are ignored, and empty input gives empty output.
    ``num_salts`` and ``hash_fn`` do not affect the result.
    """
    text = text_or_empty("text")
    texts_df = documents_df.select(
        "doc_id", hash_fn(text).alias("digest"), text.alias("text")
    )
    key_cols = ["doc_id", "digest", sha2("text", 256).alias("text_sha256")]
    hashed_df = materialize(texts_df.groupBy(key_cols).count())
    candidates_df = lookup_small(
        texts_df,
        _find_duplicate_digests(hashed_df, F.sum("count")),
        "digest",
        "left_semi",
    )
    aggregated_df = _aggregate_with_salt(
        candidates_df.withColumn("keep_id", col("doc_id")), num_salts, _max_keep_id
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize(
        aggregated_df.withColumn("text", when(has_collision, col("text")))
    )

    # Digests that map to a single text are safe join keys. Only collisions need the full text.
    unique_df = groups_df.where(isnull("text")).drop("text")
    collisions_df = groups_df.dropna(subset="text")
    members_df = lookup_small(hashed_df, unique_df, "digest", "left")
    if not collisions_df.isEmpty():
        resolved_df = lookup(texts_df, collisions_df, ["digest", "text"])
        members_df = lookup(
            members_df, collisions_df.select("digest"), "digest", "left_anti"
        ).unionByName(resolved_df.groupBy(*key_cols, "keep_id", "group_size").count())
    keep_id = coalesce("keep_id", "doc_id")
    return explode_range(members_df, col("count"), "repeat").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(col("doc_id")) & (col("repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    documents_df: DataFrame, num_salts: int = NUM_SALTS, hash_fn: Digest = xxhash64
) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, with all columns unchanged.

    Ties on id and text are broken deterministically by the remaining columns.
    """
    text = text_or_empty("text")
    rows_df = documents_df.select(
        hash_fn(text).alias("digest"), struct("*").alias("row")
    )
    dup_digests_df = _find_duplicate_digests(rows_df, count("*"))
    # The text is already shuffled as the grouping key, so the struct only records if it was null.
    stripped_row = col("row").withField("text", substring("row.text", 1, 0))
    candidates_df = lookup_small(rows_df, dup_digests_df, "digest", "left_semi").select(
        "digest", text_or_empty("row.text").alias("text"), stripped_row.alias("row")
    )
    deduped_df = _aggregate_with_salt(
        candidates_df, num_salts, _row_with_max_id
    ).select("digest", col("row").withField("text", concat("row.text", "text")))
    return (
        lookup_small(rows_df, dup_digests_df, "digest", "left_anti")
        .union(deduped_df)
        .select("row.*")
    )


def _find_duplicate_digests(df: DataFrame, count_expr: Column) -> DataFrame:
    counts_df = df.groupBy("digest").agg(count_expr.alias("occurrences"))
    return materialize(counts_df.where(col("occurrences") > 1).select("digest"))


def _aggregate_with_salt(
    df: DataFrame, num_salts: int, agg_fn: Callable[[], Column]
) -> DataFrame:
    """Group by ``digest`` and ``text``, computing the ``agg_fn`` aggregate and ``group_size``.

    Rows in a partition share a salt, so partial aggregation before the first shuffle leaves one
    row per text and partition. A text present in every partition is spread over ``num_salts``
    tasks, and the final aggregation receives at most ``num_salts`` rows for it.
    """
    salted_df = df.withColumn("salt", spark_partition_id() % num_salts)
    partial_df = salted_df.groupBy("digest", "salt", "text").agg(
        agg_fn(), count("*").alias("rows")
    )
    return partial_df.groupBy("digest", "text").agg(
        agg_fn(), F.sum("rows").alias("group_size")
    )


def _max_keep_id() -> Column:
    return F.max("keep_id").alias("keep_id")


def _row_with_max_id() -> Column:
    return max_by("row", struct("row.doc_id", to_json("row"))).alias("row")
