"""Frequent itemset and association rule mining for books that are read together.

Itemsets are generated level by level with joins. MLlib's FP-growth would collect all frequent
books on one machine and each user's books in one array, both of which grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    col,
    explode,
    get,
    greatest,
    least,
    size,
    struct,
)

from shelfmate.operators.axis import ITEM
from shelfmate.operators.matrix import group_sizes
from shelfmate.operators.pairs import overlaps
from shelfmate.operators.skew import keep_keys, lookup
from shelfmate.operators.tiling import tiled_join
from shelfmate.sources.scratch import materialize

_ITEMSET_COLUMNS = ["prefix", "last"]


def find_frequent_itemsets(links: DataFrame, min_users: int) -> DataFrame:
    """Return all sorted sets of ``books`` rated by at least ``min_users`` users, with ``n_users``.

    An itemset is represented by its ``last`` book and the preceding ``prefix``. A user can support
    a larger itemset only by supporting two frequent itemsets that differ in their last book, so
    each level self-joins only the rows retained by the previous level.
    """
    frequent_items = group_sizes(links, ITEM).where(col("group_size") >= min_users)
    levels = [
        frequent_items.select(array("item_id"), "group_size").toDF("books", "n_users")
    ]
    itemset = array_append("prefix", col("last"))
    user_itemsets = materialize(_frequent_pairs_with_users(links, min_users))
    while not user_itemsets.isEmpty():
        levels.append(user_itemsets.groupBy(itemset).count())
        candidates = materialize(
            tiled_join(
                user_itemsets,
                user_itemsets.withColumnRenamed("last", "next"),
                ["user_id", "prefix"],
            )
            .where(col("last") < col("next"))
            .select("user_id", itemset.alias("prefix"), col("next").alias("last"))
        )
        frequent = (
            candidates.groupBy(_ITEMSET_COLUMNS)
            .count()
            .where(col("count") >= min_users)
        )
        user_itemsets = materialize(
            keep_keys(candidates, frequent.select(_ITEMSET_COLUMNS))
        )
    return materialize(reduce(DataFrame.union, levels))


def association_rules(
    links: DataFrame, min_users: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Derive ``antecedent -> consequent`` rules from frequent itemsets, with confidence and lift."""
    total_users = links.select("user_id").distinct().count()
    itemsets = find_frequent_itemsets(links, min_users)
    rules = (
        itemsets.where(size("books") > 1)
        .withColumn("consequent", explode("books"))
        .withColumn("antecedent", array_remove("books", col("consequent")))
    )
    confident_rules = (
        lookup(rules, itemsets.toDF("antecedent", "n_antecedent"), "antecedent")
        .withColumn("confidence", col("n_users") / col("n_antecedent"))
        .where(col("confidence") >= min_confidence)
    )
    consequent_support = itemsets.where(size("books") == 1).select(
        get("books", 0).alias("consequent"),
        (col("n_users") / total_users).alias("share"),
    )
    return lookup(
        materialize(confident_rules), consequent_support, "consequent"
    ).select(
        "antecedent",
        "consequent",
        "n_users",
        "confidence",
        (col("confidence") / col("share")).alias("lift"),
    )


def _frequent_pairs_with_users(links: DataFrame, min_users: int) -> DataFrame:
    """Return one row per frequent pair and supporting user, joining on the rarer book first."""
    src_is_rarer = struct("src_size", "src") < struct("dst_size", "dst")
    pairs = materialize(
        overlaps(links, ITEM, min_users).where(src_is_rarer).select("src", "dst")
    )
    return (
        tiled_join(pairs, links.withColumnRenamed("item_id", "src"), "src")
        .join(
            links.withColumnRenamed("item_id", "dst"), ["user_id", "dst"], "left_semi"
        )
        .select("user_id", array(least("src", "dst")), greatest("src", "dst"))
        .toDF("user_id", *_ITEMSET_COLUMNS)
    )
