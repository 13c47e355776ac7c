"""Deterministic shuffling into shards, where a row's position depends only on its row number.

Row numbers are permuted by a Feistel network whose domain is the smallest perfect square that
covers them. Out-of-range results are permuted again until they fall within range (cycle walking;
Black and Rogaway, 2002), which keeps the mapping one-to-one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfmate.operators.ranking import rank_all
from shelfmate.sources.sinks import write_table

_FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Rows are numbered by ``order_by``, permuted and assigned round-robin, so shard sizes differ by
    at most one. The result depends on the data and ``seed``, not on the input partitioning.

    Null keys sort first and ties are broken by the other columns. Duplicate rows get separate
    slots, and empty input gives empty output. Existing ``shard`` and ``slot`` columns are
    overwritten, and all other columns pass through unchanged.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    row = struct("*")
    keyed = df.select(struct(*order_by), xxhash64(to_json(row)), row)
    ranked = rank_all(keyed.toDF("key", "tie", "row"), ["key", "tie"])
    permuted = ranked.withColumn(
        "place", permute_index(col("rank") - 1, ranked.count(), seed)
    )
    sharded_row = (
        col("row")
        .withField("shard", (col("place") % n_shards).cast("int"))
        .withField("slot", _quotient(col("place"), n_shards))
    )
    return permuted.select(sharded_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards`, partitioned by shard and sorted by slot.

    A large shard is written by several tasks, and its part files are numbered in slot order.
    """
    return write_table(sharded.orderBy("shard", "slot"), path, partition_by=["shard"])


def permute_index(index: Column, size: int, seed: int = 0) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``size - 1``.

    Cycle walking visits each out-of-range value at most once, so the count of those values is an
    exact bound on the iterations. That count is at most ``2 * sqrt(size)``, and it also bounds the
    number of rows that need cycle walking.
    """
    side = math.isqrt(max(size - 1, 0)) + 1
    initial = _feistel(index.cast("long"), side, seed)

    def cycle_walk_step(position: Column, _: Column) -> Column:
        return when(position < size, position).otherwise(_feistel(position, side, seed))

    cycle_walked = aggregate(
        array_repeat(index, side * side - size), initial, cycle_walk_step
    )
    return when(initial < size, initial).otherwise(cycle_walked)


def _feistel(index: Column, side: int, seed: int) -> Column:
    left, right = _quotient(index, side), index % side
    for round_index in range(_FEISTEL_ROUNDS):
        round_hash = pmod(xxhash64(lit(seed), lit(round_index), right), lit(side))
        left, right = right, (left + round_hash) % side
    return left * side + right


def _quotient(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
