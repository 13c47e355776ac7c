"""Exact top-N maximum inner product search over book factors, without scoring every book.

Books are sorted by factor norm and split into blocks. A dot product can't exceed the product of the
two norms, so a user probes a block only if its largest norm could still beat their current n-th
best score (Teflioudi, Gemulla and Mykytiuk, 2015). Norms drop steeply as popularity falls, so most
users terminate early. Each pass covers several times as many blocks as the previous one.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from shelfmate.functions.vectors import to_matrix
from shelfmate.limits import Limits, task_count
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.ranking import rank_all
from shelfmate.operators.scoring import top_n
from shelfmate.operators.skew import explode_salts, lookup, lookup_small
from shelfmate.sources.scratch import materialize
from shelfmate.workers import export_package

_TILE_KEYS = ["block", "crowd"]
_GROWTH_FACTOR = 4
# Limits the size of the score matrix that a task holds in memory.
_USERS_PER_BATCH = 512
# Probing one block for one user costs about as much as this many rows in a typical stage.
_ROWS_PER_PROBE = 20


def top_dot_products(
    users: DataFrame,
    books: DataFrame,
    interactions: DataFrame,
    n: int,
    block_books: int = 2048,
) -> DataFrame:
    """Return each user's top ``n`` unseen books as ``user_id, item_id, score, rank``.

    Books in the user's ``interactions`` are excluded. ``users`` must have ``user_factors`` and
    ``books`` must have ``item_factors``. The block size ``block_books`` doesn't affect the scores,
    but may affect how ties are broken.
    """
    export_package(users.sparkSession)
    books = books.withColumn("length", _length("item_factors"))
    position = col("rank") - 1
    books = rank_all(books, [desc("length"), "item_id"]).withColumns(
        {"block": floor(position / block_books), "slot": position % block_books}
    )
    bounds = books.where(col("slot") == 0).select("block", "length")
    seen = materialize(
        lookup(
            interactions.select(CELL_KEYS),
            books.select("item_id", "block", "slot"),
            "item_id",
        )
        .groupBy("user_id", "block")
        .agg(collect_list("slot").alias("seen"))
    )
    users = users.withColumn("reach", _length("user_factors"))
    top_books = interactions.select(
        *CELL_KEYS, lit(0.0).alias("score"), lit(0).alias("rank")
    ).limit(0)
    n_blocks, first, last = bounds.count(), 0, 0
    while first < n_blocks:
        thresholds = top_books.where(col("rank") == n).select(
            "user_id", col("score").alias("bar")
        )
        max_norm = bounds.where(col("block") == first).first().length
        active_users = users.join(thresholds, "user_id", "left").where(
            _can_beat_threshold(lit(max_norm))
        )
        blocks = sequence(lit(first), lit(min(last, n_blocks - 1))).cast("array<long>")
        candidates = lookup_small(
            active_users.withColumn("block", explode(blocks)), bounds, "block"
        )
        # Match seen books to users inside the tile; a join would shuffle one vector per probe.
        probes = candidates.where(_can_beat_threshold(col("length"))).unionByName(
            seen.where(col("block").between(first, last)), allowMissingColumns=True
        )
        n_users = active_users.count()
        if n_users == 0:
            break
        candidate_books = books.where(col("block").between(first, last))
        scores = _score_probes(probes, candidate_books, n_users, last - first + 1, n)
        top_books = materialize(
            top_n(top_books.drop("rank").unionByName(scores), "user_id", n)
        )
        first = last + 1
        last = _GROWTH_FACTOR * (last + 1)
    return top_books


def _length(factors: str) -> Column:
    """Return the L2 norm, inflated slightly to cover rounding error in a dot product."""
    sum_of_squares = aggregate(
        factors, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return sqrt(sum_of_squares) * (1 + 1e-12)


def _can_beat_threshold(item_norm: Column) -> Column:
    return isnull("bar") | (col("reach") * item_norm > col("bar"))


def _score_probes(
    probes: DataFrame, books: DataFrame, n_users: int, n_blocks: int, n: int
) -> DataFrame:
    """Compute dot products in tiles of one book block and one bounded-size bucket of users."""
    spark = probes.sparkSession
    n_tasks = task_count(spark, _ROWS_PER_PROBE * n_users * n_blocks)
    n_buckets = lit(
        max(math.ceil(n_users / Limits.of(spark).pack_rows), n_tasks // n_blocks)
    )
    bucket = pmod(xxhash64("user_id"), n_buckets).cast("int").alias("crowd")
    bucketed_probes = probes.select(
        "user_id", "user_factors", "bar", "seen", "block", bucket
    )
    replicated_books = books.select(
        "item_id",
        "item_factors",
        "slot",
        "block",
        explode_salts(n_buckets).alias("crowd"),
    )
    left, right = (
        side.toDF(*side.columns).repartition(n_tasks, *_TILE_KEYS).groupBy(_TILE_KEYS)
        for side in (bucketed_probes, replicated_books)
    )

    def score(tile_probes: pa.Table, block: pa.Table) -> pa.Table:
        return _score_tile(tile_probes, block, n)

    return left.cogroup(right).applyInArrow(
        score, "user_id string, item_id string, score double"
    )


def _score_tile(probes: pa.Table, block: pa.Table, n: int) -> pa.Table:
    """Return each user's top ``n`` unseen books in the block that score at least their ``bar``."""
    is_probe = pc.is_null(probes["seen"])
    probes, seen_rows = probes.filter(is_probe), probes.filter(pc.invert(is_probe))
    seen_slots = seen_rows["seen"].take(
        pc.index_in(probes["user_id"], seen_rows["user_id"])
    )
    probes = probes.drop_columns("seen").append_column("seen", seen_slots)
    block = block.sort_by("slot")
    factors = to_matrix(block["item_factors"])
    n = min(n, block.num_rows)
    make_table = partial(pa.table, names=[*CELL_KEYS, "score"])
    results = [make_table([probes["user_id"][:0], block["item_id"][:0], np.empty(0)])]
    for start in range(0, probes.num_rows, _USERS_PER_BATCH):
        users = probes.slice(start, _USERS_PER_BATCH)
        scores = to_matrix(users["user_factors"]) @ factors.T
        seen = users["seen"].combine_chunks()
        scores[pc.list_parent_indices(seen).to_numpy(), seen.flatten().to_numpy()] = (
            -np.inf
        )
        slots = np.argpartition(scores, -n, axis=1)[:, -n:]
        top_scores = np.take_along_axis(scores, slots, axis=1)
        is_candidate = (top_scores > -np.inf) & ~(
            top_scores < users["bar"].to_numpy()[:, None]
        )
        ids = users["user_id"].take(is_candidate.nonzero()[0]), block["item_id"].take(
            slots[is_candidate]
        )
        results.append(make_table([*ids, top_scores[is_candidate]]))
    return pa.concat_tables(results)
