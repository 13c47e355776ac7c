"""Approximate maximum inner product search using an LSH Forest.

Each tree is a sorted array of long hashes (Bawa, Condie and Ganesan, 2005), range-partitioned into
roughly equal row counts. A query is routed only to the ranges that overlap its hash prefix.

In the first round, a query descends each tree to the longest prefix it shares with enough rows.
Later rounds ascend all trees together by shortening the prefix, and score the matching rows.
The search stops once any row as close as the query's global k-th best has been found with high
probability, so recall holds regardless of data size and distribution (Aumüller, Christiani, Pagh
and Vesterli, 2019).
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_distinct,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    hypot,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfmate.functions.numbers import unit_hash
from shelfmate.llm.prefix_trees import (
    HASH_BITS,
    HyperplaneHasher,
    VectorBatch,
    TopKCandidates,
    longest_prefixes,
    prefix_bounds,
)
from shelfmate.llm.vectors import as_matrix, is_finite
from shelfmate.llm.workers import prepare_workers
from shelfmate.operators.ranking import top_per_group
from shelfmate.operators.skew import explode_salts
from shelfmate.sources.scratch import materialize, materialize_all

# Caps the broadcast boundaries, at 8 bytes per tree and range. Past this limit, ranges get larger.
_MAX_RANGES = 30_000
# Rows sampled per range to estimate the range boundaries.
_SAMPLE_PER_RANGE = 32


@dataclass(frozen=True)
class ForestOptions:
    """Configuration for the LSH Forest index.

    Attributes:
        trees: number of hashes per row. More trees reach the same recall with fewer candidates,
            but each round shuffles a row up to once per tree.
        miss_chance: acceptable probability of missing a given true neighbour.
        range_keys: keys per range across all trees, which bounds the number of vectors per task.
        block_rows: number of queries that one task runs against one range.
        stride: maximum number of bits removed from the prefix per round.
        seed: random seed for the hyperplanes.
    """

    trees: int = 32
    miss_chance: float = 0.05
    range_keys: int = 2**19
    block_rows: int = 32_768
    stride: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.block_rows, self.stride) < 1
            or self.range_keys < self.trees
        ):
            raise ValueError(
                "sizes must be at least 1, and a range must hold a key of each tree"
            )
        if not 0 < self.miss_chance < 1:
            raise ValueError("miss_chance must lie between 0 and 1")


def nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. ``score`` is the exact
    inner product in double precision, with ties broken by the smaller ``vec_id``. Identical vectors
    are therefore limited to their ``k + 1`` smallest ids without affecting the result.

    A query never matches its own id or a vector of a different dimension, and gets all candidates
    if there are fewer than ``k``. Rows are dropped if their id is null or their vector is null,
    empty, zero or contains a null or non-finite value. Duplicate ids are deduplicated by keeping
    the vector that sorts first. If either input is empty, the result is empty.
    """
    neighbors = search_forest(queries, vectors, k, options).select(
        "query_id", posexplode("nearest")
    )
    rank = col("pos") + 1
    score = 0 - col("col.distance")
    return neighbors.select(
        "query_id", rank.alias("rank"), "col.vec_id", score.alias("score")
    )


def search_forest(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Like :func:`nearest_neighbors`, but return one row per ``query_id`` with search metrics.

    ``nearest`` is an array of ``distance`` (the negated score) and ``vec_id``. ``n_visits`` counts
    the query's range lookups and ``n_scored`` the candidates scored, including duplicates.
    """
    prepare_workers(vectors.sparkSession)
    rows = materialize(_limit_duplicates(_prepare_vectors(vectors), k + 1))
    n_rows, radius = rows.agg(count("*"), F.max(_length())).first()
    hasher = HyperplaneHasher(options.trees, options.seed, radius or 1.0)
    boundaries = vectors.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(rows, n_rows, hasher, options)
    )
    forest = _Forest(hasher, boundaries, k, options)

    index, state = materialize_all(
        forest.place(rows), forest.start(_prepare_vectors(queries))
    )
    is_done = size("ranges") == 0
    finished = [state.limit(0)]
    while query_counts := _count_queries_per_range(state):
        round_results = forest.search(
            state, index, query_counts, descend=len(finished) == 1
        )
        state = materialize(
            forest.ascend(state.where(~is_done), round_results, len(finished) > 1)
        )
        finished.append(state.where(is_done))
    results = reduce(DataFrame.unionByName, finished)
    return results.select(
        col("id").alias("query_id"), "nearest", "n_visits", "n_scored"
    )


@dataclass(frozen=True)
class _Forest:
    """The search steps. ``borders`` holds each tree's range lower bounds, omitting the first range.

    A query's state defines its next round: search ``ranges`` for rows that share a ``depth``-bit
    prefix with it in the first ``n_trees`` trees. A query is finished when ``ranges`` is empty.
    """

    hasher: HyperplaneHasher
    borders: Broadcast
    k: int
    options: ForestOptions

    def place(self, rows: DataFrame) -> DataFrame:
        """Assign each row to one range per tree, listed in ``ranges``."""

        def assign_ranges(batch: VectorBatch) -> np.ndarray:
            return self._ranges_of(self.hasher.row_keys(batch)).astype(np.int16)

        return rows.select(
            "id", "vector", _per_tree(assign_ranges, "smallint").alias("ranges")
        )

    def start(self, queries: DataFrame) -> DataFrame:
        """Build the initial query state for the descent."""
        return queries.withColumns(
            {
                "keys": _per_tree(self.hasher.query_keys, "long"),
                "depth": lit(HASH_BITS),
                "n_trees": lit(self.options.trees),
                "nearest": array().cast(
                    "array<struct<distance: double, vec_id: long>>"
                ),
                "n_visits": lit(0),
                "n_scored": lit(0),
            }
        ).withColumn("ranges", self._reach())

    def search(
        self,
        state: DataFrame,
        index: DataFrame,
        query_counts: dict[int, int],
        descend: bool,
    ) -> DataFrame:
        """Run one round, with a task per range and query block. Unqueried ranges are not shuffled."""
        n_blocks = -(-np.array(list(query_counts.values())) // self.options.block_rows)
        plan = {
            "range": list(query_counts),
            "blocks": n_blocks,
            "first": n_blocks.cumsum() - n_blocks,
        }
        tiles = broadcast(state.sparkSession.createDataFrame(pa.table(plan)))

        def assign_tiles(
            df: DataFrame, block: Column, *columns: Column | str
        ) -> DataFrame:
            exploded = df.withColumn("range", explode(array_distinct("ranges")))
            salted = exploded.join(tiles, "range").withColumn("block", block)
            tile = (col("first") + col("block")).cast("int").alias("tile")
            width = size("vector").alias("width")
            return salted.select(tile, width, "range", "id", "vector", *columns)

        min_score = coalesce(self._kth_score(), lit(-math.inf)).alias("floor")
        query_block = pmod(xxhash64("id"), col("blocks"))
        combined = assign_tiles(
            state, query_block, "keys", "depth", "n_trees", min_score
        ).unionByName(
            assign_tiles(index, explode_salts(col("blocks")), "ranges"),
            allowMissingColumns=True,
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            return self._search_tile(tile, descend)

        by_tile = combined.repartitionById(int(n_blocks.sum()), "tile").groupBy(
            "tile", "width"
        )
        schema = "id long, vec_id long, score double, matched long, scored long"
        return by_tile.applyInArrow(search_tile, schema)

    def ascend(
        self, state: DataFrame, round_results: DataFrame, is_prefix_scanned: bool
    ) -> DataFrame:
        """Merge a round's results into the query state and plan the next round.

        The descent stops at range boundaries, so it does not count as a complete prefix scan.
        """
        hit = struct((-col("score")).alias("distance"), "vec_id")
        updates = round_results.groupBy("id").agg(
            collect_set(when(isnotnull("vec_id"), hit)).alias("hits"),
            F.min("matched").alias("matched"),
            count("scored").alias("visits"),
            F.sum("scored").alias("scored"),
        )
        hits = F.slice(sort_array("hits"), 1, self.k)
        state = state.join(updates, "id").withColumns(
            {
                "nearest": F.slice(sort_array(array_union("nearest", hits)), 1, self.k),
                "n_visits": col("n_visits") + col("visits"),
                "n_scored": col("n_scored") + col("scored"),
            }
        )
        cosine = coalesce(self._kth_score() / _length() / self.hasher.radius, lit(-1))
        angle = acos(greatest(least(cosine, lit(1 - 1e-9)), lit(1e-9 - 1)))
        trees = self.options.trees
        miss_chance = self.options.miss_chance
        target_depth = floor(math.log(1 - miss_chance ** (1 / trees)) / log("same_bit"))
        depth = least(
            greatest(target_depth, col("matched") - self.options.stride), "depth"
        )
        required_trees = when(col("depth") == 0, 1).otherwise(
            ceil(math.log(miss_chance) / log1p(-F.pow("same_bit", "depth")))
        )
        n_trees = when(col("is_done"), 0).otherwise(least(required_trees, lit(trees)))
        return (
            state.withColumn("same_bit", 1 - angle / math.pi)
            .withColumn(
                "is_done", lit(is_prefix_scanned) & (required_trees <= col("n_trees"))
            )
            .withColumn("depth", depth)
            .withColumn("n_trees", n_trees)
            .withColumn("ranges", self._reach())
            .drop("same_bit", "is_done", *updates.drop("id").columns)
        )

    def _kth_score(self) -> Column:
        return -get("nearest", self.k - 1)["distance"]

    def _ranges_of(self, keys: np.ndarray) -> np.ndarray:
        find_range = partial(np.searchsorted, side="right")
        return np.column_stack(list(map(find_range, self.borders.value, keys.T)))

    def _reach(self) -> Column:
        def find_overlapping_ranges(
            keys: pa.Array, depths: pa.Array, n_trees: pa.Array
        ) -> pa.Array:
            bounds = prefix_bounds(as_matrix(keys), depths.to_numpy()[:, None])
            first_ranges, last_ranges = map(self._ranges_of, bounds)
            spans = zip(
                first_ranges.tolist(), (last_ranges + 1).tolist(), n_trees.to_pylist()
            )
            ranges = [
                list(set().union(*map(range, low[:n], high))) for low, high, n in spans
            ]
            return pa.array(ranges, pa.list_(pa.int16()))

        return arrow_udf(find_overlapping_ranges, "array<smallint>")(
            "keys", "depth", "n_trees"
        )

    def _search_tile(self, tile: pa.Table, descend: bool) -> pa.Table:
        """Return each query's hits in one range, plus a row with its depth and candidate count."""
        range_id = tile["range"][0].as_py()
        query_table, index_table = (
            tile.filter(tile[name].is_valid()) for name in ("keys", "ranges")
        )
        ids = query_table["id"].to_numpy()
        matched_depths = query_table["depth"].to_numpy().astype(np.int64)
        hits = [ids[:0], ids[:0], np.empty(0)]
        n_scored = np.zeros_like(ids)
        if index_table.num_rows:
            queries, rows = (
                _as_rows(table["id"], table["vector"])
                for table in (query_table, index_table)
            )
            min_scores = query_table["floor"].to_numpy()
            top_k = TopKCandidates(
                queries, rows, self.k, min_scores, self.hasher.radius
            )
            keys = as_matrix(query_table["keys"])
            row_ranges = as_matrix(index_table["ranges"])
            depths = matched_depths.copy()
            first, last = map(self._ranges_of, prefix_bounds(keys, depths[:, None]))
            is_active = (
                np.arange(self.options.trees)
                < query_table["n_trees"].to_numpy()[:, None]
            )
            for tree, query_mask in enumerate(
                (is_active & (first <= range_id) & (range_id <= last)).T
            ):
                query_idx = np.flatnonzero(query_mask)
                row_idx = np.flatnonzero(row_ranges[:, tree] == range_id)
                if not (len(query_idx) and len(row_idx)):
                    continue
                points = self.hasher.lift(rows.vectors[row_idx])
                row_keys = self.hasher.tree_keys(tree, rows.ids[row_idx], points)
                row_order = row_idx[row_keys.argsort()]
                row_keys = np.sort(row_keys)
                if descend:
                    depths[query_idx] = longest_prefixes(
                        row_keys, keys[query_idx, tree], self.k + 1
                    )
                    matched_depths = np.minimum(matched_depths, depths)
                low, high = prefix_bounds(keys[query_idx, tree], depths[query_idx])
                intervals = row_keys.searchsorted(low), row_keys.searchsorted(
                    high, "right"
                )
                top_k.show(row_order, query_idx, *intervals)
            hit_queries, hit_rows, scores = top_k.best()
            hits = [ids[hit_queries], rows.ids[hit_rows], scores]
            n_scored = top_k.n_scored
        metrics = pa.table({"id": ids, "matched": matched_depths, "scored": n_scored})
        hit_table = pa.table(hits, ["id", "vec_id", "score"])
        return pa.concat_tables([hit_table, metrics], promote_options="default")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    is_nonzero = exists("embedding", lambda value: value != 0)
    return (
        vectors.where(col("vec_id").isNotNull() & is_finite() & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("id"))
        .agg(F.min("embedding").alias("vector"))
    )


def _limit_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per distinct vector, compared by a 128-bit digest."""
    digest = {f"digest_{seed}": xxhash64(lit(seed), "vector") for seed in range(2)}
    top_rows = top_per_group(
        rows.withColumns(digest), list(digest), [col("id")], max_copies
    )
    return top_rows.select(rows.columns)


def _length() -> Column:
    return aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))


def _compute_range_boundaries(
    rows: DataFrame, n_rows: int, hasher: HyperplaneHasher, options: ForestOptions
) -> np.ndarray:
    """Compute each tree's range boundaries as evenly spaced quantiles of sampled keys."""
    n_ranges = min(math.ceil(n_rows * options.trees / options.range_keys), _MAX_RANGES)
    sample = rows.where(unit_hash("id") < _SAMPLE_PER_RANGE * n_ranges / max(n_rows, 1))
    keys = sample.select(
        posexplode(_per_tree(hasher.row_keys, "long")).alias("tree", "key")
    )
    step = size("keys") / max(n_ranges, 1)

    def is_range_start(_: Column, pos: Column) -> Column:
        return (pos > 0) & (floor(pos / step) > floor((pos - 1) / step))

    trees = keys.groupBy("tree").agg(sort_array(collect_list("key")).alias("keys"))
    boundaries = trees.select(
        "tree", F.filter("keys", is_range_start).alias("cuts")
    ).toArrow()
    if not boundaries.num_rows:
        return np.empty((options.trees, 0), np.int64)
    return as_matrix(boundaries.sort_by("tree")["cuts"])


def _count_queries_per_range(state: DataFrame) -> dict[int, int]:
    """Count the queries routed to each range."""
    return dict(state.select(explode("ranges")).groupBy("col").count().collect())


def _per_tree(func: Callable[[VectorBatch], np.ndarray], element_type: str) -> Column:
    """Build an array column by applying ``func`` to batches of vectors of the same dimension."""

    def apply_by_width(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        widths = vectors.value_lengths().to_numpy()
        groups = [np.flatnonzero(widths == width) for width in np.unique(widths)]
        values = np.concatenate(
            [func(_as_rows(ids.take(idx), vectors.take(idx))) for idx in groups]
        )
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, values[np.concatenate(groups).argsort()].ravel()
        )

    return arrow_udf(apply_by_width, f"array<{element_type}>")("id", "vector")


def _as_rows(
    ids: pa.Array | pa.ChunkedArray, vectors: pa.Array | pa.ChunkedArray
) -> VectorBatch:
    return VectorBatch(ids.to_numpy(), as_matrix(vectors))
