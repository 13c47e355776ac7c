"""Hash keys for the LSH Forest, and top-k search within a single range of sorted keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

HASH_BITS = 48
# A row's key is its hash followed by tie-breaker bits from its id, so equal hashes can span ranges.
_TIE_BITS = 15
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per-dimension bound on the floating-point rounding error between two cosines.
_ROUNDING_TOLERANCE = 4 * float(np.finfo(float).eps)
_QUERY_BATCH_SIZE = 48
_ROW_BATCH_SIZE = 4096
_SPARE_PAIRS = 500_000


class VectorBatch(NamedTuple):
    """Vectors of the same dimension, with their ids."""

    ids: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class HyperplaneHasher:
    """Computes each tree's hash keys, with one bit per random hyperplane.

    Rows are scaled into the unit ball by ``radius`` and lifted onto the unit sphere with an extra
    coordinate, so a larger inner product means a smaller angle (Neyshabur and Srebro, 2015).
    """

    trees: int
    seed: int
    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors onto the unit sphere by scaling them and appending a coordinate."""
        points = vectors / np.float64(self.radius)
        extra_coord = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", points, points), 0))
        return np.column_stack([points, extra_coord]).astype(np.float32)

    def tree_keys(self, tree: int, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute the keys of lifted vectors for one tree."""
        tie_breakers = (ids.astype(np.uint64) * _HASH_MULTIPLIER) >> (64 - _TIE_BITS)
        return self._strings(tree, points) | tie_breakers.astype(np.int64)

    def row_keys(self, rows: VectorBatch) -> np.ndarray:
        """Return a key matrix with one row per vector and one column per tree."""
        points = self.lift(rows.vectors)
        return np.column_stack(
            [self.tree_keys(tree, rows.ids, points) for tree in range(self.trees)]
        )

    def query_keys(self, queries: VectorBatch) -> np.ndarray:
        """Like :meth:`row_keys`, but for queries, whose extra coordinate is zero."""
        scaled = queries.vectors / np.abs(queries.vectors).max(axis=1, keepdims=True)
        points = np.pad(scaled.astype(np.float32), [(0, 0), (0, 1)])
        return np.column_stack(
            [self._strings(tree, points) for tree in range(self.trees)]
        )

    def _strings(self, tree: int, points: np.ndarray) -> np.ndarray:
        packed = np.packbits(
            points @ _random_hyperplanes(self.seed, tree, points.shape[1]) > 0, axis=1
        )
        hashes = np.pad(packed, [(0, 0), (8 - packed.shape[1], 0)]).view(">i8")[:, 0]
        return hashes << _TIE_BITS


def prefix_bounds(
    keys: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest and highest keys that share the first ``depths`` bits of ``keys``."""
    suffix_masks = (
        np.int64(1) << (HASH_BITS + _TIE_BITS - depths.astype(np.int64))
    ) - 1
    return keys & ~suffix_masks, keys | suffix_masks


def longest_prefixes(
    tree: np.ndarray, keys: np.ndarray, min_matches: int
) -> np.ndarray:
    """Return each key's longest prefix length shared by ``min_matches`` keys of sorted ``tree``."""
    positions = np.searchsorted(tree, keys)[:, None] + np.arange(
        -min_matches, min_matches
    )
    diff_bits = (tree.take(positions, mode="clip") ^ keys[:, None]) >> _TIE_BITS
    diff_bits[(positions < 0) | (positions >= len(tree))] = 2**HASH_BITS - 1
    return (
        HASH_BITS
        - np.frexp(np.partition(diff_bits, min_matches - 1)[:, min_matches - 1])[1]
    )


class TopKCandidates:
    """Tracks each query's top ``k`` among the candidates scored so far.

    Attributes:
        n_scored: number of candidates scored per query, counting a row once per tree.
    """

    def __init__(
        self,
        queries: VectorBatch,
        rows: VectorBatch,
        k: int,
        min_scores: np.ndarray,
        radius: float,
    ):
        """Scores below a query's entry in ``min_scores`` are known to be outside its top ``k``."""
        self._queries = queries
        self._rows = rows
        self._k = k
        self._floors = min_scores.copy()
        self._vectors = queries.vectors.astype(float)
        norms = np.hypot.reduce(self._vectors, axis=1, initial=0)
        self._slack = _ROUNDING_TOLERANCE * self._vectors.shape[1] * radius * norms
        self._hits = [(np.empty(0, np.int64), np.empty(0))]
        self._n_pending = 0
        self.n_scored = np.zeros(len(min_scores), np.int64)

    def show(
        self,
        row_order: np.ndarray,
        query_idx: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ):
        """Score each query in ``query_idx`` against its own slice of ``row_order``.

        Queries with nearby slices are batched into one matrix multiplication.
        """
        self.n_scored[query_idx] += stops - starts
        by_start = np.argsort(starts)
        for query_offset in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch = by_start[query_offset : query_offset + _QUERY_BATCH_SIZE]
            covered = _union_ranges(starts[batch], stops[batch])
            for row_offset in range(0, len(covered), _ROW_BATCH_SIZE):
                positions = covered[row_offset : row_offset + _ROW_BATCH_SIZE]
                is_candidate = (starts[batch, None] <= positions) & (
                    positions < stops[batch, None]
                )
                self._score(query_idx[batch], row_order[positions], is_candidate)
        if self._n_pending > 1.5 * self._k * len(self._floors):
            self._raise_floors()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of each query's top ``k``.

        Inner products are summed left to right, so identical vectors get identical scores.
        """
        pairs = self._raise_floors()
        query_idx, row_idx = np.divmod(pairs, len(self._rows.ids))
        scores = np.empty(len(pairs))
        for offset in range(0, len(pairs), _ROW_BATCH_SIZE):
            batch = slice(offset, offset + _ROW_BATCH_SIZE)
            products = (
                self._vectors[query_idx[batch]] * self._rows.vectors[row_idx[batch]]
            )
            scores[batch] = products.cumsum(axis=1)[:, -1]
        order = np.lexsort((self._rows.ids[row_idx], -scores, query_idx))
        top_idx = order[
            np.arange(len(pairs)) - np.searchsorted(query_idx, query_idx) < self._k
        ]
        self._hits, self._n_pending = [(pairs[top_idx], scores[top_idx])], len(top_idx)
        return query_idx[top_idx], row_idx[top_idx], scores[top_idx]

    def _raise_floors(self) -> np.ndarray:
        """Deduplicate hits across trees, raise the thresholds and return sorted pairs that pass."""
        pairs, scores = map(np.concatenate, zip(*self._hits))
        pairs, first_idx = np.unique(pairs, return_index=True)
        query_idx = pairs // len(self._rows.ids)
        scores = scores[first_idx]
        ranks = np.arange(len(pairs)) - np.searchsorted(query_idx, query_idx)
        kth = np.lexsort((-scores, query_idx))[ranks == self._k - 1]
        self._floors[query_idx[kth]] = np.maximum(
            self._floors[query_idx[kth]], scores[kth]
        )
        keep_mask = scores >= self._bars(query_idx)[:, 0]
        self._hits, self._n_pending = [
            (pairs[keep_mask], scores[keep_mask])
        ], keep_mask.sum()
        return pairs[keep_mask]

    def _score(
        self, query_idx: np.ndarray, rows: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        scores = (
            self._vectors[query_idx]
            @ self._rows.vectors.take(rows, axis=0).astype(float).T
        )
        is_hit = is_candidate & (
            self._queries.ids[query_idx, None] != self._rows.ids[rows]
        )
        is_hit &= scores >= self._bars(query_idx)
        over_limit = np.flatnonzero(is_hit.sum(axis=1) > self._k)
        if len(over_limit):
            hit_scores = np.where(is_hit[over_limit], scores[over_limit], -np.inf)
            self._floors[query_idx[over_limit]] = np.partition(hit_scores, -self._k)[
                :, -self._k
            ]
            is_hit[over_limit] = hit_scores >= self._bars(query_idx[over_limit])
        hit_queries, hit_rows = np.divmod(np.flatnonzero(is_hit), len(rows))
        pairs = query_idx[hit_queries] * len(self._rows.ids) + rows[hit_rows]
        self._hits.append((pairs, scores[hit_queries, hit_rows]))
        self._n_pending += len(hit_rows)
        if self._n_pending > self._k * len(self._floors) + _SPARE_PAIRS:
            self.best()

    def _bars(self, query_idx: np.ndarray) -> np.ndarray:
        return (self._floors[query_idx] - self._slack[query_idx])[:, None]


@lru_cache(maxsize=256)
def _random_hyperplanes(seed: int, tree: int, dimensions: int) -> np.ndarray:
    return np.random.default_rng([seed, tree]).standard_normal(
        (dimensions, HASH_BITS), np.float32
    )


def _union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the integers in the union of half-open intervals, which must be sorted by start."""
    stops = np.maximum.accumulate(stops)
    lengths = stops - np.maximum(starts, np.concatenate([starts[:1], stops[:-1]]))
    end_offsets = lengths.cumsum()
    return np.arange(end_offsets[-1]) + np.repeat(stops - end_offsets, lengths)
