"""A metric tree that assigns entire nodes of points to their nearest codebook centroid.

The tree is built middle-out (the anchors hierarchy; Moore, 2000). The points are partitioned among
about ``sqrt(n)`` anchors. Their balls are merged pairwise bottom-up, and each is recursively split
in the same way. Every node caches the sum and count of its points.

A node inherits its parent's candidate centroids and prunes those that can't be nearest to any of
its points. When one candidate remains, it owns the node, and the cached statistics are used instead
of the individual points. The result is identical to a brute-force nearest-centroid search.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Relative tolerance for pruning, so that rounding error never eliminates a valid candidate.
_SAFETY_FACTOR = 1 + 1e-9


class _Ball(NamedTuple):
    rows: np.ndarray
    halves: tuple[_Ball, ...] = ()


@dataclass(frozen=True)
class AnchorTree:
    """A ball tree over integer-valued points. Node 0 is the root, and parents precede children.

    Attributes:
        points: One row per point.
        leaves: Index of the leaf that contains each point.
        children: Index of the first of each node's two adjacent children, or 0 for a leaf.
        sums: Sum of the points in each node.
        counts: Number of points in each node.
        radii: Maximum distance from each node's mean to any of its points.
    """

    points: np.ndarray
    leaves: np.ndarray
    children: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> AnchorTree:
        """Split nodes until each leaf has at most ``leaf_size`` points or only identical points."""
        coords = points.astype(float)
        nodes = [_Ball(np.arange(len(points)))]
        children = []
        leaves = np.empty(len(points), np.int32)
        for node_id, (rows, child_nodes) in enumerate(nodes):
            if not child_nodes and len(rows) > leaf_size:
                child_nodes = _merge_bottom_up(coords, _anchors(coords, rows)).halves
            if not child_nodes:
                leaves[rows] = node_id
            children.append(len(nodes) if child_nodes else 0)
            nodes.extend(child_nodes)

        counts = np.array([len(node.rows) for node in nodes])
        grouped_points = points[np.concatenate([node.rows for node in nodes])].astype(
            np.int64
        )
        sums, radii = _sums_and_radii(grouped_points, counts)
        return cls(points, leaves, np.array(children), sums, counts, radii)

    def tally(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per centroid: the sum of its assigned points, followed by their count."""
        candidates = self.final_lists(centroids)
        owned_nodes = np.flatnonzero(candidates.sum(axis=1) == 1)
        rows, nearest = self._settle_contested(centroids, candidates)
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        cached_stats = np.column_stack(
            [self.sums[owned_nodes], self.counts[owned_nodes]]
        )
        np.add.at(totals, candidates[owned_nodes].argmax(axis=1), cached_stats)
        np.add.at(
            totals, nearest, np.column_stack([self.points[rows], np.ones_like(rows)])
        )
        return totals

    def assign(self, centroids: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid, breaking ties by lowest index."""
        candidates = self.final_lists(centroids)
        owners = candidates.argmax(axis=1)
        nodes = np.flatnonzero(candidates.any(axis=1))
        while len(nodes := nodes[self.children[nodes] > 0]):
            child_nodes = self._halves(nodes)
            owners[child_nodes], nodes = np.tile(owners[nodes], 2), child_nodes
        nearest = owners[self.leaves]
        rows, nearest[rows] = self._settle_contested(centroids, candidates)
        return nearest

    def final_lists(self, centroids: np.ndarray) -> np.ndarray:
        """Return a node-by-centroid candidate mask, set only for nodes where traversal stops.

        Traversal stops at leaves and single-candidate nodes. A centroid is pruned when the entire
        ball lies beyond the bisecting hyperplane between it and the candidate nearest to the
        ball's centre.
        """
        pairwise_dists = np.sqrt(
            _squared_norms(centroids[:, None].astype(float) - centroids)
        )
        final_candidates = np.zeros((len(self.counts), len(centroids)), bool)
        nodes = np.zeros(1, int)
        candidates = ~np.tril(pairwise_dists == 0, -1).any(axis=1)[None]
        while len(nodes):
            centres = self.sums[nodes] / self.counts[nodes, None]
            sq_dists = np.where(
                candidates, _squared_norms(centres[:, None] - centroids), np.inf
            )
            margin = (
                2 * self.radii[nodes, None] * pairwise_dists[sq_dists.argmin(axis=1)]
            )
            candidates = sq_dists <= _SAFETY_FACTOR * (
                sq_dists.min(axis=1, keepdims=True) + margin
            )
            is_done = (candidates.sum(axis=1) == 1) | (self.children[nodes] == 0)
            final_candidates[nodes[is_done]] = candidates[is_done]
            nodes = self._halves(nodes[~is_done])
            candidates = np.tile(candidates[~is_done], (2, 1))
        return final_candidates

    def _halves(self, nodes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.children[nodes], self.children[nodes] + 1])

    def _settle_contested(
        self, centroids: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and nearest centroids of points in leaves with multiple candidates."""
        rows = np.flatnonzero((candidates.sum(axis=1) > 1)[self.leaves])
        points = self.points[rows].astype(np.int64)
        mask = candidates[self.leaves[rows]].T
        distances = np.full(mask.shape, np.iinfo(np.int64).max)
        for centroid, indices, dist_row in zip(
            centroids, map(np.flatnonzero, mask), distances
        ):
            dist_row[indices] = centroid @ centroid - 2 * (
                points.take(indices, axis=0) @ centroid
            )
        return rows, distances.argmin(axis=0)


def _anchors(coords: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partition ``rows`` among at most ``ceil(sqrt(len(rows)))`` anchors.

    Each new anchor is the point farthest from its current anchor. By the triangle inequality, a
    point can only be reassigned if its distance to its anchor exceeds half the distance between
    that anchor and the new one, so all other points are skipped.
    """
    coords = coords[rows]
    pivots, owners = [0], np.zeros(len(rows), int)
    sq_dists = _squared_norms(coords - coords[0])
    while len(pivots) ** 2 < len(rows) and sq_dists[pivot := sq_dists.argmax()] > 0:
        thresholds = _squared_norms(coords[pivots] - coords[pivot]) / 4
        (candidates,) = (sq_dists > thresholds[owners]).nonzero()
        new_sq_dists = _squared_norms(coords.take(candidates, axis=0) - coords[pivot])
        is_closer = new_sq_dists < sq_dists[candidates]
        reassigned = candidates[is_closer]
        owners[reassigned], sq_dists[reassigned] = len(pivots), new_sq_dists[is_closer]
        pivots.append(pivot)
    return np.split(
        rows[owners.argsort(kind="stable")], np.bincount(owners).cumsum()[:-1]
    )


def _merge_bottom_up(coords: np.ndarray, groups: list[np.ndarray]) -> _Ball:
    """Repeatedly merge the two nodes with the smallest enclosing ball, and return the root."""
    nodes = list(map(_Ball, groups))
    counts = np.array(list(map(len, groups)))
    sums, radii = _sums_and_radii(coords[np.concatenate(groups)], counts)
    centres = sums / counts[:, None]
    dists = np.sqrt(_squared_norms(centres[:, None] - centres))
    np.fill_diagonal(dists, np.inf)
    dst = 0
    for _ in groups[1:]:
        new_radii = np.maximum(
            (dists + radii + radii[:, None]) / 2, np.maximum.outer(radii, radii)
        )
        dst, src = divmod(int(new_radii.argmin()), len(groups))
        nodes[dst] = _Ball(
            np.concatenate([nodes[dst].rows, nodes[src].rows]), (nodes[dst], nodes[src])
        )
        weight = (new_radii[dst, src] - radii[dst]) / (dists[dst, src] or 1.0)
        centres[dst] += weight * (centres[src] - centres[dst])
        radii[dst], radii[src] = new_radii[dst, src], np.inf
        dists[dst] = dists[:, dst] = np.sqrt(_squared_norms(centres - centres[dst]))
        dists[dst, dst] = np.inf
    return nodes[dst]


def _sums_and_radii(
    points: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the sum and radius of each contiguous group of points, given the group sizes."""
    starts = counts.cumsum() - counts
    sums = np.add.reduceat(points, starts)
    sq_dists = _squared_norms(
        points - np.repeat(sums / counts[:, None], counts, axis=0)
    )
    return sums, np.sqrt(np.maximum.reduceat(sq_dists, starts))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
