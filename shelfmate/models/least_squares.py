"""Per-block solver for the normal equations of :mod:`shelfmate.models.factorization`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmate.functions.vectors import to_matrix
from shelfmate.operators.bundles import run_starts

# Matrix entries per solver batch, which bounds a task's memory use.
_ENTRIES_AT_ONCE = 8_192
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


@dataclass(frozen=True)
class Loss:
    """The ALS objective, minimised independently for each (rank, regularization) in ``settings``.

    Factor vectors and flattened Gram matrices are concatenated in the order of ``settings``.
    """

    settings: tuple[tuple[int, float], ...]
    confidence: float | None

    @property
    def ranks(self) -> list[int]:
        """The number of factors for each setting."""
        return [rank for rank, _ in self.settings]

    @property
    def width(self) -> int:
        """The total number of factors across all settings."""
        return sum(self.ranks)

    def gram(self, factors: np.ndarray) -> np.ndarray:
        """Compute each setting's Gram matrix ``Y.T @ Y``, needed only for implicit feedback."""
        if self.confidence is None:
            return np.zeros(1)
        by_setting = np.split(
            factors.astype(np.float64), np.cumsum(self.ranks)[:-1], axis=1
        )
        return np.concatenate([(matrix.T @ matrix).ravel() for matrix in by_setting])

    def solve(
        self,
        fixed_factors: np.ndarray,
        gram: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Solve for each id's factors, given the ``offsets`` and ``counts`` of its entries.

        Ids with the same entry count are batched together. With fewer entries than factors, the
        Woodbury identity reduces the system to one equation per entry.
        """
        lhs_weight, rhs_weight = self._weights()
        factors = np.empty((len(counts), self.width), np.float32)
        order = np.argsort(counts)
        for start, end in pairwise([*run_starts(counts[order]), len(order)]):
            count = counts[order[start]]
            batch_size = max(1, _ENTRIES_AT_ONCE // count)
            for ids in np.split(
                order[start:end], range(batch_size, end - start, batch_size)
            ):
                entries = offsets[ids, None] + np.arange(count)
                vectors = fixed_factors[indices[entries]]
                targets = rhs_weight * values[entries, None].astype(float)
                for factor_slice, base, ridge in self._systems(gram):
                    rows = vectors[..., factor_slice].astype(float)
                    base = base + count * ridge
                    if count < len(base):
                        projected = np.tensordot(rows, np.linalg.inv(base), 1)
                        lhs = np.eye(count) + lhs_weight * projected @ rows.swapaxes(
                            1, 2
                        )
                        solution = projected.swapaxes(1, 2) @ np.linalg.solve(
                            lhs, targets
                        )
                    else:
                        rows_t = rows.swapaxes(1, 2)
                        solution = np.linalg.solve(
                            base + lhs_weight * rows_t @ rows, rows_t @ targets
                        )
                    factors[ids, factor_slice] = solution[..., 0]
        return factors

    def sums(
        self, vectors: np.ndarray, gram: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return an id's partial normal-equation sums, packed with the shared Gram matrix."""
        (lhs_weight, rhs_weight), sums = self._weights(), []
        for factor_slice, base, ridge in self._systems(gram):
            rows = vectors[:, factor_slice].astype(float)
            lhs = lhs_weight * rows.T @ rows + len(rows) * ridge
            sums += [lhs.ravel(), base.ravel(), rhs_weight * rows.T @ values]
        return np.concatenate(sums)

    def solve_parts(self, partials: pa.Table) -> tuple[pa.Array, np.ndarray]:
        """Merge the partial ``sums`` by ``id`` and return the distinct ids and their factors."""
        ids = pc.unique(partials["id"])
        id_indices = pc.index_in(partials["id"], ids).to_numpy()
        sums = to_matrix(partials["sums"])
        totals = np.zeros((len(ids), sums.shape[1]))
        n_partials = np.bincount(id_indices)[:, None]
        np.add.at(totals, id_indices, sums)
        factors = []
        for rank in self.ranks:
            split_indices = np.cumsum([rank**2, rank**2, rank])
            lhs, gram_sums, rhs, totals = np.split(totals, split_indices, axis=1)
            lhs = (lhs + gram_sums / n_partials).reshape(-1, rank, rank)
            factors.append(np.linalg.solve(lhs, rhs[..., None])[..., 0])
        return ids, np.hstack(factors).astype(np.float32)

    def _weights(self) -> tuple[float, float]:
        """Return an entry's weights on the left- and right-hand sides of the normal equations."""
        return (
            (1.0, 1.0)
            if self.confidence is None
            else (self.confidence, 1 + self.confidence)
        )

    def _systems(
        self, gram: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each setting's factor slice, Gram matrix and per-entry ridge penalty."""
        offset = 0
        for rank, regularization in self.settings:
            base = np.zeros((rank, rank))
            if self.confidence is not None:
                base = gram[: rank**2].reshape(rank, rank)
                gram = gram[rank**2 :]
            yield slice(offset, offset + rank), base, regularization * np.eye(rank)
            offset += rank


def init_factors(seeds: np.ndarray, ranks: Sequence[int]) -> np.ndarray:
    """Initialise factor vectors with uniform random values, scaled to roughly unit norm.

    The values depend only on an id's seed, so any task can regenerate them without a shuffle.
    """
    draws = np.column_stack(
        [_hash_to_uniform(seeds.view(np.uint64), k) - 0.5 for k in range(max(ranks))]
    )
    return np.hstack(
        [(draws[:, :rank] * (12 / rank) ** 0.5).astype(np.float32) for rank in ranks]
    )


def _hash_to_uniform(seeds: np.ndarray, value: int) -> np.ndarray:
    """Hash a 32-bit ``value`` with XXH64 under each seed and map the result to [0, 1)."""
    prime1, prime2, prime3, prime5 = _XXH64_PRIMES
    state = (seeds + np.uint64(prime5 + 4)) ^ np.uint64(value * prime1 % 2**64)
    state = (state << 23 | state >> 41) * np.uint64(prime2) + np.uint64(prime3)
    state = (state ^ state >> 33) * np.uint64(prime2)
    state = (state ^ state >> 29) * np.uint64(prime3)
    return ((state ^ state >> 32) >> 11) / float(2**53)
