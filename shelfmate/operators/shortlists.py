"""Select the top-N weighted means from a large sparse product without one Spark row per path.

Spark shuffles the packs from :mod:`shelfmate.operators.block_product` by row id. Each task then
aggregates and ranks the arrays for a few row ids at a time. This avoids a task-wide aggregation
table, which could spill, and only the top-N entries are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, try_divide, when, zeroifnull

from shelfmate.functions.numbers import SCORE_DECIMALS, ratio_or_zero, rounded
from shelfmate.operators.block_product import (
    PATHS_PER_BATCH,
    Paths,
    filter_by_lower_bound,
    map_packs,
    row_starts,
    assign_blocks_by_longest_pack,
)
from shelfmate.operators.bundles import run_starts
from shelfmate.operators.product import paths_for_rows
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.tiling import Tiles


@dataclass(frozen=True)
class TopNSelector:
    """Select the top ``n`` entries per ``row`` by rounded score, then ``column``, both descending.

    Attributes:
        row: the left operand's id column.
        column: the right operand's dictionary-encoded id column.
        values: the left and right columns whose product is a path's weighted rating. If either is
            null on any path, that entry is excluded.
        weights: the left and right columns whose product is a path's weight. If omitted, the score
            is the plain sum of the values and is returned unrounded.
        parts: names of component scores that are averaged into ``score``. If there are several, the
            left operand's ``part`` column gives the zero-based component index of each path.
        carried: left-side double columns, constant per ``row``, passed through after ``rank``.
    """

    row: str
    column: str
    n: int
    values: tuple[str, str]
    weights: tuple[str, str] | None = None
    parts: tuple[str, ...] = ()
    decimals: int = SCORE_DECIMALS
    carried: tuple[str, ...] = ()

    def of(self, tiles: Tiles) -> DataFrame:
        """Return the top entries as ``row``, ``column``, the ``parts``, ``score`` and ``rank``."""
        light, heavy = assign_blocks_by_longest_pack(tiles, self.row)
        required_cols = {"part", *self.values, *(self.weights or ()), *self.carried}
        score_fields = "".join(f"{name} double, " for name in (*self.parts, "score"))
        row_type = dict(tiles.left.dtypes)[self.row]
        schema = f"{self.row} {row_type}, {self.column} bigint, {score_fields}rank int"
        schema += "".join(f", {name} double" for name in self.carried)
        ranked = map_packs(
            light, self.row, self.column, required_cols, self._lists, schema
        )
        if heavy is None:
            return ranked
        return ranked.unionByName(
            self._spread(filter_by_lower_bound(paths_for_rows(tiles, heavy)))
        )

    def _spread(self, paths: DataFrame) -> DataFrame:
        """Rank groups with too many paths for one task, using a distributed aggregation."""

        def multiply(names: tuple[str, str]) -> Column:
            return col(names[0]) * col(names[1])

        def score_part(part: int) -> Column:
            in_part = col("part") == part if self.parts else lit(True)
            total = F.sum(when(in_part, multiply(self.values)))
            if self.weights is None:
                return total
            return ratio_or_zero(total, F.sum(when(in_part, multiply(self.weights))))

        scores = {
            name: score_part(part) for part, name in enumerate(self.parts or ["score"])
        }
        n_scored_parts = sum(expr.isNotNull().cast("int") for expr in scores.values())
        scores["score"] = try_divide(
            sum(map(zeroifnull, scores.values())), n_scored_parts
        )
        sums = paths.groupBy(self.row, self.column, *self.carried).agg(
            *(expr.alias(name) for name, expr in scores.items()),
            bool_or(multiply(self.values).isNull()).alias("_is_out"),
        )
        entries = sums.where(~col("_is_out")).drop("_is_out")
        rounded_scores = {name: rounded(col(name), self.decimals) for name in scores}
        ranked = top_per_group(
            entries, self.row, descending(rounded_scores["score"], self.column), self.n
        )
        return ranked if self.weights is None else ranked.withColumns(rounded_scores)

    def _lists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rank batches, buffering the last group of each because it may continue in the next."""
        pending = None
        for batch in filter(len, batches):
            packs = batch if pending is None else pa.concat_batches([pending, batch])
            starts = row_starts(packs[self.row])
            sizes = pc.list_value_length(packs[self.column]).to_numpy()
            path_offsets = (np.cumsum(sizes) - sizes)[starts]
            boundaries = np.union1d(
                starts[run_starts(path_offsets // PATHS_PER_BATCH)], starts[-1:]
            )
            for start, end in zip(boundaries, boundaries[1:]):
                yield self._ranked(packs.slice(start, end - start))
            pending = packs.slice(starts[-1])
        if pending is not None:
            yield self._ranked(pending)

    @np.errstate(all="ignore")
    def _ranked(self, packs: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top entries of complete groups. NumPy, like Spark, sorts NaN highest."""
        paths = Paths(packs, self.row, self.column)
        entry_idx = paths.entry
        row_idx = paths.owners
        ids = paths.ids
        n_parts = len(self.parts) or 1
        bin_idx = entry_idx * n_parts + paths["part"] if self.parts else entry_idx

        def sum_products(names: tuple[str, str] | None) -> np.ndarray:
            terms = names and np.multiply(
                paths[names[0]], paths[names[1]], dtype=np.float64
            )
            return np.bincount(bin_idx, terms, len(ids) * n_parts).reshape(-1, n_parts)

        part_scores = sum_products(self.values)
        has_paths = sum_products(None) > 0
        if self.weights is not None:
            weights = sum_products(self.weights)
            part_scores = np.where(weights == 0, 0.0, part_scores / weights)
        unrounded = part_scores.sum(axis=1) / has_paths.sum(axis=1)
        scores = round_array(unrounded, self.decimals)

        is_eligible = np.ones(len(ids), bool)
        is_eligible[
            entry_idx[np.repeat(_is_null(packs[self.values[0]]), paths.sizes)]
        ] = False
        is_eligible[entry_idx[_is_null(packs[self.values[1]].flatten())]] = False
        selected = np.flatnonzero(is_eligible)
        selected = selected[
            np.lexsort((scores[selected], row_idx[selected].astype(np.uint16)))
        ][::-1]
        group_starts = run_starts(row_idx[selected])
        ranks = (
            np.arange(len(selected))
            - np.repeat(group_starts, np.diff(np.r_[group_starts, len(selected)]))
            + 1
        )
        selected, ranks = selected[ranks <= self.n], ranks[ranks <= self.n]
        rounded_parts = round_array(part_scores[selected], self.decimals)
        score_cols = {
            name: pa.array(rounded_parts[:, i], mask=~has_paths[selected, i])
            for i, name in enumerate(self.parts)
        }
        id_cols = {
            self.row: packs[self.row].take(paths.starts[row_idx[selected]]),
            self.column: ids[selected],
        }
        score_cols["score"] = (unrounded if self.weights is None else scores)[selected]
        passthrough_cols = {
            name: packs[name].take(paths.starts[row_idx[selected]])
            for name in self.carried
        }
        return pa.record_batch(
            {
                **id_cols,
                **score_cols,
                "rank": ranks.astype(np.int32),
                **passthrough_cols,
            }
        )


def _is_null(values: pa.Array) -> np.ndarray:
    return values.is_null().to_numpy(zero_copy_only=False)


def round_array(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round a NumPy array the same way as :func:`shelfmate.functions.numbers.rounded`."""
    scale = 10.0**decimals
    scaled = values * scale
    nearest_int = np.trunc(scaled + np.copysign(0.5, scaled))
    return np.where(np.abs(scaled) < 2.0**52, nearest_int / scale + 0.0, values)
