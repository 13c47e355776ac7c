"""Block-partitioned sparse matrix product that shuffles each pack once per block.

A *pack* is the set of right-side rows for one join key, and a *path* is one joined pair of rows.
:mod:`shelfmate.operators.product` shuffles a pack once per matching left-side row, so the cost of a
best-seller is its readers times its neighbours. This module partitions the output rows into blocks
and sends each block one compressed copy of every pack it needs. Rows with the same longest pack can
be co-located in one block to share that copy.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    isnull,
    lit,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from shelfmate.limits import Limits
from shelfmate.operators.bundles import (
    BUNDLE_SCHEMA,
    block_count,
    block_id_for,
    make_bundle_row,
    bundled_lookup,
    cogroup_by_key,
    map_blocks,
    run_starts,
)
from shelfmate.operators.tiling import Tiles
from shelfmate.operators.totals import aggregate_by_key
from shelfmate.sources.scratch import materialize

# Receives the packs of complete output rows: each left-side row plus one array per right-side column.
PackMapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Below this many tasks' worth of paths, Python worker startup costs outweigh the savings.
_MIN_TASKS = 16
# Target number of paths per block, as a multiple of the per-task row limit.
_TASKS_PER_BLOCK = 16
# Paths per batch, unless a single row has more. Small enough to stay in the CPU cache
# and to index the batch's rows with 16 bits.
PATHS_PER_BATCH = 32_768

# Optional left-side column: the row only matches right-side ids at or above this value.
LOWER_BOUND = "_floor"
# Optional right-side long column, compared with the lower bound instead of the id. Dropped in routing.
FILTER_VALUE = "_height"

# Hash bits that distinguish packs of equal length. A collision only makes them share a block.
_PACK_BITS = 24

_HOME_BLOCK = "_home"
_SIZE = "_size"
_SKIPPED = "_skipped"


def is_large(tiles: Tiles) -> bool:
    """Return whether the product has enough paths to benefit from :func:`map_packs`."""
    return tiles.total_rows > _MIN_TASKS * Limits.of(tiles.left.sparkSession).task_rows


def assign_blocks_by_longest_pack(
    tiles: Tiles, row: str
) -> tuple[Tiles, DataFrame | None]:
    """Assign a block to each ``row`` and split off hot rows with too many paths for one task.

    Rows with the same longest pack share a block, or are spread over several if they have many
    paths. Returns the updated tiles and the hot row ids, or None if there are no hot rows.
    """
    max_paths = Limits.of(tiles.left.sparkSession).hot_key_rows
    pack_key = shiftleft("_width", _PACK_BITS) + pmod(
        F.hash(*tiles.keys), lit(2**_PACK_BITS)
    )
    sizes_df = tiles.widths([row]).withColumns(
        {"_paths": col("_width"), "_longest": pack_key}
    )
    stats_df = aggregate_by_key(
        sizes_df, row, {"_paths": "sum", "_longest": "max"}, tiles.left_rows
    )
    n_salts = ceil(F.sum("_paths").over(Window.partitionBy("_longest")) / max_paths)
    block_id = block_id_for(
        ["_longest", pmod(xxhash64(row), n_salts)], _home_block_count(tiles)
    )
    blocks_df = materialize(
        stats_df.select(
            row, when(col("_paths") <= max_paths, block_id).alias(_HOME_BLOCK)
        )
    )
    hot_df = blocks_df.where(isnull(_HOME_BLOCK)).select(row)
    assigned_tiles = replace(
        tiles, left=bundled_lookup(tiles.left, blocks_df.dropna(), row)
    )
    return assigned_tiles, None if hot_df.isEmpty() else hot_df


def map_packs(
    tiles: Tiles,
    row: str,
    column: str,
    value_cols: Collection[str],
    mapper: PackMapper,
    schema: str,
) -> DataFrame:
    """Apply ``mapper`` to the packs of a product. The paths of each ``row`` must fit in one task.

    ``column`` holds the encoded right-side ids. Of the other columns, only ``value_cols`` are shuffled.
    """
    n_home_blocks, left = _home_block_count(tiles), tiles.left
    if _HOME_BLOCK not in left.columns:
        left = left.withColumn(_HOME_BLOCK, block_id_for([row], n_home_blocks))
    # A join key may also be a value column, in which case it is carried on the left side.
    keys = {f"_key_{i}": col(name) for i, name in enumerate(tiles.keys)}

    def project(df: DataFrame, id_cols: list[str], extra_cols: set[str]) -> DataFrame:
        return df.withColumns(keys).select(
            *keys, *id_cols, *filter(extra_cols.__contains__, df.columns)
        )

    sides = [
        project(left, [row, _HOME_BLOCK], {*value_cols, LOWER_BOUND}),
        project(tiles.right, [column], {*value_cols, FILTER_VALUE} - set(tiles.keys)),
    ]
    n_blocks = block_count(left.sparkSession, tiles.left_rows + tiles.right.count())
    routed_df = cogroup_by_key(
        sides,
        [*keys],
        n_blocks,
        partial(_route_to_blocks, [*keys], column),
        BUNDLE_SCHEMA,
    )
    return map_blocks(
        routed_df,
        n_home_blocks,
        lambda left, right: mapper(_packs(row, left, right)),
        schema,
    )


def filter_by_lower_bound(paths_df: DataFrame) -> DataFrame:
    """Apply the lower bound to ``FILTER_VALUE``, if that column exists, as :func:`map_packs` does."""
    return (
        paths_df.where(col(FILTER_VALUE) >= col(LOWER_BOUND))
        if FILTER_VALUE in paths_df.columns
        else paths_df
    )


def row_starts(row_ids: pa.Array) -> np.ndarray:
    """Return the index of the first pack of each output row."""
    is_boundary = pc.not_equal(row_ids[1:], row_ids[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, is_boundary])


class Paths:
    """Maps each path in the ``packs`` of complete output rows to the entry it contributes to.

    Attributes:
        starts: index of the first pack of each output row.
        sizes: number of paths in each pack.
        entry: entry index of each path. Entries are sorted by output row, then id.
        owners: zero-based output row index of each entry.
        ids: right-side id of each entry.
    """

    def __init__(self, packs: pa.RecordBatch, row: str, column: str):
        self._packs = packs
        self.starts = row_starts(packs[row])
        self.sizes = pc.list_value_length(packs[column]).to_numpy()
        row_indices = np.repeat(
            np.arange(len(self.starts)), np.add.reduceat(self.sizes, self.starts)
        )
        ids = packs[column].flatten().to_numpy().astype(np.int64)
        order = _argsort_by_group(row_indices, ids)
        is_first = np.r_[True, (np.diff(ids[order]) != 0) | (np.diff(row_indices) != 0)]
        self.entry = np.empty_like(order)
        self.entry[order] = np.cumsum(is_first) - 1
        self.owners = row_indices[is_first]
        self.ids = ids[order[is_first]]

    def __getitem__(self, name: str) -> np.ndarray:
        """Return a left- or right-side column expanded to one value per path."""
        values = self._packs[name]
        if pa.types.is_list(values.type):
            return values.flatten().to_numpy(zero_copy_only=False)
        return np.repeat(values.to_numpy(zero_copy_only=False), self.sizes)


def _home_block_count(tiles: Tiles) -> int:
    return block_count(tiles.left.sparkSession, tiles.total_rows, _TASKS_PER_BLOCK)


def _route_to_blocks(
    keys: list[str], column: str, left: pa.Table | None, right: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    """Yield one bundle per target block with its left-side rows and the pack suffixes they need.

    The first row for each pack stores the suffix length in ``_SIZE``. Every row stores how many of
    those ids it skips in ``_SKIPPED``.
    """
    if left is None or right is None:
        return
    left_keys, right_keys, n_keys = _factorize_keys(left, right, keys)
    pack_sizes = np.bincount(right_keys, minlength=n_keys)
    column = FILTER_VALUE if FILTER_VALUE in right.column_names else column
    right = right.drop_columns(keys).take(
        _argsort_by_group(right_keys, right[column].to_numpy())
    )
    right, ends, n_matches = (
        right.combine_chunks(),
        np.cumsum(pack_sizes)[left_keys],
        pack_sizes[left_keys],
    )
    if LOWER_BOUND in left.column_names:
        lower_bounds = left[LOWER_BOUND].fill_null(np.iinfo(np.int64).min).to_numpy()
        n_matches = ends - _searchsorted_ranges(
            right[column].to_numpy(), ends - n_matches, ends, lower_bounds
        )
        left = left.drop_columns(LOWER_BOUND)
    right = right.drop_columns(FILTER_VALUE) if column == FILTER_VALUE else right
    block_ids = left[_HOME_BLOCK].to_numpy()
    order = np.lexsort((left_keys, block_ids))
    order = order[n_matches[order] > 0]
    left = left.drop_columns([*keys, _HOME_BLOCK]).take(order)
    left_keys, block_ids, ends, n_matches = (
        arr[order] for arr in (left_keys, block_ids, ends, n_matches)
    )
    for start, stop in pairwise([*run_starts(block_ids), len(block_ids)]):
        is_new_key = np.diff(left_keys[start:stop], prepend=-1) != 0
        suffix_sizes = np.maximum.reduceat(
            n_matches[start:stop], np.flatnonzero(is_new_key)
        )
        sizes_per_row = suffix_sizes[np.cumsum(is_new_key) - 1]
        rows = left.slice(start, stop - start)
        rows = rows.append_column(
            _SIZE, pa.array(sizes_per_row * is_new_key, pa.int32())
        )
        rows = rows.append_column(
            _SKIPPED, pa.array(sizes_per_row - n_matches[start:stop], pa.int32())
        )
        yield make_bundle_row(
            block_ids[start],
            rows,
            right.take(_range_indices(ends[start:stop][is_new_key], suffix_sizes)),
        )


def _packs(row: str, left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a block's left-side rows with their packs, in batches of complete output rows.

    Output rows with the same longest pack are kept adjacent so that their entries compress better.
    """
    suffix_sizes = left[_SIZE].to_numpy().astype(np.int64)
    pack_meta = np.cumsum(suffix_sizes > 0) - 1  # Pack index of each left-side row.
    sizes = suffix_sizes[suffix_sizes > 0][pack_meta] - left[_SKIPPED].to_numpy()
    row_ranks = pc.rank(left[row], tiebreaker="dense").to_numpy().astype(np.int64)
    longest_pack = np.zeros(row_ranks.max() + 1, np.int64)
    np.maximum.at(longest_pack, row_ranks, sizes * len(pack_meta) + pack_meta)
    order = np.lexsort((row_ranks, longest_pack[row_ranks]))
    sizes = sizes[order]
    ends = np.cumsum(suffix_sizes)[order]
    (left,) = (
        left.drop_columns([_SIZE, _SKIPPED]).take(order).combine_chunks().to_batches()
    )
    row_offsets = row_starts(left[row])
    path_offsets = (np.cumsum(sizes) - sizes)[row_offsets]
    for start, stop in pairwise(
        [*row_offsets[run_starts(path_offsets // PATHS_PER_BATCH)], len(left)]
    ):
        batch, pack_meta = (
            left.slice(start, stop - start),
            sizes[start:stop],
        )  # Reused for pack sizes.
        packs = _to_list_arrays(
            right.take(_range_indices(ends[start:stop], pack_meta)), pack_meta
        )
        yield pa.record_batch(
            [*batch.columns, *packs.values()], [*batch.column_names, *packs]
        )


def _range_indices(ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[end - size, end)``."""
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _searchsorted_ranges(
    ids: np.ndarray, lows: np.ndarray, highs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search each sorted range of ``ids`` for the first value at or above its target.

    Returns the index of that value, or the end of the range if there is none.
    """
    while (is_active := lows < highs).any():
        mids = (lows + highs) // 2
        is_below = is_active & (ids.take(mids, mode="clip") < targets)
        lows = np.where(is_below, mids + 1, lows)
        highs = np.where(is_below, highs, mids)
    return lows


def _to_list_arrays(table: pa.Table, sizes: np.ndarray) -> dict[str, pa.ListArray]:
    offsets = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in zip(
            table.column_names, table.combine_chunks().to_batches()[0].columns
        )
    }


def _factorize_keys(
    left: pa.Table, right: pa.Table, keys: list[str]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return dense codes for each side's join keys, and the code count. Null keys never match."""
    codes, is_null = 0, False
    for name in keys:
        values = pa.chunked_array(
            [*left[name].chunks, *right[name].chunks]
        ).combine_chunks()
        encoded = values.dictionary_encode("encode")
        is_null = is_null | values.is_null().to_numpy(zero_copy_only=False)
        composite = pa.array(
            codes * len(encoded.dictionary)
            + encoded.indices.to_numpy().astype(np.int64)
        )
        codes = composite.dictionary_encode().indices.to_numpy().astype(np.int64)
    null_code = int(codes.max()) + 1
    return (
        np.where(is_null, null_code, codes)[: len(left)],
        codes[len(left) :],
        null_code + 1,
    )


def _argsort_by_group(groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return indices that sort by group, then id, using one composite key if it fits in int64."""
    min_id = int(ids.min())
    span = int(ids.max()) - min_id + 1
    if span * (int(groups.max()) + 1) >= 2**63:
        return np.lexsort((ids, groups))
    return np.argsort(groups * span + (ids - min_id))
