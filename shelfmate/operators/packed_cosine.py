"""Cosine similarity for large matrices with encoded ids, computed from packed profiles.

Each profile is shuffled in compressed batches, once per block of ids that it contains, instead of
as individual rows once per id. Each id's neighbours are output contiguously and in sorted order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmate.operators.axis import Axis
from shelfmate.operators.block_product import (
    LOWER_BOUND,
    Paths,
    filter_by_lower_bound,
    is_large,
    map_packs,
)
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.pairs import (
    PAIR,
    aggregate_pair_tiles,
    pair_tiles,
    recoded_pair_tiles,
)
from shelfmate.operators.product import find_skewed_rows, paths_for_rows
from shelfmate.operators.similarity import moment_sums, to_similarity
from shelfmate.operators.skew import drop_keys
from shelfmate.operators.tiling import Tiles

_VALUES = [f"{name}_{side}" for name in ("n", "total", "squares") for side in PAIR]
_SCHEMA = "a bigint, b bigint, dot double, norm_a double, norm_b double, support bigint"
_MAX_LONG = np.uint64(2**63 - 1)


def encoded_cosine(cells: DataFrame, axis: Axis, encoder: IdEncoder) -> DataFrame:
    """Compute :func:`shelfmate.operators.similarity.cosine` on materialized cells, packing large inputs."""
    tiles = pair_tiles(cells, axis)
    if not is_large(tiles):
        return to_similarity(aggregate_pair_tiles(tiles, moment_sums()))
    similarities = packed_cosine(recoded_pair_tiles(tiles, encoder.store(cells), axis))
    return encoder.also_for(PAIR, axis.column).decode(
        similarities, tiles.total_rows / 2
    )


def packed_cosine(
    tiles: Tiles, both_ways: bool = False, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`shelfmate.operators.similarity.cosine` from pair tiles with encoded ids.

    If ``both_ways`` is set, each pair is also returned as ``a > b``. ``carried`` lists pass-through
    columns of type double, whose values must be determined by ``a`` or ``b``.
    """
    skewed_keys = find_skewed_rows(tiles, ["a"])
    left = tiles.left if skewed_keys is None else drop_keys(tiles.left, skewed_keys)
    left = left if both_ways else left.withColumn(LOWER_BOUND, col("a") + 1)
    schema = _SCHEMA + "".join(f", {name} double" for name in carried)
    map_func = partial(_compute_moments, carried)
    moments = map_packs(
        replace(tiles, left=left), "a", "b", [*_VALUES, *carried], map_func, schema
    )
    pair_filter = col("a") != col("b") if both_ways else col("a") < col("b")
    if skewed_keys is not None:
        paths = filter_by_lower_bound(paths_for_rows(tiles, skewed_keys)).where(
            pair_filter
        )
        moments = moments.unionByName(
            paths.groupBy(*PAIR, *carried).agg(*moment_sums())
        )
    return to_similarity(moments.where(pair_filter), *carried)


def _compute_moments(
    carried: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from (_compute_batch_moments(packs, carried) for packs in batches)


@np.errstate(all="ignore")
def _compute_batch_moments(
    packs: pa.RecordBatch, carried: Sequence[str] = ()
) -> pa.RecordBatch:
    """Compute :func:`shelfmate.operators.similarity.moment_sums`, capping support at the bigint maximum."""
    paths = Paths(packs, "a", "b")
    n_a, n_b = paths["n_a"], paths["n_b"]

    def sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bincount(paths.entry, np.multiply(left, right, dtype=np.float64))

    support = np.zeros(len(paths.ids), np.uint64)
    np.add.at(support, paths.entry, n_a.astype(np.uint64) * n_b.astype(np.uint64))
    support[sum_products(n_a, n_b) > 1.5 * 2.0**63] = _MAX_LONG
    path_index_by_pair = np.empty(len(paths.ids), np.int64)
    path_index_by_pair[paths.entry] = np.arange(len(paths.entry))
    return pa.record_batch(
        {
            "a": packs["a"].take(paths.starts[paths.owners]),
            "b": paths.ids,
            "dot": sum_products(paths["total_a"], paths["total_b"]),
            "norm_a": sum_products(paths["squares_a"], n_b),
            "norm_b": sum_products(paths["squares_b"], n_a),
            "support": np.minimum(support, _MAX_LONG).astype(np.int64),
            **{name: paths[name][path_index_by_pair] for name in carried},
        }
    )
