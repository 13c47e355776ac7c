"""Vector compression to one byte per subvector using integer product quantisation.

Each subspace has a codebook fitted by k-means over all rows. Rows are split into blocks within
their partitions, and each block gets one :class:`AnchorTree` per subspace. The trees are built and
persisted once. Each iteration sends the codebooks to the executors and collects one sum and count
per centroid, so vectors are never shuffled. Integer arithmetic makes the result independent of
partitioning.
"""

from __future__ import annotations

import json
import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    flatten,
    from_json,
    get,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shelfmate.llm.anchor_tree import AnchorTree
from shelfmate.llm.vectors import (
    sum_over_batches,
    as_matrix,
    most_common_dimension,
    is_complete,
)
from shelfmate.llm.workers import prepare_workers
from shelfmate.sources.scratch import scratch_path

# Keep row groups small: each block takes megabytes, and readers buffer a whole row group.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class QuantizationOptions:
    """Options for product quantisation. The tree settings affect only speed and memory.

    Attributes:
        parts: number of equal-length contiguous subvectors, which is also the code size in bytes.
        entries: number of centroids per codebook.
        rounds: number of k-means iterations.
        scale: fixed-point scale; a component ``x`` becomes the integer ``floor(scale * x)``.
        block_rows: number of rows per tree.
        leaf_rows: leaf size, the number of rows at which a node is no longer split.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: float = 4096
    block_rows: int = 8192
    leaf_rows: int = 48

    def __post_init__(self) -> None:
        if (
            not 1 <= self.entries <= 256
            or min(self.parts, self.block_rows, self.leaf_rows) < 1
        ):
            raise ValueError(
                "a codebook has 1 to 256 entries, and all sizes are at least 1"
            )


@dataclass(frozen=True)
class QuantizationResult:
    """Fitted ``codebooks``, indexed by (subspace, centroid, dimension), and the encoded ``rows``.

    The codebooks were fitted with ``options`` on vectors of dimension ``width``.
    """

    codebooks: np.ndarray
    rows: DataFrame
    width: int
    options: QuantizationOptions

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Encode new vectors with the existing codebooks, so that stored codes stay valid.

        Invalid rows and extra columns are handled as in :func:`compress_vectors`, using the fitted
        dimension.
        """
        valid_vectors = vectors.where(is_complete(self.width))
        if not self.width:
            return _with_null_codes(valid_vectors)
        return _encode(_build_trees(valid_vectors, self.options), self.codebooks)

    def decode(self, df: DataFrame) -> DataFrame:
        """Reconstruct an ``embedding`` from each ``code`` in a single projection.

        The embedding is null if the code is null, has the wrong length or references a missing
        centroid. All rows are preserved, an existing ``embedding`` column is overwritten, and all
        other columns pass through.
        """
        codebooks_json = json.dumps((self.codebooks / self.options.scale).tolist())
        codebooks = from_json(lit(codebooks_json), "array<array<array<double>>>")

        def get_centroid(codebook: Column, subspace: Column) -> Column:
            index = conv(F.hex(substring("code", subspace + 1, 1)), 16, 10)
            return get(codebook, index.cast("int"))

        vector = F.slice(flatten(transform(codebooks, get_centroid)), 1, self.width)
        return df.withColumn(
            "embedding", when(length("code") == self.options.parts, vector)
        )


def compress_vectors(
    vectors: DataFrame, options: QuantizationOptions = QuantizationOptions()
) -> QuantizationResult:
    """Fit codebooks on every ``embedding`` and replace it with its ``code`` and squared ``error``.

    Centroids are initialised from the subvectors of the rows with the smallest ``vec_id``; null ids
    sort last, and ties are broken by vector. Codebooks are smaller if there are too few rows, and
    empty if there are none. Each iteration moves a centroid to the floored mean of its assigned
    subvectors, or leaves it unchanged if its cluster is empty. Distance ties go to the lower index.

    Rows are dropped if their vector is null, empty, not of the most common dimension, or contains a
    null or non-finite value. Vectors are zero-padded to a multiple of ``parts``. Duplicate rows all
    contribute to the fit and are preserved. Existing ``code`` and ``error`` columns are
    overwritten, and all other columns pass through. Components large enough that a squared distance
    could overflow a bigint raise an error.
    """
    width = most_common_dimension(vectors)
    valid_vectors = vectors.where(is_complete(width))
    if not width:
        empty_codebooks = np.empty((options.parts, 0, 0), np.int64)
        return QuantizationResult(
            empty_codebooks, _with_null_codes(valid_vectors), width, options
        )

    seeds = valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding").limit(
        options.entries
    )
    codebooks = _split_subvectors(
        seeds.select("embedding").toArrow()[0], options
    ).astype(np.int64)
    blocks = _build_trees(valid_vectors, options)
    for _ in range(options.rounds):
        codebooks = _update_codebooks(codebooks, blocks)
    return QuantizationResult(codebooks, _encode(blocks, codebooks), width, options)


def _with_null_codes(empty_df: DataFrame) -> DataFrame:
    null_columns = {"code": lit(None).cast("binary"), "error": lit(None).cast("long")}
    return empty_df.drop("embedding").withColumns(null_columns)


def _split_subvectors(
    vectors: pa.ChunkedArray, options: QuantizationOptions
) -> np.ndarray:
    """Scale and split vectors into an integer array indexed by (subspace, row, dimension)."""
    scaled = np.floor(options.scale * as_matrix(vectors).astype(float))
    if np.abs(scaled).max() >= 2**30 / math.sqrt(scaled.shape[1]):
        raise ValueError(
            "the vectors are too large for exact distances; lower the scale"
        )
    padded = np.pad(
        scaled.astype(np.int32), [(0, 0), (0, -scaled.shape[1] % options.parts)]
    )
    return padded.reshape(len(padded), options.parts, -1).swapaxes(0, 1).copy()


def _build_trees(valid_vectors: DataFrame, options: QuantizationOptions) -> DataFrame:
    """Build and persist ``trees`` per block, with ``rows`` in a column that k-means never reads."""
    spark = valid_vectors.sparkSession
    prepare_workers(spark)

    def build_block_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, options.block_rows):
            subvectors = _split_subvectors(block["vector"], options)
            trees = [
                AnchorTree.build(points, options.leaf_rows) for points in subvectors
            ]
            rows = pa.ListArray.from_arrays(
                [0, block.num_rows], block["row"].combine_chunks()
            )
            yield pa.record_batch({"rows": rows, "trees": [pickle.dumps(trees)]})

    row = struct("*").dropFields("embedding")
    packed = valid_vectors.select(row.alias("row"), col("embedding").alias("vector"))
    schema = (
        StructType()
        .add("rows", ArrayType(packed.schema[0].dataType))
        .add("trees", "binary")
    )
    path = scratch_path(spark, "anchor-trees")
    packed.mapInArrow(build_block_trees, schema).write.options(
        **_SMALL_ROW_GROUPS
    ).parquet(path)
    return spark.read.schema(schema).parquet(path)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, size)
            buffer = table.slice(size).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _update_codebooks(codebooks: np.ndarray, blocks: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated codebooks."""

    def compute_cluster_stats(pickled_trees: pa.Array) -> np.ndarray:
        block_trees = (pickle.loads(trees.as_buffer()) for trees in pickled_trees)
        return sum(
            np.array(list(map(AnchorTree.tally, trees, codebooks)))
            for trees in block_trees
        )

    totals = sum_over_batches(
        blocks.select("trees"), compute_cluster_stats, whole=True
    ).reshape(*codebooks.shape[:2], -1)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks).astype(
        np.int64
    )


def _encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pickled_trees in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            assignments, errors = [], 0
            for tree, centroids in zip(
                pickle.loads(pickled_trees.as_buffer()), codebooks
            ):
                assignments.append(tree.assign(centroids))
                errors += np.square(tree.points - centroids[assignments[-1]]).sum(
                    axis=1
                )
            codes = list(map(bytes, np.column_stack(assignments).astype(np.uint8)))
            yield pa.record_batch({"row": rows.values, "code": codes, "error": errors})

    row_type = blocks.schema["rows"].dataType.elementType
    schema = (
        StructType().add("row", row_type).add("code", "binary").add("error", "long")
    )
    encoded_row = (
        col("row").withField("code", col("code")).withField("error", col("error"))
    )
    return (
        blocks.mapInArrow(encode_batches, schema)
        .select(encoded_row.alias("row"))
        .select("row.*")
    )
