"""Near-duplicate detection for users or books without an all-pairs comparison."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    xxhash64,
)

from shelfmate.functions.numbers import unit_hash
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.pairs import PAIR, aggregate_pairs
from shelfmate.operators.skew import lookup
from shelfmate.operators.tiling import tiled_join
from shelfmate.sources.scratch import materialize

# LSH bands of two MinHash values each. 20 bands give over 97% recall at Jaccard similarity 0.5.
_BANDS = 20


class SimilarSets(NamedTuple):
    """Pairs of similar sets, with identical sets deduplicated.

    Attributes:
        twins: each eligible ``set_id`` with its ``size`` and canonical set id (``twin``).
        pairs: pairs ``a < b`` of canonical sets, with their exact ``n_shared`` and ``jaccard``.
    """

    twins: DataFrame
    pairs: DataFrame


def find_similar_sets(
    members: DataFrame, min_size: int, min_jaccard: float
) -> SimilarSets:
    """Find similar sets among distinct ``(set_id, member)`` rows using MinHash LSH.

    Identical sets are always detected and deduplicated by a 128-bit fingerprint. A band is used
    only if its two MinHash values come from different members, so a very frequent member (say, in
    a third of all sets) does not create a hot bucket. Candidate pairs are verified exactly.
    """
    token = col("token")
    signatures = materialize(
        members.withColumn("token", xxhash64("member"))
        .groupBy("set_id")
        .agg(
            count("*").alias("size"),
            bit_xor(token).alias("print_0"),
            bit_xor(xxhash64(lit(1), "member")).alias("print_1"),
            array(
                *(
                    min_by(token, xxhash64(token, lit(seed)))
                    for seed in range(2 * _BANDS)
                )
            ).alias("winners"),
        )
        .where(col("size") >= min_size)
    )
    fingerprint_cols = ["size", "print_0", "print_1"]
    canonical_ids = signatures.groupBy(fingerprint_cols).agg(
        F.min("set_id").alias("twin")
    )
    with_canonical_id = lookup(
        signatures.drop("winners"), canonical_ids, fingerprint_cols
    )
    id_mapping = materialize(with_canonical_id.select("set_id", "size", "twin"))

    first_hash, second_hash = (
        col("winners")[2 * col("band") + offset] for offset in (0, 1)
    )
    buckets = materialize(
        signatures.join(
            id_mapping.where(col("set_id") == col("twin")), "set_id", "left_semi"
        )
        .withColumn("band", explode(lit(list(range(_BANDS)))))
        .where(first_hash != second_hash)
        .select(
            xxhash64("band", first_hash, second_hash).alias("bucket"), "set_id", "size"
        )
    )
    size_cols = ("size_a", "size_b")
    candidates = materialize(
        tiled_join(
            *(buckets.toDF("bucket", side, f"size_{side}") for side in PAIR), "bucket"
        )
        .where(
            (col("a") < col("b"))
            & (least(*size_cols) >= min_jaccard * greatest(*size_cols))
        )
        .select(*PAIR, *size_cols)
        .distinct()
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    pairs = (
        tiled_join(candidates, members.select(col("set_id").alias("a"), "member"), "a")
        .join(members.select(col("set_id").alias("b"), "member"), ["b", "member"])
        .groupBy(*PAIR, *size_cols)
        .agg(count("*").alias("n_shared"))
        .select(*PAIR, "n_shared", (col("n_shared") / union_size).alias("jaccard"))
        .where(col("jaccard") >= min_jaccard)
    )
    return SimilarSets(id_mapping, pairs)


def find_near_duplicates(
    interactions: DataFrame, axis: Axis, min_size: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Return pairs ``a < b`` of users (or books) with nearly the same books (or users)."""
    members = interactions.select(
        col(axis.column).alias("set_id"), col(axis.other).alias("member")
    )
    id_mapping, pairs = find_similar_sets(members, min_size, min_jaccard)
    exact_duplicates = id_mapping.where(col("set_id") != col("twin")).select(
        "twin", "twin", "size", lit(1.0)
    )
    expanded = materialize(
        pairs.union(exact_duplicates.toDF(*pairs.columns).distinct())
    )
    for side in PAIR:
        ids = id_mapping.select(
            col("twin").alias(side), col("set_id").alias(f"id_{side}")
        )
        expanded = tiled_join(expanded, ids, side)
    return expanded.where((col("a") != col("b")) | (col("id_a") < col("id_b"))).select(
        least("id_a", "id_b").alias("a"),
        greatest("id_a", "id_b").alias("b"),
        "n_shared",
        "jaccard",
    )


def estimate_full_vector_cosine(
    cells: DataFrame,
    axis: Axis,
    min_size: int = 5,
    min_similarity: float = 0.5,
    sketch_size: int = 1024,
) -> DataFrame:
    """Return pairs whose full rating vectors, zeros included, have high estimated cosine similarity.

    Each vector is sampled down to at most about ``sketch_size`` entries, favouring larger values.
    All vectors use the same hash for a given dimension (threshold sampling; Daliri et al., 2024).
    The estimate is unbiased with a standard error of at most ``sqrt(2 / sketch_size)``, and nearly
    exact for vectors with few entries.
    """
    mean = col("total") / col("n")
    norms = (
        cells.groupBy(axis.column)
        .agg(count("*").alias("size"), sqrt(F.sum(mean * mean)).alias("length"))
        .where((col("size") >= min_size) & (col("length") > 0))
    )
    sketches = (
        lookup(cells, norms, axis.column)
        .select(*CELL_KEYS, (mean / col("length")).alias("value"))
        .withColumn(
            "chance", least(lit(1.0), sketch_size * col("value") * col("value"))
        )
        .where(unit_hash(axis.other) < col("chance"))
    )
    estimate = F.sum(col("value_a") * col("value_b") / least("chance_a", "chance_b"))
    similarity = least(estimate, lit(1.0)).alias("similarity")
    estimates = aggregate_pairs(
        materialize(sketches),
        axis,
        [similarity],
        min_shared=2,
        is_decisive=F.abs("value") >= min_similarity,
    )
    return estimates.where(col("similarity") >= min_similarity)
