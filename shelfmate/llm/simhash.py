"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002).

Candidates are generated by covering locality-sensitive hashing (Pagh, 2016): a family of bit masks
such that any set of up to ``r`` differing bits is cleared by at least one mask. Fingerprints within
the Hamming radius therefore always share a bucket, and the resulting components exactly match
those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import cycle, islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from shelfmate.llm.columns import document_key, utf8
from shelfmate.llm.components import label_components
from shelfmate.llm.workers import map_rows, map_values
from shelfmate.operators.skew import lookup, lookup_small
from shelfmate.sources.scratch import materialize

_BITS = 64
_ALL_BITS = 2**_BITS - 1
_BUCKET_KEY = ["mask", "masked"]
_SHINGLE_BATCH_SIZE = 2**16 - 1
_MAX_DISTANCE = 5


@dataclass(frozen=True)
class SimHashOptions:
    """Options for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        max_distance: maximum Hamming distance between matching fingerprints. Each extra bit
            doubles the number of hash tables.
        seed: seed for the XXH64 hash of each shingle.
        bucket_rows: size above which a bucket is split again. Does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    bucket_rows: int = 1024

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= _MAX_DISTANCE:
            raise ValueError(f"max_distance must be from 0 to {_MAX_DISTANCE}")


def near_duplicates(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Near-duplicates are grouped into connected components, each identified by its smallest
    ``doc_id``. The fingerprint covers the full text. Null texts and texts without words get
    fingerprint 0 and are matched like any other. Duplicate rows are preserved, a null id is used
    as the component id only if there is no other, and extra columns are ignored. Empty input gives
    empty output.
    """
    return _assign_components(documents, options).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    documents: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the smallest id and all columns."""
    canonical_count = count_if(col("key") == col("first")).alias("stays")
    clustered = _assign_components(documents, options).where(col("component_size") > 1)
    duplicate_keys = materialize(
        clustered.groupBy("key").agg(canonical_count).where(col("stays") != 1)
    )
    keyed = documents.select(
        document_key("text").alias("key"), struct("*").alias("row")
    )
    deduplicated = lookup_small(keyed, duplicate_keys, "key", "left_anti")
    tied_keys = duplicate_keys.where(col("stays") > 1)
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_small(keyed, tied_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text.

    A bit is set if it is set in more than half of the shingle hashes. Only ASCII letters are
    lowercased, and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(seed))
    votes = np.zeros(_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def covering_masks(bits: int, radius: int) -> list[int]:
    """Build submasks of ``bits`` such that any ``radius`` bits are excluded by at least one mask.

    Each mask selects about half of the set bits. Every bit gets a non-zero label of ``radius + 1``
    binary digits, and the mask for a non-zero vector selects the bits whose label has an odd dot
    product with it. No ``radius`` labels can span the whole space, so some vector is orthogonal to
    all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_labels = list(
        zip((1 << pos for pos in range(_BITS) if bits >> pos & 1), cycle(vectors))
    )
    return [
        sum(bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def find_spanning_edges(fingerprints: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return edges ``(a, b)`` that span each connected component of the distinct fingerprints.

    Oversized buckets are split by a second set of covering masks over the bits that their mask
    excluded. For a radius of up to 4, at most 16 bits then remain unconstrained, which bounds the
    bucket size regardless of skew. Each bucket emits fewer edges than it has members.
    """
    radius = options.max_distance
    masks = covering_masks(_ALL_BITS, radius)
    entries = _assign_buckets(fingerprints, _long_array(masks))
    candidate_buckets = materialize(
        entries.groupBy(_BUCKET_KEY).count().where(col("count") > 1)
    )
    oversized_buckets = candidate_buckets.where(col("count") > options.bucket_rows)
    small_buckets = candidate_buckets.where(col("count") <= options.bucket_rows)
    members = lookup_small(entries, small_buckets, _BUCKET_KEY, "left_semi")
    if not oversized_buckets.isEmpty():
        refined_masks = [
            [mask | extra for extra in covering_masks(~mask, radius)] for mask in masks
        ]
        refined_by_mask = map_from_arrays(
            _long_array(masks), array(*map(_long_array, refined_masks))
        )
        skewed_entries = lookup_small(
            entries, oversized_buckets, _BUCKET_KEY, "left_semi"
        )
        members = members.unionByName(
            _assign_buckets(skewed_entries, refined_by_mask[col("mask")])
        )
    buckets = members.groupBy(_BUCKET_KEY).agg(
        collect_list("fingerprint").alias("members")
    )

    def generate_edges(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for (bucket,) in rows:
            yield from _link_bucket(bucket, radius)

    member_lists = buckets.where(size("members") > 1).select("members")
    return map_rows(member_lists, generate_edges, "a long, b long").distinct()


def _assign_components(documents: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its component's size and ``first`` key."""
    fingerprint_col = map_values(
        utf8("text"),
        lambda text: fingerprint(text, options.shingle_words, options.seed),
        "long",
    )
    fingerprinted = materialize(
        documents.select(document_key("text"), fingerprint_col).toDF(
            "key", "fingerprint"
        )
    )
    vertices = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            _min_document_key("key").alias("key"), count("*").alias("rows")
        )
    )
    labels = label_components(
        find_spanning_edges(vertices.select("fingerprint"), options)
    )
    labelled = materialize(
        vertices.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
        .where(col("label").isNotNull() | (col("rows") > 1))
        .withColumn("label", coalesce("label", "fingerprint"))
    )
    components = labelled.groupBy("label").agg(
        _min_document_key("key").alias("first"), F.sum("rows").alias("component_size")
    )
    component_lookup = materialize(
        lookup(labelled.select("fingerprint", "label"), components, "label")
    )
    return (
        lookup_small(fingerprinted, component_lookup, "fingerprint", "left")
        .withColumn("first", coalesce("first", "key"))
        .fillna({"component_size": 1})
    )


def _min_document_key(key: str) -> Column:
    return coalesce(F.min(when(col(key)["doc_id"].isNotNull(), col(key))), F.min(key))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return entries.withColumn("masked", col("fingerprint").bitwiseAND(col("mask")))


def _long_array(masks: list[int]) -> Column:
    return lit(np.array(masks, np.uint64).view(np.int64))


def _link_bucket(members: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Yield edges linking each member to the smallest member reachable within the bucket."""
    unvisited = np.sort(np.array(members, np.int64))
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            in_radius = (
                np.bitwise_count((unvisited ^ frontier.pop()).view(np.uint64)) <= radius
            )
            neighbours = unvisited[in_radius].tolist()
            unvisited = unvisited[~in_radius]
            frontier += neighbours
            yield from zip(repeat(root), neighbours)
