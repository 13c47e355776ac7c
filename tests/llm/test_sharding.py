"""Tests for index permutation and shard assignment."""

import math
import struct
import zlib
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import col, lit

from shelfmate.llm.queries import document_shards
from shelfmate.llm.sharding import assign_shards, permute_index, write_shards
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_corpus_sql,
    make_documents_df,
    with_clashing_columns,
)


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_permuted_index(index, size):
    """Apply a six-round Feistel network on a square domain, cycle-walking until the result is in range."""
    side = math.ceil(math.sqrt(size))
    while True:
        left, right = divmod(index, side)
        for round_index in range(6):
            digest = 42
            for field in (
                struct.pack("<i", 0),
                struct.pack("<i", round_index),
                struct.pack("<q", right),
            ):
                digest = xxhash.xxh64_intdigest(field, digest)
            left, right = right, (left + digest - (digest >> 63 << 64)) % side
        if (index := left * side + right) < size:
            return index


def test_query_matches_reference_feistel_permutation(spark, odd_corpus):
    rows = document_shards(spark, odd_corpus).sort("doc_id").collect()
    expected = [
        divmod(reference_permuted_index(i, len(rows)), 40) for i in range(len(rows))
    ]
    assert [(row.slot, row.shard) for row in rows] == expected


def test_permutation_is_bijective_for_each_size(spark):
    sizes = [1, 2, 3, 5, 16, 17, 1025]
    dfs = [
        spark.range(size).select(lit(size), permute_index(col("id"), size))
        for size in sizes
    ]
    actual = sorted(reduce(lambda acc, df: acc.union(df), dfs).collect())
    assert actual == [(size, i) for size in sizes for i in range(size)]


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds(spark):
    permuted_cols = [permute_index(col("id"), 5000, seed) for seed in (0, 1)]
    columns = np.array(spark.range(5000).select("id", *permuted_cols).collect()).T
    correlations = np.corrcoef([*columns, np.roll(columns[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_query_assigns_every_document_to_a_shard(spark, odd_corpus):
    rows = document_shards(spark, odd_corpus).collect()
    assert_balanced_and_contiguous(rows, 40)
    documents = run_corpus_sql("FROM documents", odd_corpus).to_pylist()
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in documents}
    assert sorted((*row[:4], row.grown_shard) for row in rows) == [
        (doc_id, len(texts[doc_id]) + 16, zlib.crc32(texts[doc_id]), "rows", None)
        for doc_id in sorted(texts)
    ]


def test_edge_case_rows_are_sharded_identically_regardless_of_partitioning(spark):
    rows = [(i % 20, f"text {i}", None, None) for i in range(50)]
    rows += [(None, None, None, None)] * 3 + [(7, "long " * 200_000, "en", "web")]
    documents = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows), "shard")
    baseline_df, repartitioned_df = (
        assign_shards(documents.repartition(n_partitions), 7) for n_partitions in (1, 6)
    )
    assert baseline_df.columns == [*documents.columns, "slot"]
    sharded_rows = baseline_df.sort("shard", "slot").collect()
    assert (
        len(sharded_rows) == len(rows)
        and sharded_rows == repartitioned_df.sort("shard", "slot").collect()
    )
    assert_balanced_and_contiguous(sharded_rows, 7)


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, "abcdefghijk"), 2), f"{tmp_path}/shards"
    )
    for shard, count in enumerate([6, 5]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(count))


def test_empty_input(spark):
    assert assign_shards(make_df(spark, DOCUMENTS_SCHEMA, []), 40).isEmpty()
