"""Tests for approximate nearest-neighbor search against a brute-force reference."""

import numpy as np
import pytest

from shelfmate.llm.prefix_forest import ForestOptions, nearest_neighbors, search_forest
from shelfmate.llm.prefix_trees import (
    HASH_BITS,
    HyperplaneHasher,
    VectorBatch,
    longest_prefixes,
    prefix_bounds,
)
from shelfmate.llm.queries import nearest_embeddings
from tests.comparison import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import VECTORS_SCHEMA, run_corpus_sql, with_clashing_columns


def recall(rows, vectors, query_ids, k):
    neighbors_by_query = {query_id: [] for query_id in query_ids}
    for query_id, rank, vec_id, score in sorted(rows):
        assert rank == len(neighbors_by_query[query_id]) + 1
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbors_by_query[query_id].append((-score, vec_id))
    hits = 0
    for query_id, neighbors in neighbors_by_query.items():
        assert neighbors == sorted(neighbors) and len(neighbors) == k
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        candidate_ids.sort(
            key=lambda vec_id: (-(vectors[query_id] @ vectors[vec_id]), vec_id)
        )
        hits += len(set(candidate_ids[:k]) & {vec_id for _, vec_id in neighbors})
    return hits / (k * len(neighbors_by_query))


def test_query_meets_recall_threshold(spark, odd_corpus):
    table = run_corpus_sql(
        "FROM embeddings WHERE vec_id NOT BETWEEN 5000 AND 5080", odd_corpus
    )
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in table.to_pylist()}
    rows = nearest_embeddings(spark, odd_corpus).collect()
    assert (
        recall(rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20)
        >= 0.9
    )


def test_recall_holds_across_key_ranges_blocks_and_varying_norms(spark):
    rng = np.random.default_rng(3)
    points = (rng.standard_normal((900, 16)) * rng.lognormal(0, 1, (900, 1))).astype(
        np.float32
    )
    points[::3] = points[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    options = ForestOptions(trees=32, range_keys=2000, block_rows=25)
    rows = nearest_neighbors(
        vectors_df.where("vec_id < 60"), vectors_df, 10, options
    ).collect()
    assert recall(rows, dict(enumerate(points.astype(float))), range(60), 10) >= 0.9


def test_search_visits_few_ranges_and_terminates_early(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.standard_normal((800, 32)), 25, axis=0)
    points += 0.2 * rng.standard_normal(points.shape)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    options_40_ranges = ForestOptions(trees=8, range_keys=4000)
    hits = 0
    for row in search_forest(
        vectors_df.where("vec_id % 2500 = 0"), vectors_df, 10, options_40_ranges
    ).collect():
        assert row.n_visits < 20 and row.n_scored < len(points) / 20
        expected_ids = np.argsort(-(points @ points[row.query_id]))[1:11]
        hits += len({neighbor.vec_id for neighbor in row.nearest} & set(expected_ids))
    assert hits >= 0.9 * 8 * 10


def test_finds_longest_prefix_shared_by_minimum_row_count():
    batch = VectorBatch(
        np.arange(300), np.random.default_rng(1).standard_normal((300, 4))
    )
    hasher = HyperplaneHasher(
        trees=1, seed=0, radius=np.linalg.norm(batch.vectors, axis=1).max()
    )
    tree_keys = np.sort(hasher.row_keys(batch)[:, 0])
    query_keys = hasher.query_keys(batch)[:, 0]
    low, high = prefix_bounds(
        query_keys[:, None, None], np.arange(1, HASH_BITS + 1)[:, None]
    )
    match_counts = ((low <= tree_keys) & (tree_keys <= high)).sum(axis=2)
    for min_rows in (1, 7, 301):
        assert (
            longest_prefixes(tree_keys, query_keys, min_rows).tolist()
            == (match_counts >= min_rows).sum(1).tolist()
        )


def test_near_ties_are_ranked_in_double_precision(spark):
    rng = np.random.default_rng(8)
    query = rng.standard_normal(32)
    points = query + 1e-7 * rng.standard_normal((2000, 32))
    schema = "vec_id long, embedding array<double>"
    query_df = make_df(spark, schema, [(-1, query.tolist())])
    vectors_df = make_df(spark, schema, enumerate(points.tolist()))
    neighbors_df = nearest_neighbors(
        query_df, vectors_df, 10, ForestOptions(range_keys=16_000)
    ).sort("rank")
    assert [row.vec_id for row in neighbors_df.collect()] == np.argsort(
        -(points @ query)
    )[:10].tolist()


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [9.0, 9.0]),
        (5, [-1.0, 0.0]),
        (6, [5.0, 5.0, 5.0]),
        (7, []),
        (8, None),
        (None, [7.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "score", "shard"
    )
    neighbors_df = nearest_neighbors(
        vectors_df.where("vec_id IN (1, 6, 7, 8)"), vectors_df, 20
    )
    assert_rows(neighbors_df, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 5, -1.0)])


def test_empty_input(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    assert nearest_neighbors(single_row_df, empty_df, 3).isEmpty()
    assert nearest_neighbors(empty_df, single_row_df, 3).isEmpty()
