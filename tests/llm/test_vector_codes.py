"""Tests for product quantization against a brute-force k-means reference."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfmate.llm.anchor_tree import AnchorTree
from shelfmate.llm.queries import embedding_codes
from shelfmate.llm.queries_sql import EMBEDDING_CODES
from shelfmate.llm.vector_codes import QuantizationOptions, compress_vectors
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import make_df
from tests.llm.corpus import (
    VECTORS_SCHEMA,
    run_corpus_sql,
    load_finite_embeddings,
    with_clashing_columns,
)


def plain_distances(points, entries):
    return np.square(points[:, None].astype(np.int64) - entries).sum(axis=2)


def reference_codes(vectors, n_subspaces=8, entries=16, n_iterations=6):
    """Return the codebooks, codes and quantization errors for ``vectors``, which must be sorted by ID."""
    fixed_point = np.floor(4096 * np.array(vectors, float)).astype(np.int64)
    codebooks, distances = [], []
    for points in np.split(fixed_point, n_subspaces, axis=1):
        codebook = points[:entries].copy()
        for _ in range(n_iterations):
            nearest = plain_distances(points, codebook).argmin(axis=1)
            for index in set(nearest):
                codebook[index] = points[nearest == index].sum(axis=0) // sum(
                    nearest == index
                )
        codebooks.append(codebook)
        distances.append(plain_distances(points, codebook))
    codes = [bytes(row.tolist()) for row in np.argmin(distances, axis=2).T]
    return np.array(codebooks), codes, np.min(distances, axis=2).sum(axis=0).tolist()


def grid_points(max_points):
    shapes = st.tuples(st.integers(1, max_points), st.just(2))
    return arrays(np.int64, shapes, elements=st.integers(-4, 4))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(grid_points(80), grid_points(8), st.integers(1, 9), st.sampled_from([0, 2**28]))
def test_tree_matches_full_scan_on_ties_and_duplicate_centroids(
    points, entries, leaf_rows, offset
):
    points, entries = points + offset, entries + offset
    tree = AnchorTree.build(points, leaf_rows)
    nearest = plain_distances(points, entries).argmin(1)
    assert tree.assign(entries).tolist() == nearest.tolist()
    clusters = (points[nearest == index] for index in range(len(entries)))
    assert tree.tally(entries).tolist() == [
        [*cluster.sum(axis=0), len(cluster)] for cluster in clusters
    ]


def test_clustered_points_are_assigned_per_subtree():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4000, 4000, (16, 8))
    tree = AnchorTree.build(
        np.repeat(centroids, 250, 0) + rng.integers(-99, 99, (4000, 8)), 48
    )
    n_candidates = tree.final_lists(centroids).sum(axis=1)
    assert tree.counts[n_candidates == 1].sum() == 4000
    assert np.count_nonzero(n_candidates) <= 32


def test_query_matches_reference_kmeans_and_sql(spark, odd_corpus, tight_limits):
    rows = load_finite_embeddings(odd_corpus)
    codebooks, codes, errors = reference_codes([row["embedding"] for row in rows])
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
    encoded_df = embedding_codes(spark, odd_corpus)
    assert_rows(encoded_df, expected)
    assert_same_table(encoded_df.toArrow(), run_corpus_sql(EMBEDDING_CODES, odd_corpus))


def test_unseen_vectors_encode_to_nearest_centroids_and_report_reconstruction_error(
    spark,
):
    points = np.random.default_rng(3).standard_normal((300, 5)).astype(np.float32)
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*enumerate(points.tolist()), (300, None), (301, [1.0])]
    )
    model = compress_vectors(
        vectors_df.where("vec_id < 200"), QuantizationOptions(2, entries=200, rounds=1)
    )
    unseen_df = with_clashing_columns(vectors_df.where("vec_id >= 200"))
    decoded_rows = model.decode(model.encode(unseen_df)).sort("vec_id").collect()
    fixed_point = np.floor(4096 * points[200:].astype(float))
    subvectors = np.split(np.pad(fixed_point, [(0, 0), (0, 1)]), 2, axis=1)
    nearest = np.argmin(
        list(map(plain_distances, subvectors, model.codebooks)), axis=2
    ).T
    assert [list(row.code) for row in decoded_rows] == nearest.tolist()
    residuals = fixed_point - 4096 * np.array([row.embedding for row in decoded_rows])
    assert [row.error for row in decoded_rows] == np.square(residuals).sum(
        axis=1
    ).tolist()


def test_invalid_code_decodes_to_null(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [0.5, -2.0])])
    model, empty_model = (
        compress_vectors(vectors_df.limit(n), QuantizationOptions(2, rounds=0))
        for n in (1, 0)
    )
    codes_df = make_df(
        spark, "code binary", zip([b"\0\0", None, b"", b"\0\0\0", b"\0\1"])
    )
    assert [row.embedding for row in model.decode(codes_df).collect()] == [
        [0.5, -2.0],
        *[None] * 4,
    ]
    assert [row.embedding for row in empty_model.decode(codes_df).collect()] == [
        None
    ] * 5
    assert (
        empty_model.encode(vectors_df).isEmpty()
        and model.encode(vectors_df.limit(0)).isEmpty()
    )


def test_results_are_unaffected_by_block_size_partitioning_and_skew(spark):
    points = np.random.default_rng(2).standard_normal((700, 6)).astype(np.float32)
    points[::3] = points[0]
    vectors_df = make_df(spark, VECTORS_SCHEMA, enumerate(points.tolist())).repartition(
        3
    )
    options = QuantizationOptions(
        parts=3, entries=5, rounds=2, block_rows=100, leaf_rows=4
    )
    model = compress_vectors(vectors_df, options)
    codebooks, codes, errors = reference_codes(points, 3, 5, 2)
    assert np.array_equal(model.codebooks, codebooks)
    assert_rows(model.rows, zip(range(700), codes, errors))


def test_drops_invalid_vectors_and_preserves_extra_columns(spark):
    valid_rows = [(None, [0.0, 0.0, 0.0]), (2, [1.0, 2.0, -0.5]), (2, [1.0, 2.0, -0.5])]
    invalid_rows = [
        (1, None),
        (3, []),
        (4, [1.0]),
        (5, [1.0, None, 1.0]),
        (6, [np.inf, 1.0, 1.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows), "code", "trees"
    )
    model = compress_vectors(
        vectors_df, QuantizationOptions(parts=2, rounds=1, scale=1)
    )
    assert model.codebooks.tolist() == [
        [[1, 2], [1, 2], [0, 0]],
        [[-1, 0], [-1, 0], [0, 0]],
    ]
    expected = [(None, b"\2\2", 0, "extra")] + [(2, b"\0\0", 0, "extra")] * 2
    assert_rows(model.rows.select("vec_id", "code", "error", "trees"), expected)
    empty_model = compress_vectors(vectors_df.where("vec_id = 1"))
    assert empty_model.rows.isEmpty() and empty_model.rows.dtypes == model.rows.dtypes


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="lower the scale"):
        compress_vectors(make_df(spark, VECTORS_SCHEMA, [(1, [1e9] * 8)]))


def test_empty_input(spark, empty_corpus):
    assert embedding_codes(spark, empty_corpus).isEmpty()
