"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs reference."""

import random
from itertools import combinations

import pytest

from shelfmate.llm.queries import near_copies
from shelfmate.llm.simhash import (
    SimHashOptions,
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
    find_spanning_edges,
)
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_corpus_sql,
    reference_components,
    reference_fingerprint,
    reference_near_duplicates,
    random_text,
    with_clashing_columns,
)

ALL_BITS = 2**64 - 1


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "Two Words",
        "a b c d",
        "É\xa0é\x1cx\x0by\x0cz\r\n w",
        random_text(1, 70_000),
    ],
    ids=range(7),
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 3, 42) & ALL_BITS == reference_fingerprint(text)


def test_every_three_bit_difference_is_cleared_by_a_mask():
    masks = covering_masks(ALL_BITS, 3)
    for bits in combinations(range(64), 3):
        difference = sum(1 << bit for bit in bits)
        assert any(not mask & difference for mask in masks)


@pytest.mark.parametrize("radius", range(5))
def test_two_level_covering_leaves_at_most_16_bits_unset(radius):
    for mask in covering_masks(ALL_BITS, radius):
        assert all(
            (mask | second_mask).bit_count() >= 48
            for second_mask in covering_masks(~mask, radius)
        )


@pytest.mark.parametrize("bucket_rows", [4, 1024])
def test_spanning_edges_yield_same_components_as_all_pairs(spark, bucket_rows):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values[:40]) ^ sum(1 << bit for bit in flipped_bits))
    signed_to_unsigned = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in signed_to_unsigned]
    )
    edges = find_spanning_edges(
        fingerprints_df, SimHashOptions(bucket_rows=bucket_rows)
    ).collect()
    assert reference_components(signed_to_unsigned, edges) == reference_near_duplicates(
        signed_to_unsigned
    )


def test_query_matches_all_pairs_reference(spark, odd_corpus):
    documents = run_corpus_sql("FROM documents", odd_corpus).to_pylist()
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in documents
    }
    components = reference_near_duplicates(fingerprints)
    actual = sorted(row[:3] for row in near_copies(spark, odd_corpus).collect())
    assert actual == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert any(
        fingerprints[doc_id] != fingerprints[root_id]
        for doc_id, root_id in components.items()
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark, tight_limits):
    text = random_text(1, 3000)
    rows = [(doc_id, f"{text} {doc_id}", "en", "a") for doc_id in range(10, 70)]
    rows += [(1, random_text(2, 50), None, None)] * 2 + [
        (11, random_text(3, 50), "en", "a")
    ]
    rows += [(None, "", "en", "a"), (3, None, "en", "a"), (4, " ", "en", "a")]
    documents = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (1, random_text(2, 50)),
        (3, None),
        (10, f"{text} 10"),
        (11, random_text(3, 50)),
    ]


def test_empty_input(spark):
    assert near_duplicates(make_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
