"""Tests that chunked BPE encoding matches tiktoken on the full text."""

from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfmate.llm.bpe import (
    SPLIT_PATTERN,
    TOKEN_ID,
    decode,
    encode,
    merge_chunk_boundaries,
)
from shelfmate.llm.queries import document_tokens
from shelfmate.llm.settings import load_vocabulary
from tests.comparison import assert_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    run_corpus_sql,
    plain_encoding,
    random_text,
    with_clashing_columns,
)

TEXTS_SCHEMA = "doc_id long, text string"


def reference_token_ids(text):
    return np.array(plain_encoding().encode_ordinary(text or ""), TOKEN_ID).tobytes()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_vocabulary(spark)


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{N}{1,3}|\P{N}+"])
@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.text(" \n'lrves1!é", max_size=60), st.integers(1, 9), st.integers(1, 9))
def test_merged_chunk_boundaries_match_single_scan(pattern, text, step, overlap):
    split = regex.compile(pattern).findall
    scans = [
        (
            start,
            np.array(
                [len(piece) for piece in split(text[start : start + step + overlap])]
            ),
        )
        for start in range(0, len(text), step)
    ]
    ends = [
        end for run in merge_chunk_boundaries(text, scans, split) for end in run[1:]
    ]
    assert ends == list(accumulate(map(len, split(text))))


def test_merges_chunks_of_typical_text_without_rescanning():
    text = random_text(1, 5000)
    split = regex.compile(SPLIT_PATTERN).findall
    starts = range(0, len(text), 500)
    scans = [
        (i, np.array([len(piece) for piece in split(text[i : i + 564])]))
        for i in starts
    ]
    assert list(
        merge_chunk_boundaries(
            text, scans, lambda rest: pytest.fail(f"scanned again: {rest}")
        )
    )


def test_unicode_character_classes_match_tiktoken(vocabulary):
    characters = (
        chr(code) for code in range(0, 0x34000, 3) if not 0xD800 <= code < 0xE000
    )
    text = "'s".join(characters)
    tokenizer = vocabulary.tokenizer
    assert tokenizer.encode(tokenizer.split(text)) == reference_token_ids(text)


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(16, 4), (32_768, 256)])
def test_edge_case_texts_round_trip(spark, vocabulary, chunk_chars, overlap):
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "I'll  say\n\n it's 漢字 🙂\x00\x1c " * 9,
        random_text(1, 7000),
    ]
    texts += ["x" * 70_000 + " tail", " " * 900 + "a", "é" * 12]
    rows = [*enumerate(texts), (5, texts[5]), (5, texts[6]), (None, texts[5])]
    documents = with_clashing_columns(
        make_df(spark, TEXTS_SCHEMA, rows), "token_ids", "scans", "decoded"
    )
    encoded = encode(documents, vocabulary, chunk_chars, overlap, round_trip=True)
    assert encoded.columns == documents.columns
    decoded_separately = decode(col("token_ids"), vocabulary).alias("apart")
    assert_rows(
        encoded.select("doc_id", "token_ids", "decoded", decoded_separately),
        [
            (doc_id, reference_token_ids(text), *[(text or "").encode()] * 2)
            for doc_id, text in rows
        ],
    )


def test_encode_adds_only_token_ids_by_default(spark, vocabulary):
    encoded = encode(make_df(spark, TEXTS_SCHEMA, [(1, "Two words")]), vocabulary)
    assert_rows(encoded, [(1, "Two words", reference_token_ids("Two words"))])


def test_document_tokens_matches_tiktoken(spark, odd_corpus):
    expected = []
    for row in run_corpus_sql("FROM documents", odd_corpus).to_pylist():
        token_ids = reference_token_ids(row["text"])
        text_bytes = (row["text"] or "").encode()
        digests = sha256(token_ids).hexdigest(), sha256(text_bytes).hexdigest()
        expected.append((row["doc_id"], len(token_ids) // 4, *digests))
    assert_rows(document_tokens(spark, odd_corpus), expected)


def test_empty_input(spark, vocabulary):
    assert encode(make_df(spark, TEXTS_SCHEMA, []), vocabulary).isEmpty()
