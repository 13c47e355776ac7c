"""Tests for quality rules against pure-Python reference counts. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from shelfmate.llm.quality import Threshold, evaluate_quality, filter_by_quality
from shelfmate.llm.queries import document_quality
from shelfmate.llm.queries_sql import DOCUMENT_QUALITY
from shelfmate.llm.settings import QUALITY_THRESHOLDS
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    run_corpus_sql,
    make_documents_df,
    random_text,
    with_clashing_columns,
    words_of,
)

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_sentence(seed, n_words=12):
    return f"The {random_text(seed, n_words)} and {random_text(-seed - 1, 3)}"


def make_lines(template, count=6):
    return "\n".join(
        template.format(make_sentence(seed)) for seed in range(0, 2 * count, 2)
    )


def test_query_matches_reference_counts(spark, odd_corpus):
    expected = []
    for row in run_corpus_sql("FROM documents", odd_corpus).to_pylist():
        n_words, *_, n_repeated = counts = reference_counts(row["text"])
        expected.append(
            (row["doc_id"], *counts, n_words < 10 or 100 * n_repeated > 20 * n_words)
        )
    quality_df = document_quality(spark, odd_corpus)
    assert_rows(quality_df.select("doc_id", *BASE_COUNTS, "base_failed"), expected)
    outcome_counts = Counter(
        map(tuple, quality_df.select("base_failed", "kept").collect())
    )
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, True] > 10 * outcome_counts[False, False]
    )


def test_query_results_and_failed_rules_match_sql(spark, odd_corpus):
    result = document_quality(spark, odd_corpus).toArrow()
    assert_same_table(result, run_corpus_sql(DOCUMENT_QUALITY, odd_corpus))


def test_plan_splits_text_once_in_single_projection(spark, odd_corpus):
    plan = get_physical_plan(document_quality(spark, odd_corpus))
    assert not re.search("Exchange|Generate|Python|Arrow", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_handles_overlapping_ngrams_and_unusual_whitespace(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\U0001f4d6#\r\n",
        "\n",
        "\v",
        "\xa0",
        "\x85 ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        random_text(1, 100_000) + " x y z" * 50_000,
    ]
    quality_df = evaluate_quality(make_documents_df(spark, texts), []).select(
        "doc_id", "quality.*"
    )
    expected = [
        (doc_id, *reference_counts(text), True) for doc_id, text in enumerate(texts)
    ]
    assert_rows(quality_df.select("doc_id", *BASE_COUNTS, "kept"), expected)


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    bad_texts = {
        "too_short": "The end of it",
        "repetitive": " ".join([make_sentence(1)] * 3),
        "word_length": f"{make_sentence(1)} {'x' * 200}",
        "symbols": make_lines("<b>{}</b>"),
        "few_letters": make_sentence(1) + "".join(f" {100 + i}" for i in range(20)),
        "few_stop_words": random_text(1, 80),
        "duplicate_lines": make_lines("{}\nMore\nTop"),
        "bullet_lines": make_lines("• {}"),
        "ellipsis_lines": make_lines("{}... "),
    }
    assert list(bad_texts) == [rule.name for rule in QUALITY_THRESHOLDS]
    quality_df = evaluate_quality(
        make_documents_df(spark, [make_lines("{}."), *bad_texts.values()]),
        QUALITY_THRESHOLDS,
    )
    outcomes = [
        (row.quality.failed_rules, row.quality.kept) for row in quality_df.collect()
    ]
    assert outcomes == [([], True), *(([name], False) for name in bad_texts)]


def test_bounds_are_inclusive_and_duplicate_rows_are_preserved(spark):
    documents = make_documents_df(spark, ["on the x y", "on the x", None, "x y z"])
    documents = with_clashing_columns(
        documents.union(documents), "quality", "kept", "n_words"
    )
    thresholds = [
        Threshold("function words", "n_stop_words", "n_words", low=0.25, high=0.5)
    ]
    filtered_df = filter_by_quality(documents, thresholds, stop_words={"on", "the"})
    assert filtered_df.collect() == documents.where("doc_id IN (0, 2)").collect()
    assert evaluate_quality(documents, thresholds).columns == documents.columns


def test_threshold_rejects_unknown_metric():
    with pytest.raises(ValueError, match="n_words"):
        Threshold("typo", "n_wrods")


def test_empty_input(spark, empty_corpus):
    assert document_quality(spark, empty_corpus).isEmpty()
