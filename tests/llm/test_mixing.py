"""Tests for source mixing: per-source targets, sampling and training order."""

import struct
from collections import Counter
from itertools import product

import pytest
import xxhash
from pyspark.errors import PySparkException

from shelfmate.llm.columns import word_count
from shelfmate.llm.mixing import cycle_schedules, mix_sources
from shelfmate.llm.queries import read_corpus, source_mix
from shelfmate.llm.settings import CURRICULUM
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_corpus_sql,
    with_clashing_columns,
    words_of,
)

SCHEDULES_SCHEMA = "source string, weights array<double>"


def make_equal_length_documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "w " * 10, "en", name) for i, name in enumerate(sources)],
    )


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def plain_lot(row):
    source = "" if row["source"] is None else f"={row['source']}"
    doc_id = struct.pack("<q", row["doc_id"])
    digest = 42
    for field in (doc_id, source.encode(), row["text"].encode(), bytes(4)):
        digest = xxhash.xxh64_intdigest(field, digest)
    return digest - (digest >> 63 << 64)


def reference_schedule_time(quantile, start_weight, end_weight):
    """Return the time at which the CDF of a linear weight schedule reaches ``quantile``."""
    low, high = 0.0, 1.0
    for _ in range(60):
        time = (low + high) / 2
        cdf = (
            (2 * start_weight + (end_weight - start_weight) * time)
            * time
            / (start_weight + end_weight)
        )
        low, high = (time, high) if cdf < quantile else (low, time)
    return low


def reference_draws(documents):
    """Sample each source sequentially and return ``(position, doc_id, size)`` in training order."""
    sizes = Counter()
    for row in documents:
        sizes[row["source"]] += len(words_of(row["text"]))
    targets, samples = reference_targets(sizes), []
    for i, source in enumerate(
        sorted(sizes, key=lambda source: (source is None, source))
    ):
        source_rows = [
            row
            for row in documents
            if row["source"] == source and words_of(row["text"])
        ]
        word_offset = 0
        for row in 3 * sorted(source_rows, key=plain_lot):
            size = len(words_of(row["text"]))
            if (quantile := (word_offset + size / 2) / targets[source]) < 1:
                samples.append(
                    (
                        reference_schedule_time(quantile, *CURRICULUM[i % 3]),
                        row["doc_id"],
                        size,
                    )
                )
            word_offset += size
    return sorted(samples)


def test_training_order_and_sampled_word_counts_match_reference(spark, odd_corpus):
    expected = reference_draws(run_corpus_sql("FROM documents", odd_corpus).to_pylist())
    documents = read_corpus(spark, odd_corpus, "documents")
    mix = mix_sources(documents, cycle_schedules(documents, CURRICULUM))
    samples = mix.sequence.sort("step").collect()
    assert [sample.doc_id for sample in samples] == [
        doc_id for _, doc_id, _ in expected
    ]
    assert [sample.position for sample in samples] == pytest.approx(
        [sample[0] for sample in expected]
    )
    sampled_words = Counter()
    for _, doc_id, size in expected:
        sampled_words[doc_id] += size
    assert all(row.taken == sampled_words[row.doc_id] for row in mix.usage().collect())


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, *map("".join, product(["", *" \t\n\v\f\r\x1c\x85\xa0é"], repeat=4))]
    texts_df = make_df(spark, "text string", [(text,) for text in texts])
    counts = texts_df.select("text", word_count("text")).collect()
    assert all(count == len(words_of(text)) for text, count in counts)


def test_query_meets_per_source_targets(spark, odd_corpus):
    documents = {
        row["doc_id"]: row
        for row in run_corpus_sql("FROM documents", odd_corpus).to_pylist()
    }
    rows = source_mix(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        assert row.size == len(words_of(documents[row.doc_id]["text"]))
        assert (
            row.source == documents[row.doc_id]["source"] and row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    schedules = make_df(
        spark, SCHEDULES_SCHEMA, [("a", [1.0]), ("b", [1.0]), ("c", [1.0])]
    )
    usage = mix_sources(
        make_equal_length_documents(spark, a=1, b=12, c=80, d=7), schedules
    ).usage()
    totals = usage.groupBy("source", "target").sum("taken").collect()
    assert sorted(totals) == [
        ("a", 30, 30),
        ("b", 360, 360),
        ("c", 610, 610),
        ("d", 0, 0),
    ]


def test_training_order_follows_weight_schedules(spark):
    weights = [
        ("early", [2.0, 0.0]),
        ("late", [0.0, 2.0]),
        ("pause", [3.0, 0.0, 0.0, 3.0]),
    ]
    documents = make_equal_length_documents(spark, early=100, late=100, pause=100)
    samples = (
        mix_sources(documents, make_df(spark, SCHEDULES_SCHEMA, weights))
        .sequence.sort("step")
        .collect()
    )
    assert [sample.step for sample in samples] == list(range(1, 301))
    assert [sample.position for sample in samples] == sorted(
        sample.position for sample in samples
    )
    times = {
        name: [sample.position for sample in samples if sample.source == name]
        for name, _ in weights
    }
    quantiles = [(i + 0.5) / 100 for i in range(100)]
    assert times["late"] == pytest.approx([quantile**0.5 for quantile in quantiles])
    assert times["early"] == pytest.approx(
        [1 - (1 - quantile) ** 0.5 for quantile in quantiles]
    )
    assert not any(1 / 3 < time < 2 / 3 for time in times["pause"])


def test_arranged_rows_match_samples_regardless_of_partitioning(spark, tight_limits):
    rows = [
        (i, "w " * (i % 7), "en", [None, "a", "a", "a", "b"][i % 5]) for i in range(120)
    ]
    rows += [rows[1], rows[4], (None, "no id", None, None), (500, None, None, "b")]
    documents = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    schedules = cycle_schedules(documents, [(1.5, 0.5), (2, 2), (2.5, 3.5)])
    mix = mix_sources(documents, schedules)
    repartitioned_mix = mix_sources(documents.repartition(5), schedules)
    samples = mix.sequence.sort("step").collect()
    assert samples == repartitioned_mix.sequence.sort("step").collect()

    arranged_df = mix.arrange(documents)
    assert arranged_df.dtypes == documents.dtypes
    id_counts = Counter(row[0] for row in rows)
    expected = [
        sample.doc_id for sample in samples for _ in range(id_counts[sample.doc_id])
    ]
    assert [row.doc_id for row in arranged_df.collect()] == expected
    assert Counter(row.doc_id for row in mix.usage().collect()) == id_counts


def test_rejects_negative_weights(spark):
    with pytest.raises(PySparkException, match="negative"):
        mix_sources(
            make_equal_length_documents(spark, a=2),
            make_df(spark, SCHEDULES_SCHEMA, [("a", [1.0, -1.0])]),
        )


def test_empty_input(spark):
    documents = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert mix_sources(documents, cycle_schedules(documents, [(1,)])).usage().isEmpty()
