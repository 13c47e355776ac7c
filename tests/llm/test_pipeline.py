"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfmate.llm.bpe import TOKEN_ID
from shelfmate.sources.scratch import materialize
from tests.helpers import make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    run_corpus_sql,
    plain_encoding,
    random_text,
    with_clashing_columns,
)

# Two synthetic languages, labelled with real language codes.
SYLLABLES = {"en": "th er an in ed ing", "es": "os ci ón que ado ña"}


def test_chained_stages_produce_expected_rows(spark):
    clean_rows = [
        (i, random_text(i, 80, SYLLABLES[lang]), lang, "b" if i % 4 == 0 else "a")
        for i, lang in enumerate(["en", "es"] * 20)
    ]
    long_text = random_text(99, 9000, SYLLABLES["en"])
    dirty_rows = [
        (100, None, "en", "a"),
        (101, "", None, None),
        (102, "12 34", "en", "a"),
        (103, clean_rows[1][1], None, "a"),
        (104, long_text, "en", None),
        (105, long_text + " more", "en", None),
        clean_rows[2],
    ]
    docs = materialize(
        with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, clean_rows + dirty_rows))
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        ids_by_stage[name] = [row.doc_id for row in result.collect()]
        docs = materialize(result)
        assert docs.dtypes == input_dtypes

    assert sorted(ids_by_stage["language_id"]) == sorted([*range(40), 2, 103, 104, 105])
    assert sorted(ids_by_stage["exact_dedup"]) == [0, *range(2, 40), 103, 104, 105]
    assert sorted(ids_by_stage["simhash_near_dedup"]) == [0, *range(2, 40), 103, 104]
    assert ids_by_stage["mix_sources"].count(0) == 3

    texts = {row[0]: row[1] for row in clean_rows + dirty_rows}
    tokenized_rows = corpus_pipeline.tokenize(spark, docs, "").sort("step").collect()
    assert [(row.step, row.doc_id) for row in tokenized_rows] == list(
        enumerate(ids_by_stage["mix_sources"], 1)
    )
    for row in tokenized_rows:
        expected = plain_encoding().encode_ordinary(texts[row.doc_id])
        assert np.frombuffer(row.token_ids, TOKEN_ID).tolist() == expected


def test_pipeline_output_is_deduplicated_and_decodes_to_source_text(spark, odd_corpus):
    documents = run_corpus_sql("FROM documents", odd_corpus).to_pylist()
    digests = {
        row["doc_id"]: sha256((row["text"] or "").encode()).hexdigest()
        for row in documents
    }
    rows = corpus_pipeline.run(spark, odd_corpus).collect()
    assert sorted(row.step for row in rows) == list(range(1, len(rows) + 1))
    assert all(row.decoded_sha256 == digests[row.doc_id] for row in rows)
    output_ids = {row.doc_id for row in rows}
    assert (
        len({digests[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(documents) / 2
    )


def test_steps_follow_part_file_numbers_beyond_five_digits(spark, tmp_path):
    parts = [2, 10_001, 99_999, 100_000]
    for part in parts:
        table = pa.table({"doc_id": [part], "text": ["a word"]})
        pq.write_table(table, tmp_path / f"part-{part:05d}-c000.parquet")
    tokenized_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(str(tmp_path)), ""
    )
    assert sorted(tokenized_df.select("step", "doc_id").collect()) == list(
        enumerate(parts, 1)
    )


class TestOddRowsGivenToOneStage:
    """Run each stage in isolation on nulls, empty and very long texts, duplicate IDs and duplicate rows."""

    long_text = random_text(1, 150_000, SYLLABLES["en"])
    rows = [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \n", "en", "a"),
        (4, long_text, "en", "a"),
        (5, long_text, None, "a"),
        *[(6, random_text(6, 50, SYLLABLES["es"]), "es", None)] * 2,
        (7, random_text(7, 50, SYLLABLES["en"]), "en", None),
        (7, random_text(8, 50, SYLLABLES["es"]), "es", None),
        (None, random_text(9, 50, SYLLABLES["es"]), None, None),
    ]

    @pytest.fixture
    def run(self, spark):
        def run_stage(name, rows=self.rows):
            docs = with_clashing_columns(
                make_df(spark, DOCUMENTS_SCHEMA, rows), "lang_pred", "score"
            )
            return dict(corpus_pipeline.STAGES)[name](
                spark, materialize(docs), ""
            ).collect()

        return run_stage

    def picked(self, *indices):
        return Counter(self.rows[i] for i in indices)

    def test_language_id_drops_texts_without_letters_and_fills_missing_labels(
        self, run
    ):
        imputed = Counter(
            [(5, self.long_text, "en", "a"), (*self.rows[9][:2], "es", None)]
        )
        assert (
            Counter(row[:4] for row in run("language_id"))
            == self.picked(3, 5, 6, 7, 8) + imputed
        )

    def test_language_id_passes_texts_through_when_all_labels_are_null(self, run):
        unlabelled = [
            (doc_id, text, None, source) for doc_id, text, _, source in self.rows
        ]
        assert Counter(row[:4] for row in run("language_id", unlabelled)) == Counter(
            unlabelled[3:]
        )

    def test_exact_dedup(self, run):
        assert Counter(row[:4] for row in run("exact_dedup")) == self.picked(
            1, 2, 4, 5, 7, 8, 9
        )

    def test_near_dedup(self, run):
        deduplicated = Counter(row[:4] for row in run("simhash_near_dedup"))
        assert deduplicated == self.picked(0, 3, 5, 7, 8, 9)

    def test_mix_upsamples_small_source_and_does_not_truncate_long_texts(self, run):
        mixed = Counter(row[:4] for row in run("mix_sources"))
        assert mixed == self.picked(3, 4, *3 * [5, 6, 7, 8, 9])

    def test_byte_bpe(self, run):
        def encode_text(text):
            return np.array(
                plain_encoding().encode_ordinary(text or ""), TOKEN_ID
            ).tobytes()

        encoded = Counter((row.doc_id, bytes(row.token_ids)) for row in run("byte_bpe"))
        assert encoded == Counter(
            (doc_id, encode_text(text)) for doc_id, text, *_ in self.rows
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, make_df(spark, DOCUMENTS_SCHEMA, []), ""
    ).isEmpty()
