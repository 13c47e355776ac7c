"""Pipeline that turns raw documents into a deduplicated, mixed and tokenized training corpus.

Each stage is a function of ``(spark, docs, sf_dir)`` that consumes the full output of the previous
stage. All stages except the last preserve the input columns, including any extra ones. Every stage
processes texts without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from shelfmate.llm import bpe, settings
from shelfmate.llm.exact_dedup import drop_exact_duplicates
from shelfmate.llm.language import fit_language_model
from shelfmate.llm.mixing import cycle_schedules, mix_sources
from shelfmate.llm.queries import read_corpus, token_digests
from shelfmate.llm.simhash import drop_near_duplicates
from shelfmate.operators.skew import lookup_small
from shelfmate.sources.scratch import materialize, scratch_path, scratch_scope
from shelfmate.sources.sinks import write_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled documents and drop documents it cannot classify.

    Drops null texts, texts with no letters and texts where two languages tie. Unlabeled documents
    are filtered the same way and assigned the predicted ``lang``. If there are no labels to train
    on, all texts containing a letter are kept. Duplicate rows are either all kept or all dropped.
    """
    return fit_language_model(docs).keep_identified(docs, settings.MIN_LANGUAGE_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as empty.

    Only one row is kept among duplicate rows or rows with the same id and text. Null ids sort
    lowest.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Null texts and texts with no words form a single cluster. Only one row is kept among duplicate
    rows or rows in a cluster with the same id.
    """
    return drop_near_duplicates(docs, settings.NEAR_DEDUP_OPTIONS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training.

    Null texts and texts with no words are dropped, and a null source is treated as its own source.
    Duplicate rows are sampled together, and sort ties are broken by a seeded pseudorandom value.
    Long texts are never truncated.
    """
    return mix_sources(docs, cycle_schedules(docs, settings.CURRICULUM)).arrange(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, and decode it as a round-trip check.

    ``step`` preserves the training order: it is the row's position in the files backing ``docs``,
    or null if ``docs`` is not file-backed. Null or empty texts produce no tokens. When two merges
    have the same rank, the leftmost is applied first.
    """
    encoded = bpe.encode(
        _with_sequence_numbers(docs), settings.load_vocabulary(spark), round_trip=True
    )
    return encoded.select("doc_id", *token_digests(), "step", "token_ids")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared scratch storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs


def _with_sequence_numbers(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 1-based ``step``, ordered by file and then row index.

    Files are sorted numerically by part number, since lexicographic order breaks past five digits.
    """
    try:
        indexed = docs.select(
            "doc_id", "text", "_metadata.file_path", "_metadata.row_index"
        )
    except AnalysisException:
        return docs.select("doc_id", "text", lit(None).cast("long").alias("step"))
    part_number = regexp_extract("file_path", r"/part-(\d+)[^/]*$", 1).try_cast("long")
    row_offset = F.sum("count").over(Window.orderBy(part_number, "file_path")) - col(
        "count"
    )
    offsets = (
        indexed.groupBy("file_path")
        .count()
        .select("file_path", row_offset.alias("before"))
    )
    step = (col("before") + col("row_index") + 1).alias("step")
    return lookup_small(indexed, materialize(offsets), "file_path").select(
        "doc_id", "text", step
    )
