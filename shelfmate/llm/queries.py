"""Predefined queries that apply each corpus operator to a whole table.

Each is a function of ``(spark, data_dir)``, where ``data_dir`` contains these Parquet tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from datetime import datetime, timezone
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    bool_or,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    regexp_extract_all,
    sha1,
    sha2,
    transform,
    try_element_at,
    try_sum,
    when,
)

from shelfmate.llm import bpe, settings
from shelfmate.llm.capture_index import find_captures, write_index
from shelfmate.llm.columns import url_path, utf8
from shelfmate.llm.exact_dedup import exact_duplicates
from shelfmate.llm.html_text import extract_text
from shelfmate.llm.language import fit_language_model
from shelfmate.llm.mixing import cycle_schedules, mix_sources
from shelfmate.llm.prefix_forest import nearest_neighbors
from shelfmate.llm.quality import evaluate_quality
from shelfmate.llm.sharding import assign_shards
from shelfmate.llm.simhash import near_duplicates
from shelfmate.llm.url_filter import classify_urls, mine_rules
from shelfmate.llm.vector_codes import compress_vectors
from shelfmate.llm.vectors import as_matrix, is_finite
from shelfmate.llm.warc import read_records, write_archives
from shelfmate.llm.whitening import Moments, fit_whitening, identity_error
from shelfmate.operators.skew import lookup_small
from shelfmate.sources.scratch import materialize, scratch_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 inner products for each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbors(vectors.where(col("vec_id") % 20 == 0), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document by a curriculum of the same length as the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    return mix_sources(
        documents, cycle_schedules(documents, settings.CURRICULUM)
    ).usage()


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(
        read_corpus(spark, data_dir, "documents"), settings.NEAR_DEDUP_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and return its record's metadata."""
    pages = read_corpus(spark, data_dir, "pages")
    archive_path = scratch_path(spark, "archives")
    index_path = scratch_path(spark, "capture-index")
    write_index(
        write_archives(pages, archive_path, datetime.now(timezone.utc)), index_path
    )
    return read_records(find_captures(pages, index_path), archive_path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shuffled shards with equal row counts.

    A document's size is the byte length of its text plus 16 bytes of framing.
    """
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("long") + 16).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded = assign_shards(materialize(entries), n_shards=40)
    return sharded.withColumn("grown_shard", lit(None).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using site rules, falling back to rules mined from labels."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(
        labelled_pages(pages, read_corpus(spark, data_dir, "labels"))
    )
    return classify_urls(pages, settings.SITE_RULES, mined_rules).drop("url")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return pages with a labelled document, marked ``blocked`` if it is toxic or low quality.

    The join key, ``doc_id``, is the last number in the page's URL path.
    """
    blocked = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("blocked")
    path_numbers = regexp_extract_all(url_path("url"), lit("[0-9]+"), 0)
    doc_id = try_element_at(path_numbers, lit(-1)).try_cast("long").alias("doc_id")
    by_document = materialize(labels.groupBy("doc_id").agg(blocked))
    return lookup_small(pages.select("page_id", "url", doc_id), by_document, "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, settings.load_vocabulary(spark), round_trip=True)
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 of ``token_ids`` and ``decoded``."""
    return [
        bpe.token_count(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    documents = read_corpus(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    model = fit_language_model(documents.where(~col("held_out")))
    return model.identify(documents).select("doc_id", "held_out", "lang_pred", "score")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from it."""
    return exact_duplicates(read_corpus(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to 8-byte codes, with errors per vector and label and a codebook digest."""
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    compression = compress_vectors(vectors)
    encoded = materialize(compression.rows.withColumn("label", array("label")))
    by_label = materialize(
        encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = sha256(",".join(map(str, compression.codebooks.flat)).encode()).hexdigest()
    return lookup_small(encoded, by_label, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, failed rules, and whether it passes the filter."""
    documents = read_corpus(spark, data_dir, "documents")
    evaluated = evaluate_quality(documents, settings.QUALITY_THRESHOLDS).select(
        "doc_id", "quality.*"
    )
    base_rules = lit([rule.name for rule in settings.BASE_QUALITY_THRESHOLDS])
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 32 whitened components per vector, one per row, with fit statistics.

    Vectors are converted to fixed point with a resolution of 1/64 and an offset of one million.
    Those with a value of magnitude 2**56 or more are excluded to avoid bigint overflow.
    """
    vectors = read_corpus(spark, data_dir, "embeddings")
    fixed_point = transform(
        "embedding", lambda value: floor(64 * value.cast("double")) + 1_000_000
    )
    in_range = is_finite(bound=2.0**56)
    quantized = materialize(
        vectors.select("vec_id", when(in_range, fixed_point).alias("embedding"))
    )
    model = fit_whitening(quantized, components=32)
    deviation = _scaled_squared_deviation(model.moments).alias("deviation")
    whitened = materialize(
        model.transform(quantized).select("vec_id", deviation, "whitened")
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        explained[col("pos")].alias("explained"),
        lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
    )


def _scaled_squared_deviation(moments: Moments) -> Column:
    """Compute ``(n * d)**2`` exactly, where ``d`` is a vector's distance from the mean.

    Returns null if the result overflows a bigint or the sums are too large to be exact.
    """
    count, sums, _ = moments
    if np.abs(sums).max(initial=0) >= 2**53:
        return lit(None).cast("long")

    def sum_squares(embeddings: pa.Array) -> pa.Array:
        """Integer overflow first wraps negative; a floating-point estimate catches larger ones."""
        points = as_matrix(embeddings)
        exact = np.square(count * points - sums.astype(np.int64)).sum(axis=1)
        estimate = np.square(float(count) * points - sums).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (estimate > 1.5 * 2**63))

    return arrow_udf(sum_squares, "long")("embedding")
