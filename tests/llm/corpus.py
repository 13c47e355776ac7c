"""Small synthetic test corpora and reference implementations of the corpus operators."""

from __future__ import annotations

import base64
import os
import random
import re
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shelfmate.llm.bpe import SPLIT_PATTERN
from shelfmate.llm.settings import RANK_FILE
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
VECTORS_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row key rank count rows size digest salt first label fingerprint tokens token name ids step "
    "steps weight target start place tie content payload block id vector lot"
).split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create English documents from a single source, with sequential IDs starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, "en", "web") for i, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal names, a dotted column name, and a map column."""
    extra_cols = {
        name: lit("extra") for name in (*INTERNAL_COLUMN_NAMES, *extra_names, "a.b")
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("k"), lit(1))})


def random_text(
    seed: int, n_words: int, syllables: str = "ka lo mi tu ren sa vi do"
) -> str:
    """Generate text of ``n_words`` random words, each with one to four syllables."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_fingerprint(text: str | None) -> int:
    """Compute the unsigned SimHash over three-word shingles."""
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicates(
    fingerprints: dict[int, int], radius: int = 3
) -> dict[int, int]:
    """Cluster near-duplicates by brute-force pairwise Hamming distance between fingerprints."""
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_components(fingerprints, edges)


@cache
def plain_encoding() -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def load_finite_embeddings(data_dir: str) -> list[dict]:
    """Load the rows whose embedding contains only finite values, ordered by ``vec_id``."""
    is_finite = (
        "len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)"
    )
    return run_corpus_sql(
        f"FROM embeddings WHERE {is_finite} ORDER BY vec_id", data_dir
    ).to_pylist()
