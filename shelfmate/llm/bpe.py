"""Byte-level BPE encoding and decoding with a vocabulary of ranked byte strings.

A regex pre-tokenizes the text into pieces, and BPE merges are applied to each piece independently.
Pre-tokenization dominates the cost, so long texts are split into overlapping chunks that are
scanned in parallel. A chunk may start mid-piece, but the pattern has no lookbehind: once two scans
share a boundary, they agree from there on. Merging the scans at these boundaries gives exactly the
same result as a single scan over the full text.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    length,
    sha2,
    sort_array,
    struct,
)

from shelfmate.llm.columns import utf8
from shelfmate.llm.workers import map_rows, map_values
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<u4")

_LENGTH_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = "struct<ids: binary, decoded: binary>"
# Number of trailing pieces in a chunk that may differ from a scan of the full text.
_UNSTABLE_PIECES = 2
_MAX_VOCABULARY_BYTES = 32 * 1024 * 1024
_MAX_CACHED_PIECES = 40_000
_MAX_CACHED_PIECE_CHARS = 32
_CODE_POINT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast contents of a ``.tiktoken`` rank file and its split pattern.

    The pattern must match every character and contain no capturing groups or lookbehinds.
    """

    ranks: Broadcast = field(compare=False)
    checksum: str
    pattern: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a rank file of up to 32 MiB from any filesystem that Spark supports."""
        files_df = spark.read.format("binaryFile").load(path)
        file_row = files_df.where(col("length") <= _MAX_VOCABULARY_BYTES).first()
        if file_row is None:
            raise ValueError(
                f"{path} is empty or larger than {_MAX_VOCABULARY_BYTES} bytes"
            )
        ranks = bytes(file_row.content)
        return cls(
            spark.sparkContext.broadcast(ranks),
            hashlib.sha256(ranks).hexdigest(),
            pattern,
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer for this vocabulary, cached per process."""
        return _get_tokenizer(self)


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize the full ``text`` and add ``token_ids``, packed as little-endian 32-bit integers.

    ``round_trip`` also adds ``decoded``. This is equivalent to calling :func:`decode` on the ids,
    but avoids a second Python worker per task.

    No special tokens are used. Texts that fit in one chunk are encoded without a shuffle. Longer
    texts are shuffled, with ``doc_id`` in the key to spread duplicates across partitions.
    ``chunk_chars`` and ``overlap`` do not affect the result. Null and empty texts have no tokens,
    and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved, empty input gives empty
    output, and existing columns with the same names as the added ones are overwritten.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be at least 1")
    rows_df = documents_df.select(struct("*").alias("row"))
    text = utf8("row.text")
    is_long = length(text) > chunk_chars + overlap

    def build_result(ids: bytes) -> tuple[bytes, bytes | None]:
        return ids, vocabulary.tokenizer.decode(ids) if round_trip else None

    def encode_chunk(chunk: bytes) -> tuple:
        tokenizer = vocabulary.tokenizer
        return build_result(tokenizer.encode(tokenizer.split(_decode_utf8(chunk))))

    def encode_from_scans(document: dict) -> tuple:
        tokenizer = vocabulary.tokenizer
        full_text = _decode_utf8(document["text"])
        scans = (
            (scan["start"], np.frombuffer(scan["lengths"], _LENGTH_DTYPE))
            for scan in document["scans"]
        )
        runs = merge_chunk_boundaries(full_text, scans, tokenizer.split)
        return build_result(
            b"".join(
                tokenizer.encode(_split_at_boundaries(full_text, run)) for run in runs
            )
        )

    join_key = concat_ws(" ", "row.doc_id", sha2(text, 256)).alias("key")
    long_rows_df = materialize(rows_df.where(is_long).select(join_key, "row"))
    scans_df = _scan_chunks(
        long_rows_df.select("key", text), vocabulary, chunk_chars, overlap
    )
    encoded = map_values(
        struct(text.alias("text"), "scans"), encode_from_scans, _ENCODED_SCHEMA
    )
    output_row = col("row").withField("token_ids", col("encoded.ids"))
    if round_trip:
        output_row = output_row.withField("decoded", col("encoded.decoded"))
    return (
        rows_df.where(~is_long)
        .select("row", map_values(text, encode_chunk, _ENCODED_SCHEMA).alias("encoded"))
        .union(lookup(long_rows_df, scans_df, "key").select("row", encoded))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes, preserving nulls. An unknown id fails the job."""
    return map_values(
        token_ids, lambda ids: ids and vocabulary.tokenizer.decode(ids), "binary"
    )


def token_count(token_ids: Column) -> Column:
    """Return the number of tokens in each packed id sequence."""
    return (length(token_ids) / TOKEN_ID.itemsize).cast("long")


def merge_chunk_boundaries(
    text: str,
    scans: Iterable[tuple[int, np.ndarray]],
    split_fn: Callable[[str], list[str]],
) -> Iterator[list[int]]:
    """Yield runs of piece boundaries in the full text, given each chunk's start and piece lengths.

    Each run starts where the previous one ended. If a chunk lacks that boundary, e.g. after a piece
    longer than the overlap, the text is rescanned from there. A span with no complete piece is
    only retried once its length has doubled, which keeps the runtime linear for very long pieces.
    """
    offset = retry_at = 0
    for start, lengths in scans:
        boundaries = list(accumulate(lengths.tolist(), initial=start))
        end = boundaries[-1]
        if offset in boundaries:
            boundaries = boundaries[boundaries.index(offset) :]
        elif end >= min(retry_at, len(text)):
            boundaries = list(
                accumulate(map(len, split_fn(text[offset:end])), initial=offset)
            )
        else:
            continue
        stable_boundaries = (
            boundaries if end == len(text) else boundaries[:-_UNSTABLE_PIECES]
        )
        if len(stable_boundaries) > 1:
            yield stable_boundaries
            offset = stable_boundaries[-1]
        retry_at = 2 * end - offset


class Tokenizer:
    """A byte-level BPE tokenizer that caches the token ids of short pieces."""

    def __init__(self, rank_file: bytes, pattern: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._merger = _build_encoding(r"(?s).+", ranks)
        self._known = _PieceCache(self._merger)
        self._pattern = regex.compile(pattern)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize ``text``, using tiktoken's definition of Unicode letters and digits."""
        masked, num_masked = _unsupported_chars_pattern().subn(
            "\N{REPLACEMENT CHARACTER}", text
        )
        pieces = self._pattern.findall(masked, concurrent=False)
        return (
            _split_at_boundaries(text, accumulate(map(len, pieces), initial=0))
            if num_masked
            else pieces
        )

    def encode(self, pieces: Iterable[str]) -> bytes:
        """Encode pieces as packed token ids."""
        return b"".join(map(self._known.__getitem__, pieces))

    def decode(self, token_ids: bytes) -> bytes:
        """Decode packed token ids to raw bytes."""
        return self._merger.decode_bytes(np.frombuffer(token_ids, TOKEN_ID).tolist())


class _PieceCache(dict):
    """A cache of packed token ids keyed by piece, cleared when full."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self._merge = encoding.encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self._merge(piece), TOKEN_ID).tobytes()
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_CHARS:
            self[piece] = ids
        return ids


def _scan_chunks(
    texts_df: DataFrame, vocabulary: Vocabulary, chunk_chars: int, overlap: int
) -> DataFrame:
    """Return ``scans`` for each ``key``: the start offset and piece lengths of every text chunk."""

    def split_into_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data in rows:
            full_text = _decode_utf8(data)
            for start in range(0, len(full_text), chunk_chars):
                yield key, start, full_text[start : start + chunk_chars + overlap]

    def scan_chunk(chunk: str) -> bytes:
        return np.fromiter(
            map(len, vocabulary.tokenizer.split(chunk)), _LENGTH_DTYPE
        ).tobytes()

    scan_col = struct(
        "start", map_values(col("chunk"), scan_chunk, "binary").alias("lengths")
    )
    return (
        map_rows(texts_df, split_into_chunks, "key string, start long, chunk string")
        .distinct()
        .select("key", scan_col.alias("scan"))
        .groupBy("key")
        .agg(sort_array(collect_list("scan")).alias("scans"))
    )


@lru_cache(maxsize=2)
def _get_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    return Tokenizer(vocabulary.ranks.value, vocabulary.pattern)


@cache
def _unsupported_chars_pattern() -> re.Pattern:
    """Build a pattern for newer Unicode letters and digits known to ``regex`` but not tiktoken."""
    letters_and_digits = r"[\p{L}\p{N}]+"
    probe = _build_encoding(
        letters_and_digits, {bytes([byte]): byte for byte in range(256)}
    )
    unsupported = []
    for start in range(0, sys.maxunicode, _CODE_POINT_BATCH_SIZE):
        code_points = np.arange(
            start, start + _CODE_POINT_BATCH_SIZE, dtype="<u4"
        ).tobytes()
        chars = "".join(
            regex.findall(letters_and_digits, code_points.decode("utf-32-le", "ignore"))
        )
        unsupported += sorted(
            set(chars).difference(probe.decode(probe.encode_ordinary(chars)))
        )
    if not unsupported:
        return re.compile("(?!)")
    runs = [
        list(run)
        for _, run in groupby(enumerate(unsupported), lambda x: ord(x[1]) - x[0])
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    return re.compile(f"[{unsupported[0]}-{unsupported[-1]}](?<=[{ranges}])")


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _split_at_boundaries(text: str, boundaries: Iterable[int]) -> list[str]:
    return [text[start:stop] for start, stop in pairwise(boundaries)]


def _decode_utf8(data: bytes) -> str:
    return data.decode(errors="replace")
