"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"


def text_or_empty(col_name: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col_name, lit(""))


def utf8(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def word_count(col_name: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(col_name), lit(WORD_PATTERN)).cast("long")


def document_key(*content_cols: str | Column) -> Column:
    """Build a non-null join key that distinguishes rows sharing a ``doc_id`` by content hash."""
    return struct("doc_id", xxhash64("doc_id", *content_cols).alias("lot"))


def url_host(col_name: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return translate(_url_part(col_name, 1), ascii_uppercase, ascii_lowercase)


def url_path(col_name: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(col_name, 2)


def url_query(col_name: str) -> Column:
    """Extract the query string up to ``#``, including the leading ``?``."""
    return _url_part(col_name, 3)


def _url_part(col_name: str, group: int) -> Column:
    """Extract a URL component, or the empty string if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(col_name), _URL_PARTS_PATTERN, group)
