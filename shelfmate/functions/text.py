"""Normalization of user-entered text: titles, names, locations and ISBNs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    substring,
    trim,
    upper,
    when,
)

_ISBN_LENGTH = 10
# Spreadsheets can strip up to three leading zeros from an ISBN.
_MIN_ISBN_LENGTH = 7


def ascii_only(text: Column) -> Column:
    """Remove non-ASCII characters, skipping the regex in the common all-ASCII case."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(regexp_replace(text, r"[^\x00-\x7F]", ""))


def unescape_ampersands(text: Column) -> Column:
    """Replace each ``&amp;`` with ``&`` in a single pass."""
    return replace(text, lit("&amp;"), lit("&"))


def tidy(text: Column) -> Column:
    """Unescape ampersands, collapse whitespace and trim for display. Return null if empty."""
    return _null_if_empty(trim(regexp_replace(unescape_ampersands(text), r"\s+", " ")))


def match_key(text: Column) -> Column:
    """Lowercase, collapse repeated spaces and trim for matching. Return null if empty."""
    return _null_if_empty(trim(regexp_replace(lower(text), " {2,}", " ")))


def parse_bounded_int(
    text: Column, min_val: int, max_val: int, digits: str = r"\d+"
) -> Column:
    """Parse ``text`` as an integer if it matches ``digits`` and is in range, else return null."""
    trimmed = trim(text)
    number = trimmed.try_cast("int")
    return when(
        trimmed.rlike(rf"\A{digits}\z") & number.between(min_val, max_val), number
    )


def normal_isbn(text: Column) -> Column:
    """Normalize a raw book id by keeping only digits and ``X`` and restoring leading zeros."""
    cleaned = upper(regexp_replace(text, "[^0-9Xx]", ""))
    needs_padding = length(cleaned).between(_MIN_ISBN_LENGTH, _ISBN_LENGTH - 1)
    return when(needs_padding, lpad(cleaned, _ISBN_LENGTH, "0")).otherwise(cleaned)


def is_valid_isbn(isbn: Column) -> Column:
    """Check whether ``isbn`` is nine digits followed by a valid ISBN-10 check digit."""

    def parse_digit(index: int) -> Column:
        character = substring(isbn, index + 1, 1)
        return when(character == "X", 10).otherwise(F.ascii(character) - ord("0"))

    checksum = sum(
        parse_digit(index) * (_ISBN_LENGTH - index) for index in range(_ISBN_LENGTH)
    )
    return isbn.rlike(r"\A\d{9}[\dX]\z") & (checksum % 11 == 0)


def _null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))
