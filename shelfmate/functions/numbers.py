"""Numeric expressions that are safe under ANSI mode and scale to billions of scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    floor,
    lit,
    shiftrightunsigned,
    try_divide,
    try_multiply,
    try_sum,
    when,
    xxhash64,
)

# Compare scores at this precision so that floating-point summation order cannot affect rankings.
SCORE_DECIMALS = 9

_MAX_LONG = 2**63 - 1
_INTEGRAL_DOUBLE_THRESHOLD = float(2**52)


def rounded(value: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round ``value`` to ``decimals`` places, with ties rounded away from zero.

    Uses primitive arithmetic because Spark's ``round`` allocates a ``BigDecimal`` for every row.
    """
    scale = 10.0**decimals
    scaled = value * scale
    return (
        when(F.abs(scaled) >= _INTEGRAL_DOUBLE_THRESHOLD, value)
        .when(scaled >= 0, floor(scaled + 0.5) / scale)
        .otherwise(ceil(scaled - 0.5) / scale)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 for a zero denominator and null for a null denominator."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))


def saturating_pair_count(left: Column, right: Column) -> Column:
    """Compute ``sum(left * right)`` over two count columns, capped at the maximum bigint.

    A shared account with billions of duplicate ratings per book would overflow a bigint pair count.
    """
    max_long = lit(_MAX_LONG)
    return coalesce(try_sum(coalesce(try_multiply(left, right), max_long)), max_long)


def unit_hash(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
