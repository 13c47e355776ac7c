"""Column expressions for rating parsing, imputation and train/test split assignment."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    lit,
    md5,
    substring,
    when,
)

# Fill values for implicit ratings (zero: logged but not rated) and non-numeric ratings.
ZERO_RATING = 1.0
INVALID_RATING = 3.0
# Valid range for explicit ratings.
MIN_RATING = 1.0
MAX_RATING = 10.0
# Seed and training percentage for the train/test split.
SPLIT_SEED = 11
TRAIN_PERCENT = 80

# Possessive quantifiers keep matching linear-time on reviews pasted into the rating field.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient: it accepts ``nan``, ``inf`` and Java literals such as ``5d``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def impute_invalid(rating: Column, fill_value: float = INVALID_RATING) -> Column:
    """Replace null ratings with ``fill_value``."""
    return coalesce(rating, lit(fill_value))


def replace_zero(rating: Column, fill_value: float = ZERO_RATING) -> Column:
    """Replace zero with ``fill_value`` so that implicit ratings contribute to cosine similarity."""
    return when(rating == 0, fill_value).otherwise(rating)


def rating_origin(rating: Column) -> Column:
    """Classify the origin of a parsed rating as ``imputed``, ``zero`` or ``given``."""
    return when(rating.isNull(), "imputed").when(rating == 0, "zero").otherwise("given")


def is_explicit_rating() -> Column:
    """Check whether a cleaned rating is user-provided and within the valid range."""
    return (col("origin") == "given") & col("rating").between(MIN_RATING, MAX_RATING)


def cell_digest(seed: int = SPLIT_SEED) -> Column:
    """Return the MD5 hex digest of the seed, ``user_id`` and ``item_id``."""
    return md5(concat_ws("|", lit(str(seed)), "user_id", "item_id"))


def split_bucket(seed: int = SPLIT_SEED) -> Column:
    """Return a hash bucket from 0 to 99, derived from :func:`cell_digest`."""
    return (conv(substring(cell_digest(seed), 1, 8), 16, 10).cast("long") % 100).cast(
        "int"
    )
