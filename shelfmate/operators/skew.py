"""Many-to-one joins that stay balanced when the join keys are skewed.

Adaptive query execution cannot split a skewed join whose other side comes directly from an
aggregation on the same key. That is the usual plan here, so hot keys are salted explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType, StructType

from shelfmate.limits import Limits
from shelfmate.sources.scratch import materialize

ColumnNames = str | Sequence[str]

_HASH = "_hot_key"
_SALT = "_salt"
_SALT_COUNT = "_salts"

# Caps the broadcast table of hot keys (two numbers per key). Any key beyond the cap holds
# less than 1 / _MAX_HOT_KEYS of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000
# Rows sampled per task's worth of input to estimate key frequencies.
_SAMPLES_PER_TASK = 200
_WORD_BYTES = 8
_PREFILTER_SIZE_RATIO = 50
_INEXACT_TYPE = re.compile(r"\b(double|float|map|variant)\b")


def as_list(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def key_hash(on: ColumnNames) -> Column:
    """Return a fixed-width hash of a join key, suitable for size estimates but not as the key."""
    return xxhash64(*(col(name).cast("string") for name in as_list(on)))


def assign_salt(rows: DataFrame, n_salts: Column, key: ColumnNames = ()) -> Column:
    """Assign each row a deterministic salt in ``[0, n_salts)``.

    The salt is a hash of the row because a retried task must send every row to the same partition.
    Floating-point values are excluded, since sums can differ between attempts.

    Raises:
        ValueError: if only ``key`` is left to hash, so all rows of a key would get the same salt.
    """
    field_paths = list(_exact_fields(rows.schema))
    if all(path[0] in as_list(key) for path in field_paths):
        raise ValueError(
            f"rows of one {key} can't be told apart; aggregate them or keep their id"
        )
    names = (
        ".".join("`" + name.replace("`", "``") + "`" for name in path)
        for path in field_paths
    )
    return pmod(xxhash64(*names), n_salts).cast("int")


def explode_salts(n_salts: Column) -> Column:
    """Replicate each row once per salt in ``[0, n_salts)``."""
    return explode(sequence(lit(0), n_salts - 1))


def is_small(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate fits in one task, making skew irrelevant."""
    return (
        _estimated_bytes(rows) <= _WORD_BYTES * Limits.of(rows.sparkSession).task_rows
    )


def should_prefilter(large: DataFrame, small: DataFrame) -> bool:
    """Return whether ``large`` is worth filtering by the keys of ``small`` before a shuffle."""
    return not is_small(large) and _estimated_bytes(
        large
    ) > _PREFILTER_SIZE_RATIO * _estimated_bytes(small)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its size is within ``Limits.broadcast_bytes``."""
    variable_width = (
        col(field.name).cast("string")
        for field in table.schema
        if not isinstance(field.dataType, (NumericType, DatetimeType, BooleanType))
    )
    fixed_bytes = _WORD_BYTES * (len(table.columns) + 1)
    row_bytes = fixed_bytes + octet_length(concat_ws("", *variable_width))
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= Limits.of(table.sparkSession).broadcast_bytes


class HotKeys:
    """Keys with too many rows for one task, and the number of salts for each.

    Key frequencies are estimated from a sample. This only affects partitioning, not join results.
    """

    def __init__(self, rows: DataFrame, on: ColumnNames):
        self._on = as_list(on)
        self._salts = None if is_small(rows) else _compute_salt_counts(rows, self._on)

    def __bool__(self) -> bool:
        return self._salts is not None

    @property
    def join_keys(self) -> list[str]:
        """The join keys, including the salt column if any key is hot."""
        return self._on if self._salts is None else [*self._on, _SALT]

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts."""
        if self._salts is None:
            return rows
        return self._with_salt(rows, assign_salt(rows, col(_SALT_COUNT), self._on))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each row of a table once for each of its key's salts."""
        return self._with_salt(table, explode_salts(col(_SALT_COUNT)))

    def join_salted(
        self, salted: DataFrame, table: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows from :meth:`salt` with a table, replicating the table once per salt."""
        return salted.join(self.replicate(table), self.join_keys, how).drop(_SALT)

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Salt rows skewed like the sampled data and join them to a table with few rows per key."""
        return self.join_salted(self.salt(rows), table, how)

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._salts is None:
            return rows
        return (
            rows.withColumn(_HASH, key_hash(self._on))
            .join(broadcast(self._salts), _HASH, "left")
            .fillna({_SALT_COUNT: 1})
            .select(*rows.columns, salt.alias(_SALT))
        )


def lookup(
    rows: DataFrame, table: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be hot, with a ``table`` that has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return HotKeys(rows, on).join(rows, table, how)


def lookup_small(
    rows: DataFrame, table: DataFrame, on: ColumnNames, how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup`, but broadcast a small ``table`` to avoid shuffling a large input."""
    if not is_small(rows) and fits_broadcast(table):
        return rows.join(broadcast(table), as_list(on), how)
    return lookup(rows, table, on, how)


def keep_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows that match ``keys`` on all of its columns (left semi join)."""
    return lookup_small(rows, keys.distinct(), keys.columns, "left_semi").select(
        rows.columns
    )


def drop_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that :func:`keep_keys` excludes (left anti join)."""
    return lookup_small(rows, keys.distinct(), keys.columns, "left_anti").select(
        rows.columns
    )


def _exact_fields(schema: StructType) -> Iterator[tuple[str, ...]]:
    """Yield the paths of all fields, including nested ones, whose hash is stable across retries."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from ((field.name, *path) for path in _exact_fields(field.dataType))
        elif not _INEXACT_TYPE.search(field.dataType.simpleString()):
            yield (field.name,)


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _compute_salt_counts(rows: DataFrame, on: list[str]) -> DataFrame | None:
    task_rows = Limits.of(rows.sparkSession).task_rows
    samples_per_task = min(task_rows, _SAMPLES_PER_TASK)
    hot_keys = (
        rows.select(on)
        .sample(samples_per_task / task_rows, seed=0)
        .groupBy(key_hash(on).alias(_HASH))
        .agg(ceil(count("*") / samples_per_task).cast("int").alias(_SALT_COUNT))
        .where(col(_SALT_COUNT) > 1)
    )
    if hot_keys.isEmpty():
        return None
    return materialize(hot_keys.orderBy(desc(_SALT_COUNT)).limit(_MAX_HOT_KEYS))
