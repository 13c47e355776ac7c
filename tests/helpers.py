"""Helpers for building test inputs and inspecting query plans."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmate.limits import SETTING_PREFIX
from shelfmate.operators.cleaning import clean_ratings
from shelfmate.sources.tables import SCHEMAS


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of a site table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_make_arrow_table(struct, rows), struct)


def write_site_tables(data_dir: Path, **tables: Iterable[tuple]) -> None:
    """Build site tables from tuples and write them as Parquet files."""
    for name, rows in tables.items():
        table = _make_arrow_table(StructType.fromDDL(SCHEMAS[name]), rows)
        pq.write_table(table, data_dir / f"{name}.parquet")


def _make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_ratings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create cleaned ratings from ``(user, book, rating)`` tuples.

    Ratings may be numbers or strings. Sequence numbers follow the input order.
    """
    raw = [
        (seq, user, book, str(rating)) for seq, (user, book, rating) in enumerate(rows)
    ]
    return clean_ratings(make_df(spark, "ratings", raw))


def make_interactions_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create deduplicated user-item interactions from ``(user, book)`` tuples."""
    return make_df(spark, "user_id string, item_id string", sorted(set(rows)))


def random_ratings(seed: int, n_users: int, n_books: int, n_rows: int) -> list[tuple]:
    """Generate ratings with duplicates and negative values, skewed so user ``0`` has a third."""
    rng = random.Random(seed)
    return [
        (
            "0" if index % 3 == 0 else str(rng.randrange(n_users)),
            str(rng.randrange(n_books)),
            rng.choice([-2.0, -1.0, 0.5, 1.0, 1.0, 1.0, 4.0, 7.5, 9.0, 10.0]),
        )
        for index in range(n_rows)
    ]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-03-10 00:00 UTC."""
    return datetime(2025, 3, 10, tzinfo=timezone.utc) + timedelta(**offset)


@contextmanager
def limits(spark: SparkSession, **values: int) -> Iterator[None]:
    """Override ``Limits`` settings within a ``with`` block."""
    for name, value in values.items():
        spark.conf.set(SETTING_PREFIX + name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(SETTING_PREFIX + name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Avoids stdout, as threads may call this concurrently."""
    return df._jdf.queryExecution().simpleString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""
