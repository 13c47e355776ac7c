"""Assertions for comparing Spark results with DuckDB results or plain Python values."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmate.sources.tables import SCHEMAS

# Scores are rounded to 9 decimal places, and engines may round values near a tie differently.
_TOLERANCE = 1.5e-9


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual, expected = _sort_rows(actual), _sort_rows(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = df.toArrow()
    rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_table(actual, pa.Table.from_pylist(rows, actual.schema))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so floating-point error can't misalign compared rows."""
    keys = {}
    for field in sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    ):
        if not pa.types.is_nested(field.type):
            keys[field.name] = table[field.name]
        elif pa.types.is_list(field.type) and pa.types.is_string(field.type.value_type):
            keys[field.name] = pc.binary_join(
                table[field.name].cast(pa.list_(pa.string())), "|"
            )
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, left, right in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_same_values(left, right, f"{name}.{field}")
    else:
        if pa.types.is_timestamp(actual.type):
            expected = expected.cast(actual.type)
        assert actual.type == expected.type, f"{name}: {actual.type} != {expected.type}"
        if actual.equals(expected):
            return
        left = np.asarray(actual.drop_null())
        right = np.asarray(expected.drop_null())
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-12, atol=_TOLERANCE, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)
