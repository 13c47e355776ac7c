"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import random_text

# Synthetic edge-case rows.
_PAGE = f"<p>{random_text(1, 400)}</p>"
_EDGE_CASE_ROWS = {
    "documents": [
        (5000, None, None, None, None),
        (5001, "", "en", "src0", 0),
        (5002, " \t\n", "de", None, 3),
        (5003, "12 345 !!", "fr", "", 9),
        (5004, "the of and " * 9000, "en", "Ünï", 99_000),
        (5005, "the of and " * 9000, None, None, 99_000),
        (-7, "Two words", "en", "src1", 9),
        *(
            (5010 + i, random_text(2, 2000 + 4 * i), None, "src2", None)
            for i in range(6)
        ),
    ],
    "pages": [
        (5000, None, None),
        (5001, "", ""),
        (5002, "no scheme.example.com/en/", _PAGE),
        (5003, "HTTP://WWW.Example.COM/en/x?y#z", _PAGE),
        (5004, "http://notexample.com/en/", _PAGE),
        (5005, "http://example.com?/en/", "<p>small</p>"),
        (5006, "http://net/es/", "<p>small</p>"),
        (5007, "http://É.net/fr/a b\r\nWARC-Type: x", "é" * 500),
        (5008, "x://a.net:80/es/?u=http://b.com/", "é" * 500),
    ],
    "embeddings": [
        (5000, None, None),
        (5020, [0.0] * 64, 1),
        (5040, [float("nan")] + [1.0] * 63, 1),
        (5060, [float("-inf")] + [1.0] * 63, 1),
        (5080, [None] + [1.0] * 63, 1),
        (-20, [0.25] * 64, None),
        (5101, [0.25] * 64, 2),
    ],
    "labels": [(5000, None, None)],
}


@pytest.fixture(scope="session")
def odd_corpus(medium_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the corpus tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _EDGE_CASE_ROWS.items():
        table = pq.read_table(Path(medium_data) / f"{name}.parquet")
        added = pa.Table.from_pylist(
            [dict(zip(table.column_names, r)) for r in rows], table.schema
        )
        pq.write_table(pa.concat_tables([table, added]), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(medium_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty tables with the corpus schemas."""
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in _EDGE_CASE_ROWS:
        schema = pq.read_schema(Path(medium_data) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)
