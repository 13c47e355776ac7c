"""Edge-case rows for the site tables. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

_FIRST_ID = 10**9

_RATINGS = [
    (None, None, None),
    ("", "", "7"),
    ("", "twin", "5."),
    ("twin", "twin", "\v8\f"),
    ("twin", "user:1", "1e999"),
    ("0:1", "user:1", "７"),
    ("0:1", "\U0001f4d6", "1e-999"),
    ("0:1", "￮", "0" * 3000 + "9x"),
    ("Ü", "￮", "10"),
    ("Ü", "\U0001f4d6", "10"),
    ("Ü", "12345679", "1_0"),
    # Two books whose co-ratings cancel out, so that their similarity is exactly 0.
    ("even", "plus", "1"),
    ("even", "minus", "1"),
    ("odd", "plus", "1"),
    ("odd", "minus", "-1"),
    ("third", "plus", "9"),
    # A pair with negative similarity, and a user and book disconnected from all others.
    ("contrary", "up", "2"),
    ("contrary", "down", "-2"),
    ("hermit", "diary", "4"),
    ("hermit", "diary", "6"),
]

_LINES = [
    '"User-ID;""ISBN"";""Book-Rating"""',
    "User-ID;;",
    "user-id;A;5",
    '"""7"";""A"";""5"""',
    '"7;A;5"',
    '"7;""B"";6"',
    '7;"B";',
    " ; ; ",
    '"";"A";"5"',
    ";;",
    '"7";"A";"5" ',
    '"7";"A;B";"5"',
    '"7";"A";"5";',
    '7;""A"";""5""',
    '"7;"A";5"',
    "7;A;5 ",
    '"',
    "",
    "8;A;4",
    "8;A;6",
    "9;B;3",
    "9;A;9",
    "9;Aé;2",
]

# Fields: user, book, event type, rating, event time, arrival time.
_EVENTS = [
    ("twin", "twin", "rate", "4", at(), at()),
    ("twin", "twin", "rate", "5", at(), at(seconds=1)),
    ("twin", "plus", "rate", "6", at(minutes=30), at(minutes=30)),
    ("twin", "plus", "rate", None, at(minutes=60, seconds=1), at(hours=2)),
    ("twin", "up", "rate", "7", at(hours=5), at(hours=29)),
    ("twin", "up", "rate", "8", at(hours=6), at(hours=30, microseconds=1)),
    ("hermit", "diary", "remove", "9", at(days=1), at(days=1)),
    ("hermit", "diary", "rate", "2", at(), at(days=40)),
    ("ahead", "plus", "rate", "0", at(days=900), at()),
    ("ahead", "plus", "rate", "3", at(days=900, hours=1), at(days=45)),
    ("behind", "plus", "rate", "3", at(days=-25_000, hours=-1), at()),
    ("", "", "rate", "10", at(), at()),
    ("twin", "twin", "Rate", "1", at(days=2), at(days=2)),
    ("twin", None, "rate", "1", None, at(days=2)),
]

_REQUESTS = [
    ("twin", "twin", at()),
    ("twin", "twin", at(microseconds=1)),
    ("twin", "plus", at()),
    ("twin", "plus", at(microseconds=-1)),
    ("twin", "up", at(hours=6)),
    ("ahead", "plus", at(days=900)),
    ("", "twin", at()),
    ("", None, at()),
    (None, "twin", at()),
    (None, None, at()),
]

_BOOKS = [
    ("twin", " Salt &amp;amp;\t Sea ", "ÅSA  LUND", " 1999 ", "", None),
    ("￮", "salt &amp; sea", "åsa lund ", "01999", " ", None),
    ("0012345679", "SALT & SEA", "Åsa Lund", "1449", "A &amp; B", None),
    ("unread", "SALT & SEA", " åsa lund", "+2000", "a & b", None),
    ("nameless", "", " ", None, None, None),
    ("nameless too", "", " ", None, None, None),
]

_READERS = [
    ("twin", "Ås, North, East ,  ÖSTERREICH", " 007 "),
    ("Ü", ",,", "+30"),
    ("", "N/A, n/a", "9" * 30),
    ("hermit", None, None),
    ("third", "", "100"),
]


def write_with_edge_cases(source: Path, target: Path) -> None:
    """Copy the site tables from ``source`` to ``target``, appending the edge-case rows."""
    events = _assign_ids(_EVENTS)
    requests = _assign_ids(_REQUESTS)
    file_names = ("z", "z 100%+ (copy).csv")
    rows_by_table = {
        "ratings": _assign_ids(_RATINGS),
        "rating_lines": _assign_ids(
            [(name, line) for name in file_names for line in _LINES]
        ),
        "rating_feed": events + events[:3],
        "page_requests": requests + requests[:3],
        "books": _BOOKS + _BOOKS[:2],
        "readers": _READERS,
        "widget_ratings": [],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        records = [dict(zip(table.column_names, row, strict=True)) for row in rows]
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(records, table.schema)]
        )
        pq.write_table(extended, target / f"{name}.parquet")


def _assign_ids(rows: list[tuple]) -> list[tuple]:
    return [(_FIRST_ID + index, *row) for index, row in enumerate(rows)]
