"""Tests for exact deduplication, with hash collisions and skew (one text in a third of rows)."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import length, xxhash64

from shelfmate.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from shelfmate.llm.queries import exact_copies
from shelfmate.llm.queries_sql import EXACT_COPIES
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import make_df
from tests.llm.corpus import DOCUMENTS_SCHEMA, run_corpus_sql, with_clashing_columns

LONG_TEXT = "long " * 200_000
TEXTS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + ".",
]
TEXTS += ["hot" if i % 3 == 0 else f"t{i % 70}" for i in range(150)]
ROWS = [(i, text, "en", "web") for i, text in enumerate(TEXTS)]
ROWS += [(900, None, None, None), (None, "a", None, None), (None, "no id", None, None)]
ROWS += [(901, "twice", "en", "web")] * 2

parametrize_digest = pytest.mark.parametrize(
    "digest", [xxhash64, length], ids=["hash", "colliding"]
)


def reference_duplicate_groups():
    groups = defaultdict(list)
    for row in sorted(
        ROWS, key=lambda row: -1 if row[0] is None else row[0], reverse=True
    ):
        groups[row[1] or ""].append(row)
    return groups.values()


@pytest.fixture
def documents(spark):
    return with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, ROWS).repartition(6), "keep_id", "kept"
    )


def test_exact_copies_matches_reference_sql(spark, odd_corpus):
    result = exact_copies(spark, odd_corpus).toArrow()
    assert_same_table(result, run_corpus_sql(EXACT_COPIES, odd_corpus))


@parametrize_digest
def test_assigns_every_row_to_its_duplicate_group(documents, tight_limits, digest):
    expected = [
        (row[0], group[0][0], len(group), i == 0)
        for group in reference_duplicate_groups()
        for i, row in enumerate(group)
    ]
    assert_rows(exact_duplicates(documents, 4, digest).drop("text_sha256"), expected)


@parametrize_digest
def test_deduplication_preserves_schema_and_retained_rows(documents, digest):
    deduped = drop_exact_duplicates(documents, 4, digest)
    assert deduped.dtypes == documents.dtypes
    assert_rows(
        deduped.select(deduped.columns[:4]),
        [group[0] for group in reference_duplicate_groups()],
    )


def test_empty_input(spark):
    assert exact_duplicates(make_df(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
