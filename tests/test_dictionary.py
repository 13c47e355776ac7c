"""Tests for dictionary encoding of string IDs and for sparse products on encoded IDs."""

import re

import pytest

from shelfmate import ITEM, USER, NeighborModel
from shelfmate.operators.dictionary import Dictionary
from shelfmate.operators.matrix import to_cells
from shelfmate.sources.scratch import materialize
from shelfmate.streaming.job import overridden
from tests import brute_force
from tests.comparison import assert_rows
from tests.helpers import make_df, limits, get_physical_plan, make_ratings_df

# IDs whose string sort order differs from numeric, length and UTF-16 code unit order.
IDS = [
    "",
    " ",
    "0",
    "00",
    "10",
    "9",
    "X",
    "x",
    "é",
    "￮",
    "\U0001f4d6",
    "a" * 3000,
    "a" * 3001,
]


def test_codes_preserve_id_order_across_range_partitions(spark):
    ids = [*IDS, *map(str, range(500))]
    df = make_df(spark, "id string", zip([*ids, *ids, None])).repartition(3)
    five_partition_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with overridden(spark, five_partition_conf):
        table = Dictionary.of(df).table
    assert len(table.inputFiles()) == 5
    assert [row.id for row in table.sort("code").collect()] == sorted(set(ids))


@pytest.mark.parametrize("broadcast_bytes", [10**6, 1])
def test_round_trip_preserves_rows_with_known_ids(spark, broadcast_bytes):
    rows = [(n, "hot" if n % 3 == 0 else IDS[n % len(IDS)]) for n in range(300)]
    df = make_df(spark, "code int, name string", [*rows, (-1, "unknown"), (-2, None)])
    with limits(spark, task_rows=20, broadcast_bytes=broadcast_bytes):
        dictionary = Dictionary.of(df.where("code >= 0").select("name"))
        encoded_df = dictionary.encode(df, "name")
        assert dictionary.fits == (broadcast_bytes > 1)
        assert encoded_df.dtypes == [("code", "int"), ("name", "bigint")]
        assert_rows(dictionary.decode(encoded_df, "name"), rows)


@pytest.mark.parametrize("axis", [ITEM, USER], ids=lambda axis: axis.name)
def test_aggregates_and_ranks_on_longs_with_ties_in_string_order(spark, axis):
    rows = [(user, book, 5.0) for user in ("9", "10") for book in IDS]
    expected = brute_force.top_n_per_key(brute_force.compute_scores(rows), 9)
    if axis == USER:
        rows = brute_force.transposed(rows)
        expected = brute_force.transposed(expected)
    recs = NeighborModel.fit(make_ratings_df(spark, rows), axis).recommend(9)
    plan = get_physical_plan(recs)
    assert re.search(
        rf"HashAggregate\(keys=\[{axis.other}#\d+L, {axis.column}#\d+L\]", plan
    )
    assert re.search(rf"WindowGroupLimit \[{axis.other}#\d+L\]", plan)
    assert_rows(recs, expected)


def test_recommend_from_handles_new_ids_without_refitting(spark):
    model = NeighborModel.fit(
        make_ratings_df(spark, [("old", "A", 4), ("old", "B", 6)])
    )
    new_ratings = make_ratings_df(
        spark, [("new", "A", 8), ("new", "unheard of", 2), ("lost", "Z", 2)]
    )
    assert_rows(
        model.recommend_from(materialize(to_cells(new_ratings)), 5),
        [("new", "B", 8.0, 1)],
    )
