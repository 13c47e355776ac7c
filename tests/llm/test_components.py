"""Tests for connected components within and across ranges, against a set-union reference."""

import random

import pytest

from shelfmate.llm.components import label_components
from tests.helpers import make_df, limits
from tests.llm.corpus import reference_components

EDGES_SCHEMA = "a long, b long"


@pytest.mark.parametrize("task_rows", [60, 100_000], ids=["many ranges", "one range"])
def test_assigns_one_distinct_label_per_component(spark, task_rows):
    rng = random.Random(3)
    nodes = [rng.getrandbits(64) - 2**63 for _ in range(500)]
    chain = list(zip(nodes[:99], nodes[1:100]))
    star = [(nodes[100], leaf) for leaf in nodes[101:250]]
    random_edges = [tuple(rng.sample(nodes[250:], 2)) for _ in range(100)]
    edges = chain + star + random_edges + random_edges[:9] + [(7, 7)]
    with limits(spark, task_rows=task_rows):
        labels = label_components(make_df(spark, EDGES_SCHEMA, edges)).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(node for node, _ in labels) == sorted(expected)
    assert all(expected[node] == expected[label] for node, label in labels)
    assert len({label for _, label in labels}) == len(set(expected.values()))


def test_empty_input(spark):
    assert label_components(make_df(spark, EDGES_SCHEMA, [])).isEmpty()
