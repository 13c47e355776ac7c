"""Tests for graph algorithms on inputs that require many iterations."""

import random
from itertools import combinations

from shelfmate.operators.graph import k_core, find_connected_components
from shelfmate.operators.itemsets import find_frequent_itemsets
from tests.comparison import assert_rows
from tests.helpers import make_interactions_df


def make_chain_graph(names):
    """Return (user, book) edges in which each user shares one book with the next user."""
    return [
        (user, book)
        for user, next_user in zip(names, names[1:])
        for book in (user, next_user)
    ]


def test_long_chain_is_one_component(spark):
    names = [str(n) for n in random.Random(0).sample(range(100, 400), 300)]
    components = find_connected_components(
        make_interactions_df(spark, [*make_chain_graph(names), ("alone", "apart")])
    )
    assert_rows(
        components.select("component", "n_users", "n_books").distinct(),
        [(min(names[:-1]), 299, 300), ("alone", 1, 1)],
    )


def test_k_core_iteratively_prunes_dangling_chain(spark):
    cycle_edges = [(user, book) for user in "uv" for book in "AB"]
    core = k_core(
        make_interactions_df(spark, cycle_edges + make_chain_graph("ACDEFGH")), k=2
    )
    assert_rows(core, [(*edge, 2, 2) for edge in cycle_edges])


def test_k_core_can_be_empty(spark):
    assert k_core(make_interactions_df(spark, make_chain_graph("ABC")), k=2).isEmpty()


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(1)
    baskets = {
        str(user): set(rng.sample("ABCDEFG", rng.randint(1, 6))) for user in range(20)
    }
    interactions = make_interactions_df(
        spark, [(user, book) for user, books in baskets.items() for book in books]
    )
    itemset_counts = [
        (list(books), sum(basket.issuperset(books) for basket in baskets.values()))
        for size in range(1, 8)
        for books in combinations("ABCDEFG", size)
    ]
    assert_rows(
        find_frequent_itemsets(interactions, 3),
        [row for row in itemset_counts if row[1] >= 3],
    )
