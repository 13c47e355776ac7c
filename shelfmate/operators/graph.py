"""Algorithms on the bipartite ratings graph, with one edge per distinct ``(user_id, item_id)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    split,
    struct,
    when,
    xxhash64,
)

from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.iteration import iterate, pinned
from shelfmate.operators.matrix import filter_min_ratings
from shelfmate.operators.pairs import PAIR, to_bidirectional_edges, overlaps
from shelfmate.operators.skew import HotKeys, lookup, lookup_small
from shelfmate.sources.scratch import drop_materialized, materialize

# Reusing the random priorities for a second pass lets a high-degree node absorb all its neighbours.
_PASSES_PER_SAMPLE = 2


def k_core(links: DataFrame, k: int) -> DataFrame:
    """Return the edges and degrees of the largest subgraph with minimum degree at least ``k``.

    Each pass removes nodes with degree below ``k`` and decrements their neighbours' degrees.
    The edge table is compacted whenever half its edges are removed, to limit scans of stale rows.
    """
    pairs = links.select(
        *CELL_KEYS, _node_id(USER).alias("a"), _node_id(ITEM).alias("b")
    )
    edges = to_bidirectional_edges(pairs.select(PAIR))
    is_below_k = col("degree") < k
    degrees = materialize(edges.groupBy("src").agg(count("*").alias("degree")))
    n_below_k, n_stored_edges = degrees.agg(
        count_if(is_below_k), F.sum("degree")
    ).first()
    while n_below_k:
        removed_edges = lookup_small(
            edges, degrees.where(is_below_k), "src", "left_semi"
        )
        changes = degrees.where(~is_below_k).select(
            "src", "degree", lit(0).alias("lost")
        )
        changes = changes.union(removed_edges.select("dst", lit(None), lit(1)))
        new_degree = (F.sum("degree") - F.sum("lost")).alias("degree")
        previous = degrees
        degrees = materialize(changes.groupBy("src").agg(new_degree).dropna())
        drop_materialized(previous)
        n_below_k, n_active_edges = degrees.agg(
            count_if(is_below_k), F.sum("degree")
        ).first()
        if n_below_k and 2 * n_active_edges <= n_stored_edges:
            active_src_edges = lookup(edges, degrees, "src", "left_semi")
            active_edges = lookup(
                active_src_edges, degrees.toDF("dst", "degree"), "dst", "left_semi"
            )
            previous = edges
            edges = materialize(active_edges)
            n_stored_edges = n_active_edges
            drop_materialized(previous)
    with_user_degree = HotKeys(pairs, "a").join(pairs, degrees.toDF("a", "user_degree"))
    with_degrees = HotKeys(pairs, "b").join(
        with_user_degree, degrees.toDF("b", "item_degree")
    )
    return with_degrees.select(*CELL_KEYS, "user_degree", "item_degree")


def connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with a representative of its component.

    In each pass, every node points to the node with the lowest random priority among itself and
    its neighbours, then merges into the node two pointer hops away. The graph shrinks by a
    constant factor regardless of its diameter (randomised contraction; Bögeholz, Brand and Todor,
    2020). The merges are then replayed in reverse to resolve the final labels.
    """
    mappings = []
    pairs = materialize(pairs.select(PAIR))
    while not mappings or not pairs.isEmpty():
        priority = xxhash64("dst", lit(len(mappings) // _PASSES_PER_SAMPLE))
        candidates = to_bidirectional_edges(pairs).withColumn(
            "dst", explode(array("src", "dst"))
        )
        pointers = materialize(
            candidates.groupBy("src").agg(min_by("dst", priority).alias("via"))
        )
        two_hops = lookup(pointers, pointers.toDF("via", "label"), "via")
        mapping = materialize(two_hops.select(col("src").alias("node"), "label"))
        mappings.append(mapping)
        relabelled = HotKeys(pairs, "a").join(pairs, mapping.toDF("a", "x"))
        relabelled = HotKeys(pairs, "b").join(relabelled, mapping.toDF("b", "y"))
        cross_edges = relabelled.where(col("x") != col("y"))
        pairs = materialize(
            cross_edges.select(least("x", "y"), greatest("x", "y"))
            .toDF(*PAIR)
            .distinct()
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = lookup(mapping, labels.toDF("label", "later"), "label", "left").select(
            "node", coalesce("later", "label").alias("label")
        )
    return materialize(labels)


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each user's and book's component, identified by its smallest user id, and its size."""
    labels = connected_components(
        links.select(_node_id(USER).alias("a"), _node_id(ITEM).alias("b"))
    )
    parts = split("node", ":", 2)
    nodes = labels.select(parts[0].alias("axis"), parts[1].alias("node_id"), "label")
    is_user = col("axis") == USER.name
    components = nodes.groupBy("label").agg(
        F.min(when(is_user, col("node_id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_books"),
    )
    return lookup(nodes, components, "label").drop("label")


def book_pagerank(
    links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over books, weighting each edge by the number of shared readers.

    Book pairs are never built, so each iteration is linear in the number of ratings. Each reader
    acts as a relay node that sums the contributions of their books and sends the total back to
    each. This returns a book's own contribution once per reader, so an extra relay per book
    cancels it with a negative weight.
    """
    multi_book_links = materialize(filter_min_ratings(links, USER, 2))
    books = materialize(
        multi_book_links.groupBy("item_id").agg(
            F.sum(col("group_size") - 1).alias("strength"),
            count("*").alias("n_readers"),
        )
    )
    n_books = max(1, books.count())
    relay_edges = materialize(
        lookup(multi_book_links, books, "item_id")
        .select(
            "item_id", "strength", _node_id(USER).alias("relay"), lit(1).alias("factor")
        )
        .union(books.select("item_id", "strength", _node_id(ITEM), -col("n_readers")))
    )
    contribution = F.sum(col("pagerank") / col("strength")).alias("sent")
    pagerank = (1 - damping) / n_books + damping * F.sum(col("factor") * col("sent"))

    with pinned(relay_edges, "item_id") as join_on_book, pinned(
        relay_edges, "relay"
    ) as join_on_relay:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            relay_sums = join_on_book(ranks).groupBy("relay").agg(contribution)
            return (
                join_on_relay(relay_sums)
                .groupBy("item_id")
                .agg(pagerank.alias("pagerank"))
            )

        initial_ranks = books.select("item_id", lit(1 / n_books).alias("pagerank"))
        ranks = iterate(initial_ranks, update_ranks, iterations)
    return books.select("item_id", "strength").join(ranks, "item_id")


def detect_book_communities(
    links: DataFrame, iterations: int = 10, min_shared: int = 2
) -> DataFrame:
    """Detect book communities using label propagation weighted by shared readers.

    Each book has a self-loop with its maximum edge weight, which prevents labels from oscillating
    between two books. Ties go to the smallest label.
    """
    edges = materialize(
        overlaps(links, ITEM, min_shared).select("src", "dst", "n_shared")
    )
    self_loops = edges.groupBy("src").agg(col("src").alias("dst"), F.max("n_shared"))
    top_label = F.min(struct((-col("votes")).alias("fewest"), "community"))["community"]

    with pinned(edges.union(self_loops), "src") as join_edges:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            votes = (
                join_edges(labels)
                .groupBy("dst", "community")
                .agg(F.sum("n_shared").alias("votes"))
            )
            return votes.groupBy(col("dst").alias("src")).agg(
                top_label.alias("community")
            )

        labels = iterate(
            self_loops.select("src", col("src").alias("community")),
            propagate_labels,
            iterations,
        )
    sizes = labels.groupBy("community").agg(count("*").alias("community_size"))
    return lookup(labels, sizes, "community").select(
        col("src").alias("item_id"), "community", "community_size"
    )


def _node_id(axis: Axis) -> Column:
    """Build a node id prefixed with the axis name so that user and book ids cannot collide."""
    return concat(lit(f"{axis.name}:"), axis.column)
