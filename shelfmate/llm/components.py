"""Connected components for edges between 64-bit values that tend to share their leading bits.

Edges are sorted and split into bounded ranges, and each task runs union-find locally on its range.
Only the cross-range edges go through the general algorithm, which needs many iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, col, collect_set, explode

from shelfmate.limits import Limits
from shelfmate.llm.workers import map_rows
from shelfmate.operators.graph import connected_components
from shelfmate.operators.skew import lookup
from shelfmate.sources.scratch import materialize


def label_components(edges_df: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edges ``(a, b)`` its component's representative as ``label``."""
    rows_per_range = Limits.of(edges_df.sparkSession).task_rows
    edges_df = materialize(edges_df)
    # Fill ranges up to the row limit, since fewer ranges mean fewer cross-range edges.
    sorted_df = edges_df.sort("a", "b").coalesce(
        max(1, math.ceil(edges_df.count() / rows_per_range))
    )

    def find_local_components(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        while len(batch := np.fromiter(islice(rows, rows_per_range), (np.int64, 2))):
            yield from _union_find(batch)

    nodes_df = materialize(
        map_rows(sorted_df, find_local_components, "node long, root long")
        .groupBy("node")
        .agg(F.min("root").alias("label"), collect_set("root").alias("roots"))
    )
    labels_df = nodes_df.select("node", "label")
    cross_edges_df = nodes_df.select(
        "label", explode(array_remove("roots", col("label")))
    )
    if cross_edges_df.isEmpty():
        return labels_df
    label_map_df = connected_components(cross_edges_df.toDF("a", "b").distinct()).toDF(
        "label", "wider"
    )
    relabelled_df = lookup(labels_df, label_map_df, "label", "left")
    return relabelled_df.select("node", coalesce("wider", "label").alias("label"))


def _union_find(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Run vectorised union-find: link larger roots to smaller ones, then compress the paths."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return zip(nodes.tolist(), nodes[parents].tolist())
