"""Helpers for iterative algorithms that propagate values over a fixed set of edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from shelfmate.limits import choose_partition_count
from shelfmate.operators.skew import HotKeys
from shelfmate.sources.scratch import drop_materialized, materialize

Step = Callable[[DataFrame], DataFrame]

# Checkpoint interval. Bounds the query plan size and the recomputation after an executor is lost.
_STEPS_PER_CHECKPOINT = 3


@contextmanager
def pinned(links: DataFrame, on: str) -> Iterator[Step]:
    """Yield a function that joins ``links`` to a DataFrame with one value per key.

    The links are salted, partitioned, sorted and cached once, so each join shuffles only the
    values. Results must be materialized before the context exits.
    """
    hot_keys = HotKeys(links, on)
    cached_links = (
        hot_keys.salt(links)
        .repartition(
            choose_partition_count(links.sparkSession, links.count()),
            *hot_keys.join_keys,
        )
        .sortWithinPartitions(*hot_keys.join_keys)
        .persist()
    )
    try:
        cached_links.count()
        yield lambda values: hot_keys.join_salted(cached_links.hint("merge"), values)
    finally:
        cached_links.unpersist()


def iterate(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply ``step`` for a fixed number of iterations and return the materialized result."""
    checkpoint = None
    for n_completed in range(0, max(iterations, 1), _STEPS_PER_CHECKPOINT):
        for _ in range(min(_STEPS_PER_CHECKPOINT, iterations - n_completed)):
            state = step(state)
        state = materialize(state)
        if checkpoint is not None:
            drop_materialized(checkpoint)
        checkpoint = state
    return checkpoint
