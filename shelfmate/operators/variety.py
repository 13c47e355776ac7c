"""Diversity re-ranking for very large candidate sets, shuffled as bundles instead of rows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmate.functions.numbers import SCORE_DECIMALS
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.bundles import (
    block_count,
    bundled_lookup,
    cogroup_by_key,
    run_starts,
)
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.scoring import ENTRY_SCHEMA
from shelfmate.operators.shortlists import round_array
from shelfmate.sources.scratch import materialize


def diversify_in_blocks(
    entries: DataFrame, authors: DataFrame, n: int, penalty: float
) -> DataFrame:
    """Like :func:`shelfmate.operators.lists.diversify`, for materialized, null-free ``entries``."""
    authors = materialize(authors)
    encoded_authors = IdEncoder.of({"author": authors}).store(authors)
    with_authors = bundled_lookup(entries, encoded_authors, "item_id", "left")
    n_blocks = block_count(entries.sparkSession, entries.count(), 1)
    return cogroup_by_key(
        [with_authors],
        "user_id",
        n_blocks,
        partial(_diversify_block, n, penalty),
        ENTRY_SCHEMA,
    )


@np.errstate(all="ignore")
def _diversify_block(
    n: int, penalty: float, entries: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each user's top ``n`` entries after penalizing repeated authors.

    Like Spark, NumPy sorts NaN above all numbers.
    """
    users, books = (_sort_ranks(entries[name]) for name in CELL_KEYS)
    scores = entries["score"].to_numpy()
    authors = entries["author"].fill_null(0).to_numpy()
    user_author_keys = users * (authors.max() + 1) + authors
    order = np.lexsort((books, scores, user_author_keys))[::-1]
    repeats = np.empty(len(order))
    repeats[order] = _positions_in_group(user_author_keys[order])
    adjusted_scores = round_array(
        scores - penalty * np.where(authors > 0, repeats, 0), SCORE_DECIMALS
    )
    order = np.lexsort((books, adjusted_scores, users))[::-1]
    ranks = _positions_in_group(users[order]) + 1
    top_entries = entries.select([*CELL_KEYS, "score"]).take(order[ranks <= n])
    yield from top_entries.append_column(
        "rank", pa.array(ranks[ranks <= n], pa.int32())
    ).to_batches()


def _sort_ranks(ids: pa.ChunkedArray) -> np.ndarray:
    """Encode ids as integers that preserve their sort order."""
    encoded = ids.combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
    )


def _positions_in_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = run_starts(groups)
    return np.arange(len(groups)) - np.repeat(
        starts, np.diff(np.r_[starts, len(groups)])
    )
