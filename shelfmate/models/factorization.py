"""Alternating least squares (ALS) for a matrix with string ids and hot keys.

With one side's factors fixed, each id on the other side has a small linear system, the *normal
equations*, whose coefficients are sums over its entries. Users and books are partitioned into
blocks once. Each half-step is then one shuffle: a block solves for its ids and sends each block on
the other side one copy of the factors it needs. The order is precomputed, so ids are not sent.

An id with too many entries for one block is salted, and its partial sums are merged before solving,
so partitioning does not change the system being solved. MLlib's ALS would require 32-bit ids and
process all of an id's entries in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from shelfmate.functions.vectors import to_matrix, to_vectors
from shelfmate.limits import Limits
from shelfmate.models.least_squares import Loss, init_factors
from shelfmate.operators.axis import CELL_KEYS, ITEM, USER, Axis
from shelfmate.operators.bundles import (
    BLOCK,
    BUNDLE_SCHEMA,
    block_count,
    block_id_for,
    make_bundle_row,
    cogroup_by_block,
    map_blocks,
    run_starts,
)
from shelfmate.operators.skew import HotKeys, lookup_small
from shelfmate.sources.scratch import materialize

# A block holds this many tasks' worth of entries, and at most one vector per entry.
_TASKS_PER_BLOCK = 2
# Number of half-steps between checkpoints, which truncate the lineage.
_STEPS_PER_CHECKPOINT = 16
_BATCH_ROWS = 16_384
_SOLVED_SCHEMA = "is_user boolean, id string, factors array<float>, sums array<double>"


class _Block(NamedTuple):
    """A block's input tables. The first seven are materialized; the rest arrive by shuffle.

    An owner is an id that this block solves for. Its partners are the ids on the other side of
    its entries.

    Attributes:
        entries: each entry's ``owner`` index, partner index (``place``) and ``value``.
        routes: the ``target`` blocks that need each ``owner``.
        hot: the ``owner`` index and ``id`` of each salted id.
        hot_partners: the ``id`` of each hot partner. These have the highest partner indices.
        seeds: each partner's ``seed``.
        ids: each owner's ``id``.
        home: this block's id.
        letters: a message header per ``source`` block, with its vector count (``size``) and
            ``gram`` matrices.
        factors: the partners' flattened factor vectors, in message order.
        parts: the partial ``sums`` of each hot ``id`` on the other side, and whether this block
            is the first of their recipients (``is_first``).
        book_ids: the books whose final factors pass through this block.
        book_factors: the flattened factor vectors of those books.
    """

    entries: pa.Table | None = None
    routes: pa.Table | None = None
    hot: pa.Table | None = None
    hot_partners: pa.Table | None = None
    seeds: pa.Table | None = None
    ids: pa.Table | None = None
    home: pa.Table | None = None
    letters: pa.Table | None = None
    factors: pa.Table | None = None
    parts: pa.Table | None = None
    book_ids: pa.Table | None = None
    book_factors: pa.Table | None = None


class SparseMatrix:
    """Materialized, distinct ``(user_id, item_id, value)`` entries, partitioned for ALS."""

    def __init__(self, entries: DataFrame):
        spark = entries.sparkSession
        self._entries = entries = entries.select(*CELL_KEYS, "value").dropna(
            subset=CELL_KEYS
        )
        self._n_blocks = n_blocks = block_count(
            spark, entries.count(), _TASKS_PER_BLOCK
        )
        blocked_entries, self._has_parts = entries, {}
        for axis in (USER, ITEM):
            n_parts = ceil(count("*") / Limits.of(spark).task_rows).alias("n_parts")
            hot_keys = materialize(
                entries.groupBy(axis.column).agg(n_parts).where("n_parts > 1")
            )
            self._has_parts[axis] = not hot_keys.isEmpty()
            salt = lit(None).cast("long")
            if self._has_parts[axis]:
                blocked_entries = lookup_small(
                    blocked_entries, hot_keys, axis.column, "left"
                )
                salt = pmod(xxhash64(axis.other), "n_parts")
            block_id = block_id_for([axis.column, salt], n_blocks)
            block_columns = {
                f"{axis.column}_block": block_id,
                f"{axis.column}_is_hot": salt.isNotNull(),
            }
            blocked_entries = blocked_entries.withColumns(block_columns).drop("n_parts")
        self._layouts = {
            axis: _build_block_layouts(blocked_entries, axis, n_blocks)
            for axis in (USER, ITEM)
        }

    def factorize(
        self,
        rank: int,
        regularization: float,
        iterations: int,
        confidence: float | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Compute ``user_factors`` for each user and ``item_factors`` for each book.

        Regularization scales with each id's number of entries (Zhou et al., 2008). If
        ``confidence`` is set, missing entries count as 0 and observed ones get that much more weight.
        """
        return self.factorize_all([(rank, regularization)], iterations, confidence)

    def factorize_all(
        self,
        param_grid: Sequence[tuple[int, float]],
        iterations: int,
        confidence: float | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Run :meth:`factorize` for several ``(rank, regularization)`` pairs with shared shuffles.

        Each id's vector concatenates its factors in ``param_grid`` order.
        """
        if (
            min(regularization for _, regularization in param_grid) <= 0
            or iterations < 1
        ):
            raise ValueError("regularization and iterations must be positive")
        loss = Loss(tuple(param_grid), confidence)
        n_blocks = self._n_blocks
        gram, messages = self._first_gram(loss), None
        for step in range(2 * iterations - 1):
            is_last = step == 2 * iterations - 2
            blocks = self._stored((ITEM, USER)[step % 2], seeds=step == 0, ids=is_last)
            blocks = blocks if messages is None else blocks.union(messages)
            step_fn = partial(
                _run_half_step, loss, n_blocks, gram if step == 0 else None
            )
            messages = map_blocks(blocks, n_blocks, step_fn, BUNDLE_SCHEMA)
            messages = (
                messages
                if (step + 1) % _STEPS_PER_CHECKPOINT
                else materialize(messages)
            )
        blocks = self._stored(USER, seeds=False, ids=True).union(messages)
        step_fn = partial(_run_final_step, loss)
        solved = materialize(map_blocks(blocks, n_blocks, step_fn, _SOLVED_SCHEMA))
        users = solved.where("is_user AND factors IS NOT NULL").select("id", "factors")
        if self._has_parts[USER]:

            def solve_hot_user(partial_sums: pa.Table) -> pa.Table:
                ids, factors = loss.solve_parts(partial_sums)
                return pa.table({"id": ids, "factors": to_vectors(factors)})

            partial_sums = (
                solved.where(isnull("factors")).select("id", "sums").groupBy("id")
            )
            users = users.union(
                materialize(partial_sums.applyInArrow(solve_hot_user, users.schema))
            )
        books = solved.where("NOT is_user").select("id", "factors")
        return users.toDF("user_id", "user_factors"), books.toDF(
            "item_id", "item_factors"
        )

    def _stored(self, axis: Axis, **include: bool) -> DataFrame:
        """Return one side's blocks, with the tables that a half-step doesn't need set to null."""
        sides = (
            col("sides")[index] if include.get(name, True) else lit(None)
            for index, name in enumerate(_Block._fields)
        )
        return self._layouts[axis].select(BLOCK, array(*sides).alias("sides"))

    def _first_gram(self, loss: Loss) -> np.ndarray:
        """Compute :meth:`Loss.gram` over the initial factors of all users."""
        if loss.confidence is None:
            return loss.gram(np.zeros((0, loss.width)))

        def compute_partial_grams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                gram = loss.gram(init_factors(batch["seed"].to_numpy(), loss.ranks))
                yield pa.record_batch({"place": np.arange(len(gram)), "term": gram})

        seeds = self._entries.select("user_id").distinct().select(_seed("user_id"))
        terms = seeds.mapInArrow(compute_partial_grams, "place bigint, term double")
        totals = terms.groupBy("place").sum("term").collect()
        return np.array([total for _, total in sorted(totals)])


def join_users_and_books(
    cells: DataFrame, users: DataFrame, books: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``cells`` to ``users`` and ``books``, which must each have one row per id."""
    with_users = HotKeys(cells, "user_id").join(cells, users, how)
    return HotKeys(cells, "item_id").join(with_users, books, how)


def factor_product(rank: int, first: int = 0) -> Column:
    """Return the dot product of ``user_factors`` and ``item_factors`` over ``[first, first + rank)``.

    Unrolling it with ``get`` is several times faster than ``zip_with`` or bounds-checked indexing.
    """
    indices = range(first, first + rank)
    terms = (
        f"double(get(user_factors, {k})) * get(item_factors, {k})" for k in indices
    )
    return expr(" + ".join(terms))


def _seed(column: str) -> Column:
    return xxhash64(column).alias("seed")


def _build_block_layouts(
    blocked_entries: DataFrame, axis: Axis, n_blocks: int
) -> DataFrame:
    """Materialize one side's blocks. Only book blocks need their partners' initial factors."""
    rows = blocked_entries.select(
        col(f"{axis.column}_block").alias(BLOCK),
        col(f"{axis.column}_block").alias("home"),
        col(axis.column).alias("id"),
        col(f"{axis.column}_is_hot").alias("is_hot"),
        col(axis.other).alias("partner"),
        col(f"{axis.other}_block").alias("target"),
        col(f"{axis.other}_is_hot").alias("is_partner_hot"),
        col("value").cast("float"),
        *([_seed(axis.other)] if axis == ITEM else []),
    )
    return materialize(cogroup_by_block([rows], n_blocks, _index_block, BUNDLE_SCHEMA))


def _index_block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Assign local indices to a block's ids, and to its partners in the order their factors arrive."""
    owners, partners = (
        pc.rank(rows[name], tiebreaker="dense").to_numpy().astype(np.int64) - 1
        for name in ("id", "partner")
    )
    is_hot = rows["is_hot"].to_numpy()
    is_partner_hot = rows["is_partner_hot"].to_numpy()
    targets = rows["target"].to_numpy().astype(np.int64)
    n_rows = len(rows)
    partner_sort_keys = (
        np.where(is_partner_hot, targets.max() + 1, targets) * n_rows + partners
    )
    _, partner_rows, partner_indices = np.unique(
        partner_sort_keys, return_index=True, return_inverse=True
    )
    _, owner_rows = np.unique(owners, return_index=True)
    order = np.lexsort((partner_indices, owners))
    routes = np.unique((targets * n_rows + owners)[~is_hot])
    hot_owners = np.flatnonzero(is_hot[owner_rows])
    values = rows["value"].take(order)
    hot_partner_rows = partner_rows[is_partner_hot[partner_rows]]
    block = _Block(
        entries=pa.table(
            {"owner": owners[order], "place": partner_indices[order], "value": values}
        ),
        routes=pa.table({"target": routes // n_rows, "owner": routes % n_rows}),
        hot=pa.table(
            {"owner": hot_owners, "id": rows["id"].take(owner_rows[hot_owners])}
        ),
        hot_partners=pa.table({"id": rows["partner"].take(hot_partner_rows)}),
        seeds=(
            rows.select(["seed"]).take(partner_rows)
            if "seed" in rows.column_names
            else None
        ),
        ids=rows.select(["id"]).take(owner_rows),
        home=rows.select(["home"])[:1],
    )
    yield make_bundle_row(rows["home"][0].as_py(), *block)


def _run_half_step(
    loss: Loss, n_blocks: int, first_gram: np.ndarray | None, *sides: pa.Table | None
) -> Iterator[pa.RecordBatch]:
    """Solve and route a block's factors. Partial sums of hot ids are sent to every block."""
    block = _Block(*sides)
    if block.entries is None:
        return
    factors, is_solved, partial_sums = _solve(loss, block, first_gram)
    block_id = block.home["home"][0].as_py()
    gram = to_vectors(loss.gram(factors[is_solved])[None])
    targets, owners = (block.routes[name].to_numpy() for name in ("target", "owner"))
    bounds = np.searchsorted(targets, np.arange(n_blocks + 1))
    for target, (start, end) in enumerate(pairwise(bounds)):
        message = _Block(
            letters=pa.table(
                {"source": [block_id], "size": [end - start], "gram": gram}
            ),
            factors=_factors_to_table(factors[owners[start:end]]),
            parts=(
                partial_sums.append_column(
                    "is_first", [[target == 0] * len(partial_sums)]
                )
                if partial_sums
                else None
            ),
        )
        yield make_bundle_row(target, *message)
    if block.ids is not None:
        ids = block.ids.filter(is_solved)
        book_factors = _factors_to_table(factors[is_solved])
        yield make_bundle_row(
            block_id, *_Block(book_ids=ids, book_factors=book_factors)
        )


def _run_final_step(loss: Loss, *sides: pa.Table | None) -> Iterator[pa.RecordBatch]:
    """Emit the final factors as rows. For hot users, emit only this block's partial sums."""

    def build_batches(
        is_user: bool, ids: pa.ChunkedArray, name: str, vectors: pa.Array
    ) -> list:
        columns = {
            "is_user": np.full(len(ids), is_user),
            "id": ids,
            "factors": pa.nulls(len(ids), pa.list_(pa.float32())),
            "sums": pa.nulls(len(ids), pa.list_(pa.float64())),
        }
        columns[name] = vectors.cast(columns[name].type)
        return pa.table(columns).to_batches(_BATCH_ROWS)

    block = _Block(*sides)
    if block.book_ids is not None:
        factors = _vectors(block.book_factors, loss)
        yield from build_batches(
            False, block.book_ids["id"], "factors", to_vectors(factors)
        )
    if block.parts is not None and block.parts["is_first"][0].as_py():
        ids, factors = loss.solve_parts(block.parts)
        yield from build_batches(False, ids, "factors", to_vectors(factors))
    if block.entries is not None:
        factors, is_solved, partial_sums = _solve(loss, block, None)
        ids = block.ids["id"].filter(is_solved)
        yield from build_batches(True, ids, "factors", to_vectors(factors[is_solved]))
        yield from build_batches(True, partial_sums["id"], "sums", partial_sums["sums"])


def _solve(
    loss: Loss, block: _Block, first_gram: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return a block's factors, a mask of the solved ids, and partial sums for the hot ids."""
    if block.seeds is None:
        fixed_factors, gram = _assemble_partner_factors(loss, block)
    else:
        fixed_factors, gram = (
            init_factors(block.seeds["seed"].to_numpy(), loss.ranks),
            first_gram,
        )
    owners, partner_indices, values = (
        column.to_numpy() for column in block.entries.columns
    )
    bounds = np.r_[run_starts(owners), len(owners)]
    hot_owners = block.hot["owner"].to_numpy()
    is_solved = ~np.isin(np.arange(len(bounds) - 1), hot_owners)
    factors = np.zeros((len(is_solved), loss.width), np.float32)
    starts = bounds[:-1][is_solved]
    counts = np.diff(bounds)[is_solved]
    factors[is_solved] = loss.solve(
        fixed_factors, gram, partner_indices, values, starts, counts
    )
    runs = (slice(bounds[owner], bounds[owner + 1]) for owner in hot_owners)
    sums = [
        loss.sums(fixed_factors[partner_indices[run]], gram, values[run])
        for run in runs
    ]
    partial_sums = pa.table(
        {"id": block.hot["id"], "sums": pa.array(sums, pa.list_(pa.float64()))}
    )
    return factors, is_solved, partial_sums


def _assemble_partner_factors(
    loss: Loss, block: _Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partners' factors in index order, and the Gram matrices of their entire side."""
    sources, sizes = (block.letters[name].to_numpy() for name in ("source", "size"))
    order = np.argsort(sources)
    factors_by_message = np.split(_vectors(block.factors, loss), np.cumsum(sizes)[:-1])
    fixed_factors = [factors_by_message[index] for index in order]
    gram = to_matrix(block.letters["gram"])[order].sum(axis=0)
    if block.parts is not None:
        ids, factors = loss.solve_parts(block.parts)
        fixed_factors.append(
            factors[pc.index_in(block.hot_partners["id"], ids).to_numpy()]
        )
        gram = gram + loss.gram(factors)
    return np.concatenate(fixed_factors), gram


def _factors_to_table(factors: np.ndarray) -> pa.Table:
    return pa.table({"component": factors.ravel()})


def _vectors(components: pa.Table, loss: Loss) -> np.ndarray:
    return components["component"].to_numpy().reshape(-1, loss.width)
