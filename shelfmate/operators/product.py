"""Sparse matrix multiplication as a many-to-many join followed by an aggregation.

Similarities are ratings times ratings and scores are ratings times similarities, so this accounts
for nearly all of a recommender's compute. A *path* is one joined row. Paths far outnumber the rows
of either input, so they are not shuffled individually:

1. The right-side rows of each join key are packed into arrays of bounded length (*packs*).
2. The arrays are shuffled to the partition of the result row that needs them.
3. They are exploded and aggregated within that partition, with no further shuffle.

A skewed result row, with too many paths for one task, is instead aggregated across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
)

from shelfmate.concurrency import run_concurrently
from shelfmate.limits import Limits
from shelfmate.operators.cutoffs import Cutoff
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.skew import (
    ColumnNames,
    as_list,
    drop_keys,
    should_prefilter,
    keep_keys,
)
from shelfmate.operators.tiling import Tiles, cut_into_tiles
from shelfmate.operators.totals import counts, aggregate_by_key
from shelfmate.sources.scratch import materialize

# Predicate that selects the paths to keep. It receives the right-side row's values as a struct
# and can reference left-side columns directly.
PathFilter = Callable[[Column], Column]


@dataclass(frozen=True)
class EncodedJoin:
    """The tiled join of a matrix product, with an encoder (``codes``) for its row and column ids.

    The join key is not encoded, since it is only used to join whole packs.
    """

    measured: Tiles
    codes: IdEncoder

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        on: ColumnNames,
        row: str,
        column: str,
        encoder: IdEncoder | None = None,
    ) -> EncodedJoin:
        """Tile the join, concurrently building an encoder for ``row`` and ``column`` if none is given."""
        if encoder is not None:
            return cls(cut_into_tiles(left, right, on, are_stored=True), encoder)
        if should_prefilter(right, left):
            right = materialize(keep_keys(right, left.select(on)))
        results = run_concurrently(
            left.sparkSession,
            lambda: cut_into_tiles(left, right, on),
            lambda: IdEncoder.of({row: left, column: right}),
        )
        return cls(*results)

    def tiles(self) -> Tiles:
        """Return the tiles with encoded ids. The caller must decode the result rows it keeps."""
        left, right = map(self.codes.encode, (self.measured.left, self.measured.right))
        return replace(self.measured, left=left, right=right)


def sparse_product(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    *,
    row: ColumnNames,
    column: ColumnNames,
    aggregates: Sequence[Column],
    where: PathFilter | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on).where(where).groupBy(row, column).agg(*aggregates)`` at scale.

    ``row`` must name non-null columns of ``left``. The entries of a non-skewed row are colocated in
    one partition, so ranking or nesting them afterwards shuffles little or no data.
    """
    tiles = cut_into_tiles(left, right, on)
    return aggregate_paths(
        tiles, row=row, column=column, aggregates=aggregates, where=where
    )


def aggregate_paths(
    tiles: Tiles,
    *,
    row: ColumnNames,
    column: ColumnNames,
    aggregates: Sequence[Column],
    where: PathFilter | None = None,
    cutoff: Cutoff | None = None,
) -> DataFrame:
    """Compute :func:`sparse_product` from precomputed tiles.

    Without a ``where`` filter, ``cutoff`` allows pruning entries that can't be in their row's top N.
    """
    row = as_list(row)

    def aggregate(paths: DataFrame) -> DataFrame:
        return paths.groupBy(*row, *as_list(column)).agg(*aggregates)

    skewed_keys = find_skewed_rows(tiles, row)
    if skewed_keys is None:
        return aggregate(_paths_by_row(tiles, row, where, cutoff))
    regular_tiles = replace(tiles, left=drop_keys(tiles.left, skewed_keys))
    regular_paths = _paths_by_row(regular_tiles, row, where, cutoff)
    skewed_paths = paths_for_rows(tiles, skewed_keys)
    if where is not None:
        skewed_paths = skewed_paths.where(where(_payload(tiles)))
    return aggregate(regular_paths).unionByName(aggregate(skewed_paths))


def paths_for_rows(tiles: Tiles, row_keys: DataFrame) -> DataFrame:
    """Return the paths of the result rows in ``row_keys``, distributed across the cluster."""
    left = keep_keys(tiles.left, row_keys)
    return tiles.join_part(left, keep_keys(tiles.right, left.select(tiles.keys)))


def _payload(tiles: Tiles) -> Column:
    return struct(*(name for name in tiles.right.columns if name not in tiles.keys))


def _paths_by_row(
    tiles: Tiles, row: list[str], where: PathFilter | None, cutoff: Cutoff | None
) -> DataFrame:
    """Return the joined rows, filtered before the shuffle and partitioned by ``row``.

    Sorting the relatively few packs groups the paths by row, in runs of descending ids. This keeps
    the aggregation within the CPU cache and leaves ties presorted for a downstream ranking.

    An unfiltered pack is split into one array per column before the shuffle, which is about half the
    size of an array of structs. A filtered pack differs for every row, so splitting isn't worthwhile.
    """

    def join_and_repartition(packs: DataFrame) -> DataFrame:
        joined = tiles.place(tiles.left).join(packs.hint("merge"), tiles.keys)
        if where is not None:
            joined = joined.withColumn("_pack", F.filter("_pack", where))
        return joined.repartition(tiles.n_tasks, *row).sortWithinPartitions(*row)

    pack = sort_array(collect_list(_payload(tiles)), asc=False).alias("_pack")
    grouped = tiles.place(tiles.right).groupBy(tiles.keys)
    if where is not None:
        return join_and_repartition(grouped.agg(pack)).select(
            *tiles.left.columns, inline("_pack")
        )
    value_cols = tiles.right.drop(*tiles.keys).columns

    def join_columnar_packs(*extra_aggs: Column) -> DataFrame:
        array_cols = {name: col("_pack")[name] for name in value_cols}
        return join_and_repartition(
            grouped.agg(pack, *extra_aggs).withColumns(array_cols).drop("_pack")
        )

    def explode_packs(packs: DataFrame) -> DataFrame:
        exploded = packs.select(
            "*", posexplode(value_cols[0]).alias("_place", "_first")
        )
        return exploded.withColumns(
            {name: col(name)[col("_place")] for name in value_cols}
        )

    if cutoff is not None and cutoff.pays(tiles):
        with_cutoff = cutoff.mark(
            join_columnar_packs(cutoff.pack_figure()), row, tiles.keys
        )
        paths = explode_packs(with_cutoff).where(cutoff.admits())
    else:
        paths = explode_packs(join_columnar_packs())
    return paths.select(*tiles.left.columns, *value_cols)


def find_skewed_rows(tiles: Tiles, row: list[str]) -> DataFrame | None:
    """Return the keys of result rows with too many paths for one task, or None if there are none.

    Two cheap upper bounds are checked before counting the paths per row.
    """
    limit = Limits.of(tiles.left.sparkSession).hot_key_rows
    if tiles.used_right <= limit:
        return None
    max_left_count = (
        counts(tiles.left, row, "_n", tiles.left_rows).agg(F.max("_n")).first()[0]
    )
    if max_left_count * tiles.longest_right <= limit:
        return None
    path_counts = aggregate_by_key(
        tiles.widths(row), row, {"_width": "sum"}, tiles.left_rows
    )
    skewed_keys = materialize(path_counts.where(col("_width") > limit).select(row))
    return None if skewed_keys.isEmpty() else skewed_keys
