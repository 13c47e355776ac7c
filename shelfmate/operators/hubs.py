"""Exact top-n pruning for sparse matrix products dominated by hubs (high-degree join keys).

A book rated by a third of all users is a neighbour of nearly every book. Expanding it for each
of those users costs O(users * books), although only ``n`` entries per user are kept. However,
entries reachable *only* through the hub have the same relative order for every user. It is
therefore enough to evaluate two parts of the hub's adjacency list:

* the entries that the user also reaches through another path, and
* a prefix of the list, long enough to contain ``n`` additional entries.

Every pruned entry ranks below those ``n``, so pruning does not change the result. This also holds
for multiple hubs per user, provided that their adjacency lists are disjoint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    ifnull,
    lit,
    log2,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from shelfmate.concurrency import run_concurrently
from shelfmate.operators.block_product import is_large
from shelfmate.operators.cutoffs import Cutoff
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.product import EncodedJoin, aggregate_paths
from shelfmate.operators.ranking import rank_all
from shelfmate.operators.shortlists import TopNSelector
from shelfmate.operators.skew import keep_keys, lookup, lookup_small
from shelfmate.operators.tiling import Tiles, cut_into_tiles
from shelfmate.sources.scratch import materialize, materialize_all

# Prune only if it reduces the path count by this factor, both per row and overall.
_MIN_SAVING = 2

_HEAD = "_head"
_WHOLE_LIST = 0


@dataclass(frozen=True)
class RankedProduct:
    """A sparse matrix product where only the top entries of each row are needed.

    Attributes:
        on: the join key shared by both operands.
        row: the left operand's other key column.
        column: the right operand's other key column.
        terms: expressions to sum over an entry's paths, keyed by output column name.
        solo_orders: the possible sort orders of right-hand rows for entries reached by a single
            path through the same join key. Each ends with ``column`` as a tie-breaker.
        family: a low-cardinality expression over ``on``, such that adjacency lists with different
            values are disjoint. It is null for lists where this is not known.
        kind: a low-cardinality expression over right-hand rows, used when ``solo_orders`` hold
            only among rows with the same value. Prefixes are then computed per value.
        cutoff: prunes the paths of weighted means when no hub dominates.
    """

    on: str
    row: str
    column: str
    terms: Mapping[str, Column]
    solo_orders: Sequence[Sequence[Column]]
    family: Column | None = None
    kind: Column | None = None
    cutoff: Cutoff | None = None

    def sums(
        self,
        left: DataFrame,
        right: DataFrame,
        n: int,
        encoder: IdEncoder | None = None,
    ) -> tuple[DataFrame, IdEncoder]:
        """Return complete sums for at least the top ``n`` entries per row, and their id encoder."""
        join = EncodedJoin.of(left, right, self.on, self.row, self.column, encoder)
        sums = self._shortcut(join, left, right, n)
        if sums is None:
            sums = self._sum_paths(join.tiles(), cutoff=self.cutoff)
        return sums, join.codes

    def lists(
        self,
        left: DataFrame,
        right: DataFrame,
        selector: TopNSelector,
        rank_fn: Callable[[DataFrame], DataFrame],
        encoder: IdEncoder | None = None,
    ) -> DataFrame:
        """Build top-n lists from the sums with ``rank_fn``, or ``selector`` for large products."""
        join = EncodedJoin.of(left, right, self.on, self.row, self.column, encoder)
        sums = self._shortcut(join, left, right, selector.n)
        if sums is not None:
            return join.codes.decode(rank_fn(sums))
        is_encoded = self.column in join.codes.dictionaries
        if is_large(join.measured) and (
            is_encoded or dict(right.dtypes)[self.column] == "bigint"
        ):
            # Row ids are compared only once per pack, so encoding them costs more than it saves.
            column_encoder = (
                join.codes.only(self.column) if is_encoded else IdEncoder({})
            )
            return column_encoder.decode(
                selector.of(replace(join, codes=column_encoder).tiles())
            )
        return join.codes.decode(
            rank_fn(self._sum_paths(join.tiles(), cutoff=self.cutoff))
        )

    def _shortcut(
        self, join: EncodedJoin, left: DataFrame, right: DataFrame, n: int
    ) -> DataFrame | None:
        """Compute the sums with hub pruning, or return None if too few paths would be pruned."""
        if join.measured.hubs_dominate:
            anchors = materialize(self._anchors(left, right, n))
            pruned_paths = anchors.agg(
                F.sum((col("_length") - col(_HEAD)).cast("double"))
            ).first()
            if (pruned_paths[0] or 0) > join.measured.total_rows * (
                1 - 1 / _MIN_SAVING
            ):
                return self._sums_around_hubs(
                    *map(join.codes.encode, (left, right, anchors))
                )
        return None

    def _sums_around_hubs(
        self, left: DataFrame, right: DataFrame, anchors: DataFrame
    ) -> DataFrame:
        """Compute sums, joining anchors to hub list prefixes and all other links to full lists."""
        link_key = [self.row, self.on]
        links = lookup_small(left, anchors.select(*link_key, _HEAD), link_key, "left")
        links, hub_lists = materialize_all(
            links.fillna({_HEAD: _WHOLE_LIST}),
            keep_keys(right, anchors.select(self.on)),
        )
        prefix_jobs = (
            partial(self._heads, anchors, hub_lists, order)
            for order in self.solo_orders
        )
        full_lists = right.withColumn(_HEAD, lit(_WHOLE_LIST).cast("long"))
        lists = reduce(
            DataFrame.unionByName,
            run_concurrently(left.sparkSession, *prefix_jobs),
            full_lists,
        )
        tiles = cut_into_tiles(links, lists, [self.on, _HEAD])

        # Prefixes only generate candidates. Hub terms are added uniformly to all candidates below.
        partial_sums = materialize(
            self._sum_paths(tiles, counts=col(_HEAD) == _WHOLE_LIST)
        )
        entries = partial_sums.select(
            self.row, self.column, struct(*self.terms).alias("_sums")
        )
        anchored = self._with_anchor(entries, anchors.select(left.columns), hub_lists)
        flagged_hubs = hub_lists.withColumn("_on_hub", lit(True))
        joined = lookup_small(anchored, flagged_hubs, [self.on, self.column], "left")

        def add_hub_term(name: str) -> Column:
            hub_term = when(col("_on_hub"), self.terms[name])
            return (zeroifnull(col("_sums")[name]) + zeroifnull(hub_term)).alias(name)

        return joined.select(self.row, self.column, *map(add_hub_term, self.terms))

    def _with_anchor(
        self, entries: DataFrame, anchors: DataFrame, hub_lists: DataFrame
    ) -> DataFrame:
        """Left join each entry to the only anchor in its row whose hub list can contain it.

        A row's anchors have distinct families, and an entry belongs to at most one family. The
        join therefore produces no duplicates and needs no further aggregation.
        """
        if self.family is None:
            return lookup_small(entries, anchors, self.row, "left")
        family = concat(lit("="), self.family).alias("_family")
        link = struct(*anchors.drop(self.row).columns)
        links_by_family = map_from_entries(
            collect_list(struct(ifnull(family, lit("")), link))
        )
        families, row_anchors = materialize_all(
            hub_lists.select(self.column, family).dropna().distinct(),
            anchors.groupBy(self.row).agg(links_by_family.alias("_links")),
        )
        with_family = lookup_small(entries, families, self.column, "left")
        matching_link = coalesce(col("_links")[col("_family")], col("_links")[""])
        with_anchors = lookup_small(with_family, row_anchors, self.row, "left")
        return with_anchors.withColumn("_link", matching_link).select(
            *entries.columns, "_link.*"
        )

    def _sum_paths(
        self, tiles: Tiles, counts: Column | None = None, cutoff: Cutoff | None = None
    ) -> DataFrame:
        sum_exprs = [
            F.sum(term if counts is None else when(counts, term)).alias(name)
            for name, term in self.terms.items()
        ]
        return aggregate_paths(
            tiles, row=self.row, column=self.column, aggregates=sum_exprs, cutoff=cutoff
        )

    def _anchors(self, left: DataFrame, right: DataFrame, n: int) -> DataFrame:
        """Select each row's anchors and the prefix length they require.

        An anchor is a link to one of the row's longest adjacency lists that is worth pruning. A
        row gets one anchor per family if its longest list has a family, and otherwise only that
        link. Prefix lengths are rounded up to powers of two so that many rows share a few prefixes.
        """
        lengths = right.groupBy(self.on).agg(count("*").alias("_length"))
        longest = F.max(struct("_length", self.on, *left.drop(self.on).columns))
        family = lit(None).cast("string") if self.family is None else self.family
        length = col("link._length")
        has_family = col("_family").isNotNull()
        row_window = Window.partitionBy(self.row)
        longest_in_row = F.max(struct(length, has_family.alias("has_family"))).over(
            row_window
        )
        other_paths = col("_paths") - when(col("_is_anchor"), length).otherwise(0)
        min_prefix_length = F.sum(other_paths).over(row_window) + n
        return (
            lookup(left, lengths, self.on)
            .groupBy(self.row, family.alias("_family"))
            .agg(longest.alias("link"), F.sum("_length").alias("_paths"))
            .withColumn("_is_anchor", has_family == longest_in_row["has_family"])
            .withColumn(
                _HEAD, F.pow(2, floor(log2(min_prefix_length)) + 1).cast("long")
            )
            .where(col("_is_anchor") & (length > _MIN_SAVING * col(_HEAD)))
            .select("link.*", _HEAD)
        )

    def _heads(
        self, anchors: DataFrame, hub_lists: DataFrame, order: Sequence[Column]
    ) -> DataFrame:
        """Return a prefix of each hub's list, ranked by ``order``, for every requested length."""
        group_keys = [self.on, "_kind"]
        with_kind = hub_lists.withColumn(
            "_kind", lit(0) if self.kind is None else self.kind
        )
        ranked = rank_all(with_kind, [*group_keys, *order], "_place")
        group_starts = ranked.groupBy(group_keys).agg(F.min("_place").alias("_start"))
        prefix_ranges = materialize(
            anchors.select(self.on, _HEAD).distinct().join(group_starts, self.on)
        )
        return materialize(
            lookup_small(ranked, prefix_ranges, group_keys)
            .where(col("_place") < col("_start") + col(_HEAD))
            .select(*hub_lists.columns, _HEAD)
        )
