"""Exact scoring on skewed data, where a few profiles are too large to self-join.

On the user axis, a best-seller with a million raters produces half a trillion neighbour pairs.
However, two users who share *only* that book have the cosine ``f(a) * f(b)``, where a user's
*factor* ``f`` depends only on their own ratings of it. These implied pairs need not be stored.
They are replaced by a virtual node, a *relay*, which sums each book's ratings weighted by ``f(a)``
and propagates the sum along edges weighted by ``f(b)``.

Each such hot key, a *hub*, has its own relays. Only pairs that share a non-hub book or at least two
hubs are stored, each as a correction: its true edge minus the relays' contribution. On the item
axis, users and books swap roles.

Subtracting a large term can cause catastrophic cancellation. Each score therefore also tracks the
sum of its terms' magnitudes, and the few scores that are small by comparison are recomputed
without relays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    isnan,
    lit,
    map_from_entries,
    map_keys,
    signum,
    split,
    struct,
    when,
    zeroifnull,
)

from shelfmate.functions.numbers import ratio_or_zero, rounded
from shelfmate.models.neighbors import NeighborModel
from shelfmate.models.recommender import Recommender
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.pairs import (
    PAIR,
    aggregate_pairs,
    to_bidirectional_edges,
    largest_groups,
    lookup_paths,
    pairs_in_two_hubs,
)
from shelfmate.operators.ranking import descending, top_per_group
from shelfmate.operators.scoring import (
    build_paths,
    score_sums,
    score_terms,
    seen_markers,
    top_n,
    weighted_mean,
)
from shelfmate.operators.similarity import (
    cosine_from_moments,
    filter_similarity,
    hub_factor,
    moment_sums,
    moment_terms,
)
from shelfmate.operators.skew import HotKeys, drop_keys, keep_keys, lookup
from shelfmate.operators.tiling import tiled_join
from shelfmate.sources.scratch import materialize, materialize_all

# Factors of opposite sign give a negative cosine and so no edge. Each sign has its own relay.
_SIGNS = [-1.0, 0.0, 1.0]
# Members of one hub and members of several use separate relays. Single-hub candidates are disjoint
# across hubs, so a top-N query needs only the highest-ranked ones from each hub.
_SOLE, _SHARED = "sole", "shared"
# Maximum ratio of the terms' magnitudes to their sum. At 100, two digits of precision are lost.
_MAX_CANCELLATION = 100


@dataclass(frozen=True)
class LazyNeighborModel(Recommender):
    """A recommender that avoids materializing the pairs within the largest profiles (hubs).

    Attributes:
        hubs: the cells of the hub profiles.
        corrections: for each pair ``a < b`` that shares a non-hub profile or several hubs, its true
            edge minus the implied edges, and its true ``cosine``.
    """

    hubs: DataFrame
    corrections: DataFrame

    @classmethod
    def from_cells(
        cls, cells: DataFrame, axis: Axis, hub_keys: DataFrame | None = None
    ) -> LazyNeighborModel:
        """Fit similarities on materialized cells without self-joining the ``hub_keys`` profiles.

        By default, the largest profile is the only hub.
        """
        hub_keys = largest_groups(cells, axis, 1) if hub_keys is None else hub_keys
        hubs, non_hub_moments = materialize_all(
            keep_keys(cells, hub_keys),
            aggregate_pairs(drop_keys(cells, hub_keys), axis, moment_sums()),
        )
        pairs = materialize(
            non_hub_moments.select(PAIR).union(pairs_in_two_hubs(hubs, axis)).distinct()
        )
        terms = {
            **moment_terms(),
            **_link(hub_factor("_a") * hub_factor("_b")),
            "n_hubs": lit(1),
        }
        sums = (
            lookup_paths(pairs, hubs, axis)
            .select(*PAIR, *(term.alias(name) for name, term in terms.items()))
            .unionByName(non_hub_moments, allowMissingColumns=True)
            .groupBy(PAIR)
            .agg(*(zeroifnull(F.sum(name)).alias(name) for name in terms))
            .withColumn("cosine", cosine_from_moments())
        )
        deltas = {name: term - col(name) for name, term in _link(col("cosine")).items()}
        has_delta = (
            (col("similarity") != 0) | (col("links") != 0) | (col("weighty") != 0)
        )
        corrections = sums.withColumns(deltas).where(has_delta | (col("n_hubs") > 1))
        return cls(
            axis, cells, hubs, materialize(corrections.select(*PAIR, *deltas, "cosine"))
        )

    @classmethod
    def without_hubs(cls, model: NeighborModel) -> LazyNeighborModel:
        """Convert a fully materialized model to an equivalent lazy model with no hubs."""
        edge_columns = (
            term.alias(name) for name, term in _link(col("similarity")).items()
        )
        corrections = model.pairs.select(
            *PAIR, *edge_columns, col("similarity").alias("cosine")
        )
        return cls(
            model.axis,
            model.cells,
            model.cells.limit(0),
            corrections,
            codes=model.codes,
        )

    def operands(self, cells: DataFrame, mark_seen: bool = False) -> list[DataFrame]:
        """Materialize the ratings and edges that are joined on ``src`` and summed into scores."""
        edges = self._linked()
        if mark_seen:
            markers = seen_markers(cells, self.axis).withColumn(
                "src", direct_src("src")
            )
            edges = edges.unionByName(markers, allowMissingColumns=True)
        return materialize_all(self._rated(cells), edges)

    def recommend_from(
        self,
        cells: DataFrame,
        n: int,
        exclude_seen: bool = False,
        per: str | None = None,
    ) -> DataFrame:
        per = per or self.axis.other
        ratings, edges = self.operands(cells, exclude_seen)
        sums, encoder = score_sums(
            ratings,
            edges,
            self.axis,
            per,
            n,
            path_terms(),
            _sole_hub(),
            self._codes_for(cells),
        )
        (candidate_column,) = set(CELL_KEYS) - {per}
        score = rounded(col("score"))
        # Rank each numerically unstable score in its own group, so it is kept and displaces none.
        scores = _scores(sums.where(col("seen") == 0)).withColumns(
            {"score": score, "apart": when(col("is_doubtful"), col(candidate_column))}
        )
        candidates = top_per_group(
            scores, [per, "apart"], descending("score", candidate_column), n
        )
        corrected = self.settled(encoder.decode(candidates.drop("apart")), cells)
        return top_n(corrected.withColumn("score", score), per, n)

    def predict(self, requested: DataFrame) -> DataFrame:
        """Score the requested cells, joining to ratings first or, for hubs, to edges first."""
        ratings, edges = self.operands(self.cells)
        profile_key = self.axis.other
        requested = requested.select(CELL_KEYS)
        hub_keys = self.hubs.select(profile_key)
        non_hub_paths = materialize(
            tiled_join(drop_keys(requested, hub_keys), ratings, profile_key)
        )
        hub_edges = lookup(edges, keep_keys(requested, hub_keys), self.axis.column)
        hub_ratings = keep_keys(ratings, hub_keys).withColumnRenamed(profile_key, "hub")
        hub_paths = HotKeys(edges, "src").join(hub_edges, hub_ratings)
        paths = lookup(non_hub_paths, edges, ["src", self.axis.column]).unionByName(
            hub_paths.where(col("hub") == col(profile_key)).drop("hub")
        )
        sums = (F.sum(term).alias(name) for name, term in path_terms().items())
        return self.settled(_scores(paths.groupBy(CELL_KEYS).agg(*sums)), self.cells)

    def sources(self, requested: DataFrame) -> DataFrame:
        return self._sources_in(self.cells, requested)

    def _sources_in(self, cells: DataFrame, requested: DataFrame) -> DataFrame:
        """Join each path to its pair's stored cosine, falling back to the hub-implied cosine."""
        paths = materialize(build_paths(requested, cells, self.axis))
        joined = lookup(paths, self.corrections.select(*PAIR, "cosine"), PAIR, "left")
        factor_by_hub = map_from_entries(
            collect_list(struct(self.axis.other, hub_factor()))
        )
        factors = self.hubs.groupBy(self.axis.column).agg(factor_by_hub)
        for side in PAIR:
            joined = HotKeys(paths, side).join(
                joined, factors.toDF(side, f"hubs_{side}"), "left"
            )
        hub = get(array_intersect(map_keys("hubs_a"), map_keys("hubs_b")), 0)
        similarity = coalesce("cosine", col("hubs_a")[hub] * col("hubs_b")[hub])
        return filter_similarity(
            joined.select(*paths.columns, similarity.alias("similarity"))
        )

    def settled(self, scores: DataFrame, cells: DataFrame) -> DataFrame:
        """Return the scores, recomputing numerically unstable ones from their source ratings."""
        scores = materialize(scores.select(*CELL_KEYS, "score", "is_doubtful"))
        stable = scores.where(~col("is_doubtful")).drop("is_doubtful")
        unstable = scores.where("is_doubtful").select(CELL_KEYS)
        if unstable.isEmpty():
            return stable
        sources = self._sources_in(cells, unstable)
        return stable.union(
            sources.groupBy(CELL_KEYS).agg(weighted_mean(col("similarity")))
        )

    def _rated(self, cells: DataFrame) -> DataFrame:
        """Union the cells with each relay's weighted sums; ``sources`` counts the cells summed."""
        profile_key = self.axis.other
        column = self.axis.column
        abs_factor = F.abs("factor")
        members = self.hubs.select(
            column, col(profile_key).alias("hub"), hub_factor().alias("factor")
        )
        weighted_sums = [
            F.sum(abs_factor * col(name)).alias(name) for name in ("n", "total")
        ]
        relay_ratings = (
            lookup(cells, members, column)
            .groupBy(profile_key, "hub", signum("factor").alias("sign"))
            .agg(*weighted_sums, count("*").alias("sources"))
            .withColumn("kind", explode(lit([_SOLE, _SHARED])))
            .select(profile_key, _relay_src("hub"), "n", "total", "sources")
        )
        return relay_ratings.union(
            cells.select(profile_key, direct_src(column), "n", "total", lit(1))
        )

    def _linked(self) -> DataFrame:
        """Union correction edges, relay edges and self-loops that cancel relayed self-pairs."""
        profile_key = self.axis.other
        column = self.axis.column
        self_loop_terms = (
            -F.sum(term) for term in _link(hub_factor() * hub_factor()).values()
        )
        self_loops = self.hubs.groupBy(col(column).alias("src"), column).agg(
            *self_loop_terms
        )
        correction_edges = to_bidirectional_edges(self.corrections.drop("cosine"))
        direct_edges = correction_edges.union(self_loops).withColumn(
            "src", direct_src("src")
        )
        has_single_hub = count("*").over(Window.partitionBy(column)) == 1
        edge_columns = _link(col("sign") * hub_factor())
        relay_edges = (
            self.hubs.withColumn("kind", when(has_single_hub, _SOLE).otherwise(_SHARED))
            .withColumn("sign", explode(lit(_SIGNS)))
            .withColumns(edge_columns)
            .select(_relay_src(profile_key), column, *edge_columns)
        )
        return direct_edges.union(
            relay_edges.where(col("links") > 0)
        ).withColumnRenamed("dst", column)


def _link(similarity: Column) -> dict[str, Column]:
    """Build the columns of an edge, which are all 0 if its similarity is null, NaN or negative.

    Weights that cancel leave floating-point error, so edges are also counted exactly: ``links``
    counts all of them and ``weighty`` counts those with a positive weight.
    """
    weight = when((similarity >= 0) & ~isnan(similarity), similarity)
    return {
        "similarity": zeroifnull(weight),
        "links": zeroifnull((weight >= 0).cast("int")),
        "weighty": zeroifnull((weight > 0).cast("int")),
    }


def path_terms(suffix: str = "") -> dict[str, Column]:
    """Return a path's score terms, with ``suffix`` on all input and output column names."""
    terms, n_sources = score_terms(suffix), col(f"sources{suffix}")
    terms |= {name: col(name + suffix) * n_sources for name in ("links", "weighty")}
    terms |= {f"{name}_size": F.abs(terms[name]) for name in ("weighted", "weight")}
    return {name + suffix: term for name, term in terms.items()}


def score_from_sums(suffix: str = "") -> tuple[Column, Column]:
    """Return the score (null if there are no edges) and a flag for catastrophic cancellation."""
    sums = {name: col(name + suffix) for name in path_terms()}
    weighted = sums["weighted"]
    weight = sums["weight"]
    has_weight = sums["weighty"] > 0
    score = when(has_weight, ratio_or_zero(weighted, weight)).when(
        sums["links"] > 0, 0.0
    )
    lost_precision = (sums["weight_size"] > _MAX_CANCELLATION * weight) | (
        sums["weighted_size"] > _MAX_CANCELLATION * greatest(F.abs(weighted), weight)
    )
    return score, has_weight.eqNullSafe(True) & (lost_precision | isnan(score))


def direct_src(column: str) -> Column:
    """Build the ``src`` join key for a real id, as opposed to a relay."""
    return concat(lit("id:"), column)


def main_relay_src(hub_column: str) -> Column:
    """Build the ``src`` key of the single-hub, positive-sign relay, which covers most members."""
    return _relay_name(lit(_SOLE), lit(1), hub_column)


def _scores(sums: DataFrame) -> DataFrame:
    score, is_unstable = score_from_sums()
    reachable = sums.where(col("links") > 0)
    return reachable.select(
        *CELL_KEYS, score.alias("score"), is_unstable.alias("is_doubtful")
    )


def _relay_src(hub_column: str) -> Column:
    """Build the ``src`` key of a hub's relay from the ``kind`` and ``sign`` columns."""
    return _relay_name(col("kind"), col("sign").try_cast("int"), hub_column).alias(
        "src"
    )


def _relay_name(kind: Column, sign: Column, hub_column: str) -> Column:
    return concat(lit("relay:"), kind, lit(":"), sign, lit(":"), hub_column)


def _sole_hub() -> Column:
    """Parse the hub id from ``src`` if it is a relay for single-hub members, else return null."""
    return when(col("src").startswith(f"relay:{_SOLE}:"), get(split("src", ":", 4), 3))
