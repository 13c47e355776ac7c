"""An all-pairs neighbour model that is built, stored and scored on dictionary-encoded ids.

Pairs far outnumber ratings, and paths far outnumber pairs, so ids are encoded once, in the ratings,
and decoded only in the final results. Scoring never joins pairs to a dictionary.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmate.concurrency import run_concurrently
from shelfmate.models.neighbors import NeighborModel
from shelfmate.models.recommender import Recommender
from shelfmate.operators.axis import CELL_KEYS, Axis
from shelfmate.operators.block_product import is_large
from shelfmate.operators.bundles import bundled_lookup, pays_to_bundle
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.packed_cosine import packed_cosine
from shelfmate.operators.pairs import PAIR, aggregate_pair_tiles, recoded_pair_tiles
from shelfmate.operators.product import EncodedJoin
from shelfmate.operators.scoring import LIST_LENGTH, top_scores
from shelfmate.operators.similarity import filter_similarity, moment_sums, to_similarity
from shelfmate.operators.skew import keep_keys
from shelfmate.operators.tiling import Tiles
from shelfmate.sources.scratch import materialize


@dataclass(frozen=True)
class _SymmetricPairsModel(NeighborModel):
    """A model whose ``pairs`` are one half of the materialized symmetric table ``both_ways``."""

    both_ways: DataFrame

    @property
    def edges(self) -> DataFrame:
        return self.both_ways.withColumnsRenamed({"a": "src", "b": "dst"})


@dataclass(frozen=True)
class EncodedNeighborModel(Recommender):
    """A recommender that accepts and returns string ids but uses their ``codes`` internally.

    Attributes:
        coded: the same cells and all neighbour pairs, with encoded ids.
    """

    coded: NeighborModel

    @classmethod
    def from_tiles(
        cls, cells: DataFrame, axis: Axis, tiles: Tiles, encoder: IdEncoder
    ) -> EncodedNeighborModel:
        """Fit similarities from materialized cells, their sized self-join and their id encoder.

        Large pair tables are stored in both directions. This co-locates each id's edges, so they
        can be counted locally and shuffled compactly.
        """
        if is_large(tiles):
            encoded_cells = encoder.store(cells)
            cosines = packed_cosine(
                recoded_pair_tiles(tiles, encoded_cells, axis), both_ways=True
            )
            edges = materialize(filter_similarity(cosines))
            model = _SymmetricPairsModel(
                axis, encoded_cells, edges.where(col("a") < col("b")), edges
            )
            return cls(axis, cells, model, codes=encoder)

        def compute_neighbors() -> DataFrame:
            join = EncodedJoin(
                tiles, encoder.only(axis.column).also_for(PAIR, axis.column)
            )
            moments = aggregate_pair_tiles(join.tiles(), moment_sums())
            return materialize(filter_similarity(to_similarity(moments)))

        encoded_tables = run_concurrently(
            cells.sparkSession, lambda: encoder.store(cells), compute_neighbors
        )
        return cls(axis, cells, NeighborModel(axis, *encoded_tables), codes=encoder)

    @classmethod
    def encoded(cls, model: NeighborModel, encoder: IdEncoder) -> EncodedNeighborModel:
        """Encode ``model`` with an encoder for the ids in its cells. Inverse of :meth:`decoded`."""
        encoded_tables = run_concurrently(
            model.cells.sparkSession,
            lambda: encoder.store(model.cells),
            lambda: encoder.also_for(PAIR, model.axis.column).store(model.pairs),
        )
        return cls(
            model.axis,
            model.cells,
            NeighborModel(model.axis, *encoded_tables),
            codes=encoder,
        )

    def decoded(self) -> NeighborModel:
        """Return the equivalent model with string ids in its pair table."""
        pairs = self.codes.also_for(PAIR, self.axis.column).decode(self.coded.pairs)
        return NeighborModel(
            self.axis, self.cells, materialize(pairs), codes=self.codes
        )

    def with_own_ids(self) -> Recommender:
        return replace(self.coded, codes=IdEncoder({}))

    def recommend_from(
        self,
        cells: DataFrame,
        n: int,
        exclude_seen: bool = False,
        group_column: str | None = None,
    ) -> DataFrame:
        """Return the top ``n`` recommendations based on ``cells``.

        Cells other than the model's own may contain unseen profile ids, so those stay unencoded.
        """
        if cells is self.cells:
            return self._lists(
                self.coded.cells, self.codes, n, exclude_seen, group_column
            )
        encoder = self.codes.only(self.axis.column)
        return self._lists(encoder.store(cells), encoder, n, exclude_seen, group_column)

    def recommend_for(
        self, targets: DataFrame, n: int = LIST_LENGTH, exclude_seen: bool = False
    ) -> DataFrame:
        profile_key = self.axis.other
        if pays_to_bundle(self.coded.cells) and targets.select(profile_key).dtypes == [
            (profile_key, "string")
        ]:
            encoded_targets = self.codes.store(
                materialize(targets.select(profile_key).distinct())
            )
            profiles = materialize(
                bundled_lookup(
                    self.coded.cells, encoded_targets, profile_key, "left_semi"
                )
            )
        else:
            profiles = self.codes.store(
                keep_keys(self.cells, targets.select(profile_key))
            )
        return self._lists(profiles, self.codes, n, exclude_seen, None)

    def predict(self, targets: DataFrame) -> DataFrame:
        return self.codes.decode(
            self.coded.predict(self.codes.store(targets.select(CELL_KEYS)))
        )

    def sources(self, targets: DataFrame) -> DataFrame:
        sources = self.coded.sources(self.codes.store(targets)).drop(*PAIR)
        return self.codes.also_for(["src"], self.axis.column).decode(sources)

    def _lists(
        self,
        cells: DataFrame,
        encoder: IdEncoder,
        n: int,
        exclude_seen: bool,
        group_column: str | None,
    ) -> DataFrame:
        recommendations = top_scores(
            cells,
            self.coded.edges,
            self.axis,
            n,
            group_column,
            exclude_seen,
            IdEncoder({}),
        )
        return encoder.decode(
            recommendations, encoder.most_entries(group_column or self.axis.other, n)
        )
