"""Full production rebuild of the published recommendations, resumable at each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmate.models.coded import EncodedNeighborModel
from shelfmate.models.neighbors import NeighborModel
from shelfmate.operators.axis import ITEM
from shelfmate.operators.dictionary import IdEncoder
from shelfmate.operators.matrix import CELL_SCHEMA, to_cells
from shelfmate.operators.packed_cosine import encoded_cosine
from shelfmate.operators.scoring import ENTRY_SCHEMA, LIST_LENGTH
from shelfmate.operators.similarity import SIMILARITY_SCHEMA, filter_similarity
from shelfmate.sources.scratch import scratch_scope
from shelfmate.sources.versioned import VersionedTable


class RebuildJob:
    """Versioned builds of the item-based model and its recommendations of unrated books.

    A build writes its rating matrix cells, similarities and recommendation lists in that order,
    under one directory, and each stage reads the previous stage's output. Committing the lists
    publishes the build; until then, consumers see the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.cells = VersionedTable(spark, f"{path}/cells", CELL_SCHEMA)
        self.similarity = VersionedTable(spark, f"{path}/similarity", SIMILARITY_SCHEMA)
        self.lists = VersionedTable(spark, f"{path}/lists", ENTRY_SCHEMA)

    def run(self, ratings: DataFrame, build: int, n: int = LIST_LENGTH) -> None:
        """Build and publish version ``build``, which must be increasing (e.g. the date 20250303).

        Rerunning an interrupted build with the same number skips the completed stages.
        """
        if self.lists.version >= build:
            return
        self.cells.replace(build, to_cells(ratings))
        cells = self.cells.read(as_of=build)
        with scratch_scope(self._spark):
            encoder = IdEncoder.of_cells(cells)
            if self.similarity.version < build:
                similarities = encoded_cosine(cells, ITEM, encoder)
                self.similarity.replace(build, filter_similarity(similarities))
            model = EncodedNeighborModel.encoded(self._model(build), encoder)
            self.lists.replace(build, model.recommend(n, exclude_seen=True))

    def published_lists(self) -> DataFrame:
        """Return the recommendation lists from the latest completed build."""
        return self.lists.read()

    def published_model(self) -> NeighborModel:
        """Return the model from the latest published build, for serving by the streaming jobs."""
        build = self.lists.version
        if build < 0:
            raise FileNotFoundError(f"no build has been published in {self._path}")
        return self._model(build)

    def _model(self, build: int) -> NeighborModel:
        return NeighborModel(ITEM, self.cells.read(build), self.similarity.read(build))
