"""Purge closed accounts from the stored ratings and item similarities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from shelfmate.operators.axis import ITEM
from shelfmate.operators.matrix import to_cells
from shelfmate.operators.pairs import PAIR
from shelfmate.operators.similarity import SIMILARITY_SCHEMA, cosine
from shelfmate.operators.skew import drop_keys, keep_keys
from shelfmate.sources.scratch import materialize, scratch_path, scratch_scope
from shelfmate.sources.sinks import write_table
from shelfmate.sources.versioned import VersionedTable

_RATING_SCHEMA = "seq bigint, user_id string, item_id string, rating double"


class PurgeableStore:
    """Versioned store for ratings and the item similarities derived from them.

    The tables are in sync when their versions match. A purge rewrites the ratings first and then
    updates the similarities, so an interrupted purge is completed by the next run. Data is fully
    erased only once the directories listed by :meth:`obsolete_folders` are deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.ratings = VersionedTable(spark, f"{path}/ratings", _RATING_SCHEMA)
        self.similarity = VersionedTable(spark, f"{path}/similarity", SIMILARITY_SCHEMA)

    def start_from(self, ratings: DataFrame) -> None:
        """Initialize both tables from all users' ratings, unless they already exist."""
        self.ratings.replace(0, ratings)
        if self.similarity.version < 0:
            with scratch_scope(self._spark):
                cells = materialize(to_cells(self.ratings.read(as_of=0)))
                self.similarity.replace(0, cosine(cells, ITEM))

    def purge(self, open_accounts: DataFrame) -> DataFrame:
        """Delete all users not in ``open_accounts`` and return the similarity changes."""
        user_ids = open_accounts.select("user_id")
        ratings = self.ratings.read()
        if not drop_keys(ratings, user_ids).isEmpty():
            self.ratings.replace(self.ratings.version + 1, keep_keys(ratings, user_ids))
        path = scratch_path(self._spark, "changes")
        with scratch_scope(self._spark):
            changes = write_table(self._pending_changes(), path)
        updated = changes.where(col("change") == "update")
        unchanged = self.similarity.read().join(changes, PAIR, "left_anti")
        merged = unchanged.union(updated.select(*PAIR, "new_similarity", "new_support"))
        self.similarity.replace(self.ratings.version, merged)
        return changes

    def obsolete_folders(self) -> list[str]:
        """List the directories that still contain purged data, for the caller to delete.

        Returns an empty list while a purge is incomplete, since resuming it needs the old versions.
        """
        if self.similarity.version != self.ratings.version:
            return []
        tables = (self.ratings, self.similarity)
        return [
            folder
            for table in tables
            for folder in table.superseded(keep_previous=False)
        ]

    def _pending_changes(self) -> DataFrame:
        """Return the old and new values for each item pair co-rated by a deleted user.

        New values are recomputed from the remaining ratings of the affected items. Subtracting the
        deleted users' sums instead would leave traces of their data as floating-point error.
        """
        before = self.ratings.read(as_of=self.similarity.version)
        after = self.ratings.read()
        deleted_cells = materialize(
            to_cells(drop_keys(before, after.select("user_id")))
        )
        affected_pairs = materialize(cosine(deleted_cells, ITEM).select(PAIR))
        remaining_cells = materialize(
            to_cells(keep_keys(after, deleted_cells.select("item_id")))
        )
        stored_pairs = self.similarity.read().join(affected_pairs, PAIR, "left_semi")
        old_pairs = stored_pairs.toDF(*PAIR, "old_similarity", "old_support")
        new_pairs = cosine(remaining_cells, ITEM).join(
            affected_pairs, PAIR, "left_semi"
        )
        return old_pairs.join(new_pairs, PAIR, "left").select(
            *PAIR,
            when(col("support").isNull(), "delete").otherwise("update").alias("change"),
            "old_similarity",
            "old_support",
            col("similarity").alias("new_similarity"),
            zeroifnull("support").alias("new_support"),
        )
