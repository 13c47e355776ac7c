"""Order-preserving dictionary encoding of string ids.

A product hashes and compares its ids once per path, and paths far outnumber its input and output
rows. Ids are therefore encoded as longs on input and decoded in the final results. The codes
preserve the sort order of the strings, so ties are broken the same way as with the original ids.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shelfmate.concurrency import map_concurrently
from shelfmate.limits import Limits
from shelfmate.operators.axis import CELL_KEYS
from shelfmate.operators.bundles import is_plain
from shelfmate.operators.ranking import rank_all
from shelfmate.operators.skew import HotKeys, fits_broadcast, lookup
from shelfmate.operators.swaps import remap_values
from shelfmate.operators.totals import count_if_large, aggregate_by_key
from shelfmate.sources.scratch import materialize

_REMAPPED = "_swapped"


@dataclass(frozen=True)
class Dictionary:
    """A mapping from distinct ids to integer codes.

    Attributes:
        table: the materialized ids and their codes.
        fits: whether the table is small enough to broadcast.
        is_long: whether a table that cannot be broadcast is large enough to be applied with a
            bundled shuffle instead of a join.
    """

    table: DataFrame
    fits: bool
    is_long: bool = False

    @classmethod
    def of(cls, ids_df: DataFrame, n_rows: float = 0) -> Dictionary:
        """Build a dictionary from the single column of ``ids_df``.

        ``n_rows`` estimates the row count of a large input. Codes are consecutive, so the deltas
        between sorted codes are small and compress well.
        """
        table = rank_all(
            aggregate_by_key(ids_df.toDF("id").dropna(), "id", {}, n_rows),
            ["id"],
            "code",
        )
        if fits_broadcast(table):
            return cls(table, True)
        return cls(
            table, False, 2 * table.count() > Limits.of(ids_df.sparkSession).task_rows
        )

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the ids in ``column`` with their codes, dropping rows with an unknown or null id."""
        if self.is_long and is_plain(df):
            return IdEncoder({column: self}).encode(df)
        encoded_df = self._swap(df, column, self.table.select("id", "code"))
        return encoded_df if self.fits else materialize(encoded_df)

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Reverse :meth:`encode`, evaluating ``df`` only once."""
        return IdEncoder({column: self}).decode(df)

    def _swap(self, df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
        mapping_df = mapping_df.toDF(column, _REMAPPED)
        joined_df = (
            df.join(broadcast(mapping_df), column)
            if self.fits
            else lookup(df, mapping_df, column)
        )
        return joined_df.withColumn(column, col(_REMAPPED)).select(df.columns)


@dataclass(frozen=True)
class IdEncoder:
    """Holds one dictionary per id column and applies those whose column is in a DataFrame."""

    dictionaries: Mapping[str, Dictionary]

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], n_rows: float = 0) -> IdEncoder:
        """Build an encoder from a mapping of column names to their source tables.

        ``n_rows`` estimates the row count of a large table.
        """

        def build_dictionary(name: str) -> Dictionary:
            return Dictionary.of(tables[name].select(name), n_rows)

        return cls(
            map_concurrently(
                next(iter(tables.values())).sparkSession, tables, build_dictionary
            )
        )

    @classmethod
    def of_cells(cls, cells_df: DataFrame) -> IdEncoder:
        """Build an encoder for the user and book ids of a rating matrix."""
        return cls.of(dict.fromkeys(CELL_KEYS, cells_df), count_if_large(cells_df))

    def only(self, name: str) -> IdEncoder:
        """Return an encoder restricted to the column ``name``."""
        return IdEncoder({name: self.dictionaries[name]})

    def also_for(self, columns: Iterable[str], name: str) -> IdEncoder:
        """Return an encoder that also applies the dictionary for ``name`` to ``columns``."""
        return IdEncoder(
            {**self.dictionaries, **dict.fromkeys(columns, self.dictionaries[name])}
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and materialize it, unless a non-broadcast dictionary already did so."""
        broadcast_flags = [
            dictionary.fits
            for name in df.columns
            if (dictionary := self.dictionaries.get(name))
        ]
        encoded_df = self.encode(df)
        is_materialized = self._long(df, "id", "code") or (
            broadcast_flags and not broadcast_flags[-1]
        )
        return encoded_df if is_materialized else materialize(encoded_df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the ids in ``df`` with their codes."""
        if large_mappings := self._long(df, "id", "code"):
            return materialize(
                remap_values(
                    self._without(large_mappings).encode(df), large_mappings, df.count()
                )
            )
        for name in filter(self.dictionaries.__contains__, df.columns):
            df = self.dictionaries[name].encode(df, name)
        return df

    def decode(self, df: DataFrame, n_rows: float | None = None) -> DataFrame:
        """Replace codes with their ids, materializing ``df`` once however many columns are joined.

        Pass an ``n_rows`` estimate to avoid materializing ``df`` just to count it.
        """
        if large_mappings := self._long(df, "code", "id"):
            if n_rows is None:
                df = materialize(df)
                n_rows = df.count()
            return self._without(large_mappings).decode(
                remap_values(df, large_mappings, n_rows)
            )
        dictionaries = {
            name: self.dictionaries[name]
            for name in df.columns
            if name in self.dictionaries
        }
        source_df = (
            df
            if all(dictionary.fits for dictionary in dictionaries.values())
            else materialize(df)
        )
        decoded_df = source_df
        for name, dictionary in dictionaries.items():
            mapping_df = dictionary.table.select("code", "id").toDF(name, _REMAPPED)
            if dictionary.fits:
                joined_df = decoded_df.join(broadcast(mapping_df), name)
            else:
                joined_df = HotKeys(source_df, name).join(decoded_df, mapping_df)
            decoded_df = joined_df.withColumn(name, col(_REMAPPED)).select(df.columns)
        return decoded_df

    def most_entries(self, group_col: str, n: int) -> int | None:
        """Return an upper bound on the row count of the top ``n`` per ``group_col``.

        Returns None if ``group_col`` has no dictionary or :meth:`decode` needs no estimate.
        """
        group_dictionary = self.dictionaries.get(group_col)
        is_needed = group_dictionary and any(
            dictionary.is_long for dictionary in self.dictionaries.values()
        )
        return n * group_dictionary.table.count() if is_needed else None

    def _long(self, df: DataFrame, from_col: str, to_col: str) -> dict[str, DataFrame]:
        """Return the mapping tables for the columns to remap with a bundled shuffle."""
        names = filter(
            self.dictionaries.__contains__, df.columns if is_plain(df) else []
        )
        bundled_cols = (name for name in names if self.dictionaries[name].is_long)
        return {
            name: self.dictionaries[name].table.select(from_col, to_col)
            for name in bundled_cols
        }

    def _without(self, names: Container[str]) -> IdEncoder:
        return IdEncoder(
            {
                name: dictionary
                for name, dictionary in self.dictionaries.items()
                if name not in names
            }
        )
