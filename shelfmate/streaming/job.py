"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfmate.sources.scratch import materialize, scratch_scope
from shelfmate.sources.versioned import AppendTable, VersionedTable

# A run retains this many of the table versions it wrote, for concurrent readers and batch retries.
_RETAINED_VERSIONS = 4


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every ``interval``, or, if it is None, process the available data and then stop."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class StreamJob(ABC):
    """A streaming job that maintains versioned tables and its checkpoint under one directory.

    Micro-batch ``k`` writes version ``k + 1`` of each table and never reads a later version;
    version 0 is reserved for initial state. On restart Spark retries the unfinished batch, and any
    table that already has that version skips the write. This gives exactly-once semantics.
    """

    # The source tables that the job streams from, in the order of ``start``'s arguments.
    inputs: tuple[str, ...] = ("rating_feed",)
    output_mode = "append"
    # Optional deduplication key for prepared rows. Duplicates are dropped however late they
    # arrive. Spark's state store holds every key seen.
    row_id: str | None = None

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the raw input streams into the stream whose batches :meth:`apply` receives."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge one materialized, non-empty micro-batch into the tables as ``version``."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            interval: see :func:`with_trigger`.
            state_partitions: number of state store partitions, fixed on first start. Defaults
                to the session's number of shuffle partitions.
        """
        # No job relies on a watermark advancing to emit output, so no-data batches are unnecessary.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions is not None:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        prepared = self.prepare(*streams)
        if self.row_id is not None:
            prepared = prepared.dropDuplicates([self.row_id])
        writer = (
            prepared.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._path}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        with overridden(self._spark, settings):
            return with_trigger(writer, interval).start()

    def _table(self, name: str, schema: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(
            self._spark, f"{self._path}/{name}", schema, key, _RETAINED_VERSIONS
        )

    def _log(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self._spark, f"{self._path}/{name}", schema)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            materialized = materialize(batch, self._spark)
            if not materialized.isEmpty():
                self.apply(materialized, batch_id + 1)


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    A streaming query copies the session config on start, so overrides only need to last until then.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
