"""Streaming ingestion of rating files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmate.operators.records import (
    RATING_SCHEMA,
    REJECT_SCHEMA,
    parse_lines,
    ratings_of,
    rejects_of,
)
from shelfmate.streaming.job import with_trigger


class StreamingIngest:
    """Appends cleaned ratings to ``<path>/ratings`` and invalid lines to ``<path>/rejects``.

    Each table is written by Spark's file sink, whose commit log guarantees exactly-once output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume ingesting a stream from :func:`shelfmate.sources.lines.stream_lines`."""
        parsed = parse_lines(lines)
        return [
            with_trigger(df.writeStream, interval)
            .option("checkpointLocation", f"{self._path}/checkpoint/{name}")
            .start(f"{self._path}/{name}", format="parquet")
            for name, df in (
                ("ratings", ratings_of(parsed)),
                ("rejects", rejects_of(parsed)),
            )
        ]

    def run(self, lines: DataFrame, interval: str | None = None) -> None:
        """Start ingestion and await termination. If one query fails, the other is stopped too."""
        queries = self.start(lines, interval)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def ratings(self) -> DataFrame:
        """Return the ratings ingested so far."""
        return self._spark.read.schema(RATING_SCHEMA).parquet(f"{self._path}/ratings")

    def rejects(self) -> DataFrame:
        """Return the lines rejected so far."""
        return self._spark.read.schema(REJECT_SCHEMA).parquet(f"{self._path}/rejects")
