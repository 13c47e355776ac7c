"""Output table writers. Existing data is never overwritten or deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

FORMATS = ("parquet", "json", "orc")


def write_table(
    rows: DataFrame,
    path: str,
    schema: str | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new directory, conformed to ``schema`` if given, and return the table."""
    if schema is not None:
        target_schema = StructType.fromDDL(schema)
        rows = rows.select(target_schema.names).to(target_schema)
    writer = (
        rows.write.format(file_format).mode("errorifexists").partitionBy(*partition_by)
    )
    compression = compression or ("zstd" if file_format == "parquet" else None)
    writer.save(path, **({"compression": compression} if compression else {}))
    written = rows.sparkSession.read.format(file_format).schema(rows.schema).load(path)
    return written.select(rows.columns)
