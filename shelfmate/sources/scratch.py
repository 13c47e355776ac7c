"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read more than once, or that ends a long lineage, is materialized as Parquet. The
copy survives executor loss, supports column pruning, and gives the planner accurate size statistics.
Only the randomly named directories created by this module are ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfmate.concurrency import run_concurrently
from shelfmate.sources.filesystem import resolve

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing scope (or else the application) ends."""
    return _make_unique_path(
        _scope_folder.get() or _get_application_folder(spark), prefix
    )


def materialize(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back, using ``session`` if given."""
    spark = session or rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path, compression="zstd")
    materialized = spark.read.schema(rows.schema).parquet(path)
    _table_folders[materialized] = path
    return materialized


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` concurrently on independent DataFrames."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def drop_materialized(df: DataFrame) -> None:
    """Delete a table returned by :func:`materialize`, such as a previous iteration's state.

    The DataFrame must not be used afterwards. This is a no-op for any other DataFrame.
    """
    if path := _table_folders.pop(df, None):
        filesystem, location = resolve(df.sparkSession, path)
        filesystem.delete(location, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Wrap work that writes its own output, such as a job or a micro-batch. DataFrames built in the
    block must not be used after it.
    """
    scope_dir = scratch_path(spark, "scope")
    filesystem, location = resolve(spark, scope_dir)
    filesystem.mkdirs(location)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(location, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as it finishes.

    Otherwise they remain until garbage collection, so a job with many large steps needs enough
    disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would scatter
    a table over the machines' own disks, so there the setting is required.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfmate-"))
    return context.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, parent)
    if key not in _application_folders:
        app_dir = _make_unique_path(parent, "shelfmate")
        filesystem, location = resolve(spark, app_dir)
        filesystem.mkdirs(location)
        filesystem.deleteOnExit(location)
        _application_folders[key] = app_dir
    return _application_folders[key]


def _make_unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
