"""Tests for the storage and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shelfmate.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_scope,
    get_shared_folder,
)

SCHEMA = "key string, value int"


def local_path(uri):
    return Path(urlparse(uri).path)


def sum_by_key(df):
    return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))


def test_materialize_writes_to_shared_folder(spark):
    file_path = local_path(materialize(spark.range(3)).inputFiles()[0])
    assert file_path.is_relative_to(local_path(get_shared_folder(spark)))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert inner_path.exists()
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_drop_materialized_removes_only_intermediate_tables(spark):
    materialized_df = materialize(spark.range(3))
    file_path = local_path(materialized_df.inputFiles()[0])
    drop_materialized(spark.read.parquet(str(file_path.parent)))
    assert file_path.exists()
    drop_materialized(materialized_df)
    assert not file_path.exists()


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
