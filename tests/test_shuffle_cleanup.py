"""Shuffle files are removed when a step finishes, without waiting for garbage collection."""

import time
from pathlib import Path

from shelfmate.sources.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    short_lived_shuffles,
)


def test_materialize_leaves_no_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            f
            for local_dir in block_manager.localDirsString()
            for f in Path(local_dir).rglob("shuffle_*")
        }

    files_before = list_shuffle_files()
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with short_lived_shuffles(spark):
        materialized_df = materialize(spark.range(100).repartition(3, "id"))
    deadline = time.monotonic() + 3
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert materialized_df.count() == 100
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_setting
