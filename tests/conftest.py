"""Shared fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from tests.helpers import limits, get_physical_plan
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Small local session, set far from UTC to catch results that depend on the time zone."""
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfmate tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "2")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Path to the smallest set of site tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Path to site tables large enough to evaluate an estimate or a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(small_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a copy of the smallest site tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_with_edge_cases(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the limits so a few dozen rows make a hot key and nothing fits in a broadcast."""
    with limits(spark, task_rows=20, hot_key_rows=60, pack_rows=8, broadcast_bytes=1):
        yield


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write during a test, including intermediate tables."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer: DataFrameWriter, df) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capturing_init)
    return plans
