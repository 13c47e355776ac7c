"""Making the library importable on Spark's Python workers."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[1])


def export_package(spark: SparkSession) -> None:
    """Add this checkout to the workers' ``PYTHONPATH`` so they can import it without installation.

    This only works for workers that share a filesystem with the driver. Others need the package
    installed or passed with ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])
