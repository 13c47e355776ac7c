"""Filesystem operations missing from the DataFrame API, for any storage configured in Spark."""

from __future__ import annotations

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, directory)
    if not filesystem.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to keep the number of Py4J calls constant.
    statuses = filesystem.listStatus(hadoop_path)
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = _get_java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return [
        path.rpartition("/")[2] for path in path_seq.mkString("\n").split("\n") if path
    ]


def get_or_init_number(spark: SparkSession, directory: str, initial_value: int) -> int:
    """Return the number stored as a subdirectory name, saving ``initial_value`` if none exists."""
    if existing_names := list_names(spark, directory):
        return int(existing_names[0])
    filesystem, hadoop_path = resolve(spark, f"{directory}/{initial_value}")
    filesystem.mkdirs(hadoop_path)
    return initial_value


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any output path already exists."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
