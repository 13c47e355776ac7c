"""Size thresholds that control partitioning. They affect speed and memory use, never results."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

SETTING_PREFIX = "spark.shelfmate."

# Shuffle overhead grows quadratically with the partition count, so cap a stage's tasks per core and
# in total, unless the session is configured with more partitions. Beyond the cap, tasks spill.
_MAX_WAVES = 32
_MAX_TASKS = 32_768
# Minimum task size that justifies the scheduling overhead, as a fraction of ``task_rows``.
_MIN_TASK_FRACTION = 0.04


@dataclass(frozen=True)
class Limits:
    """Tuning parameters, each read from the session config key ``spark.shelfmate.<name>``.

    Attributes:
        task_rows: target number of rows per task.
        hot_key_rows: join output rows for a single key above which the key is split across tasks.
        pack_rows: number of rows with the same key that are shuffled together as one array.
        broadcast_bytes: maximum measured size for a table to be broadcast.
    """

    task_rows: int = 500_000
    hot_key_rows: int = 2_000_000
    pack_rows: int = 8_192
    broadcast_bytes: int = 16 * 1024 * 1024

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            **{
                field.name: int(
                    spark.conf.get(SETTING_PREFIX + field.name, str(field.default))
                )
                for field in fields(cls)
            }
        )


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the number of tasks for a stage that outputs ``num_rows`` rows.

    Adaptive query execution sizes a stage by its input bytes, which gives too few tasks to stages
    with high fan-out. These stages are sized by their measured output instead, rounded up to full
    task waves so that no cores are idle during the last wave.
    """
    cores = spark.sparkContext.defaultParallelism
    estimated_tasks = num_rows / Limits.of(spark).task_rows
    if estimated_tasks < cores * _MIN_TASK_FRACTION:
        return max(1, math.ceil(estimated_tasks / _MIN_TASK_FRACTION))
    max_tasks = max(min(_MAX_WAVES * cores, _MAX_TASKS), _shuffle_partitions(spark))
    return min(max_tasks, cores * math.ceil(estimated_tasks / cores))


def choose_partition_count(spark: SparkSession, num_rows: float) -> int:
    """Return the partition count for a table to be co-partitioned with the session's shuffles.

    Uses ``spark.sql.shuffle.partitions`` unless the table is far too small for that many.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        task_count(spark, num_rows / _MIN_TASK_FRACTION),
    )
    return min(max_partitions, _shuffle_partitions(spark))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
