"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    keys: Iterable[Key],
    func: Callable[[Key], Result],
    parallelism: int = 6,
) -> dict[Key, Result]:
    """Compute ``{key: func(key) for key in keys}``, submitting Spark jobs from a thread pool.

    Concurrent jobs use the cores that a single model fit leaves idle between stages. Each call
    inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps (e.g. separate table writes) concurrently and return their results."""
    return list(map_concurrently(spark, steps, lambda step: step()).values())
