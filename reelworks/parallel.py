"""Submit independent Spark jobs concurrently, so that one job's stragglers do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_parallel(
    spark: SparkSession, *steps: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run the steps in parallel and return their results in order. ``at_once`` optionally limits concurrency.

    The steps inherit the caller's job group and scratch scope. If one fails, its error is raised after all steps finish.
    """
    if not steps:
        return []
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def map_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Apply ``func`` to a few items (such as tables or targets) in parallel. ``at_once`` optionally limits concurrency."""
    return run_parallel(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
