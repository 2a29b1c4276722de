"""Run independent Spark actions concurrently so that they share cluster resources."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Any]
) -> dict[str, Any]:
    """Run an action concurrently for each name and return the results keyed by name.

    Actions inherit the caller's job group and tags. If one raises, the exception propagates after
    the remaining actions have finished.
    """
    names = list(names)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Give each action its own copy of the caller's local properties, since Spark mutates them during execution.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
        return {
            name: future.result() for name, future in zip(names, futures, strict=True)
        }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in argument order."""
    actions_by_name = {str(index): action for index, action in enumerate(actions)}
    return list(
        map_concurrently(
            spark, actions_by_name, lambda name: actions_by_name[name]()
        ).values()
    )
