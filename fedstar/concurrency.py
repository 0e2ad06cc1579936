"""Submitting independent Spark jobs side by side, and sharing their results."""

import functools
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run the tasks at once, in the caller's job group, and return their results in order."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def once(method: Callable) -> Callable:
    """Run a method once per instance and arguments. Later and concurrent callers share its result or its error."""

    @functools.wraps(method)
    def shared(self, *args):
        mine = Future()
        outcome = self.__dict__.setdefault("_outcomes", {}).setdefault(
            (method.__name__, *args), mine
        )
        if outcome is mine:
            try:
                mine.set_result(method(self, *args))
            except BaseException as error:
                mine.set_exception(error)
        return outcome.result()

    return shared
