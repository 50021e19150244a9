"""Run independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import Future, wait

from pyspark import InheritableThread
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run each action in its own thread and return the results in order.

    Threads inherit the caller's job group. If an action fails, its exception is raised after all
    actions have finished.
    """

    def submit(action: Callable[[], object]) -> Future:
        future = Future()

        def run() -> None:
            try:
                future.set_result(action())
            except BaseException as error:
                future.set_exception(error)

        InheritableThread(run, session=spark).start()
        return future

    futures = [submit(action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]
