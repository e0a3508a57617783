"""Run Spark actions concurrently in threads that inherit the caller's job group."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield ``submit(action, *args)``, which runs an action in a background thread.

    ``submit`` first waits for the previous action, so actions run in order and none starts after a
    failure. Exiting the ``with`` block waits for the last action to finish.
    """
    pending: list[Future] = []

    def await_pending() -> None:
        if pending:
            pending.pop().result()

    with ThreadPoolExecutor(1) as pool:

        def submit(action: Callable, *args: object) -> None:
            await_pending()
            pending.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
        await_pending()
