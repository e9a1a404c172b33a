"""Run independent Spark actions concurrently, so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose tasks inherit the caller's job group, tags and scratch scope."""

    def __init__(self, spark: SparkSession, threads: int = 8):
        super().__init__(threads, thread_name_prefix="tallyhouse")
        self._spark = spark

    def submit(self, task: Callable, /, *args, **kwargs) -> Future:
        wrapped_task = inheritable_thread_target(self._spark)(task)
        return super().submit(copy_context().run, wrapped_task, *args, **kwargs)
