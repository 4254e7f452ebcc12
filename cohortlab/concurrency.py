"""Helpers for running independent job steps concurrently, so that stragglers don't leave the cluster idle."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps in a thread pool and return their results in input order.

    All steps finish before any error is raised; if several fail, the first in input order is raised.
    Their Spark jobs inherit the caller's job group and tags, so they can be cancelled with the caller's other jobs.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


class synchronized_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_lock_of_{self.attrname}", threading.Lock()):
            return super().__get__(instance, owner)
