import threading
import time

import pytest

from cohortlab.concurrency import synchronized_cached_property, run_concurrently


def test_steps_run_concurrently_and_inherit_local_properties(spark):
    barrier = threading.Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        barrier.wait()
        return name, spark.sparkContext.getLocalProperty("study")

    spark.sparkContext.setLocalProperty("study", "metro")
    assert run_concurrently(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        ("a", "metro"),
        ("b", "metro"),
    ]


def test_exception_propagates_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))
        )
    assert completed


def test_cached_property_is_computed_once_across_threads(spark):
    class Tables:
        @synchronized_cached_property
        def rules(self) -> object:
            time.sleep(0.2)
            return object()

    tables = Tables()
    assert set(run_concurrently(spark, *[lambda: tables.rules] * 3)) == {tables.rules}
