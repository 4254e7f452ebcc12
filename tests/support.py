"""Helpers for building test input and comparing tables."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.catalog import load_sql_definition
from cohortlab.sources.schemas import SCHEMAS

_recorded_plans: ContextVar[list[str] | None] = ContextVar("recording", default=None)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def defined_result(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition ``name``. The result is cached, so the data in ``data_dir`` must not change."""
    return run_sql(data_dir, load_sql_definition(name))


def sorted_rows(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to sorted tuples, ignoring floating-point noise when sorting."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row):
        return [
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets. For two tables, also compare column names, order and types."""
    actual, expected = (
        rows.toArrow() if hasattr(rows, "toArrow") else rows
        for rows in (actual, expected)
    )
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        actual_fields, expected_fields = (
            [(field.name, field.type) for field in table.schema]
            for table in (actual, expected)
        )
        assert (
            actual_fields == expected_fields
        ), f"columns {actual_fields}, expected {expected_fields}"
    actual, expected = sorted_rows(actual), sorted_rows(expected)
    for actual_fields, expected_fields in zip(actual, expected):
        assert actual_fields == expected_fields or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_fields, expected_fields, strict=True)
        ), f"row {actual_fields}, expected {expected_fields}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def make_source_table(name: str, rows: list[dict]) -> pa.Table:
    """Build a source table from dicts, filling omitted columns with null. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_sources(
    data_dir: Path, base_dir: str | None = None, **tables: list[dict] | pa.Table
) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are copied from ``base_dir`` or written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(
            name, pq.read_table(f"{base_dir}/{name}.parquet") if base_dir else []
        )
        pq.write_table(
            make_source_table(name, rows) if isinstance(rows, list) else rows,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, it includes adaptive query execution (AQE) changes."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Capture the plan of every checkpoint and write in the block, including its concurrent steps.

    These intermediate plans do not appear in the final DataFrame's plan.
    """
    _instrument_writes(type(spark.range(0)))
    token = _recorded_plans.set([])
    try:
        yield _recorded_plans.get()
    finally:
        _recorded_plans.reset(token)


@cache
def _instrument_writes(frame: type) -> None:
    def record_plan(method):
        def wrapper(df: DataFrame, *args):
            if (plans := _recorded_plans.get()) is not None:
                plans.append(physical_plan(df))
            return method(df, *args)

        return wrapper

    frame.checkpoint, frame.write = record_plan(frame.checkpoint), property(
        record_plan(frame.write.fget)
    )


def assert_scalable_plan(df: DataFrame, upstream_plans: Sequence[str] = ()) -> None:
    plan = "\n".join([*upstream_plans, physical_plan(df)])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"the plan has a {operator}"
    assert not re.search(
        r"windowspecdefinition\((specified|[^,]* (ASC|DESC) )", plan
    ), "a window has no partitions"


@contextmanager
def measured_work(spark) -> Iterator[Counter]:
    """Count the rows ``read`` and ``shuffled`` by the block's Spark jobs. The counter is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
