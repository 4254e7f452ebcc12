"""Registry of jobs and their reference SQL definitions.

Most jobs have an unoptimized reference query in the ``sql`` directory next to their module, written
in DuckDB's dialect with the default parameters. The query is the job's exact specification, and the
tests compare the job's output against it.
"""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from cohortlab.plans import (
    comparisons,
    encounters,
    full_run,
    geocoding,
    ingest,
    layers,
    maintenance,
    maps,
    matching,
    population,
    quality,
    reports,
    utilization,
)
from cohortlab.streaming import jobs as streams

JOB_MODULES = (
    full_run,
    reports,
    encounters,
    population,
    geocoding,
    layers,
    comparisons,
    utilization,
    maps,
    matching,
    quality,
    ingest,
    maintenance,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

SQL_FILES = {
    entry.name.removesuffix(".sql"): entry
    for package in ("cohortlab.plans", "cohortlab.streaming")
    for entry in (files(package) / "sql").iterdir()
}


def load_sql_definition(name: str) -> str:
    """Return a self-contained query, with the dependencies listed in ``-- uses:`` lines prepended as CTEs."""
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        if query_name not in statements:
            sql = SQL_FILES[query_name].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    load_with_dependencies(dependency)
            statements[query_name] = sql

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{query_name} AS MATERIALIZED (\n{sql})"
        for query_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
