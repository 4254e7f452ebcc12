"""Small literals embedded in the query plan. Unlike ``createDataFrame``, these need no Python worker."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts of any size to a single literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)


def explode_literal_rows(rows: list[dict], schema: str) -> Column:
    """Return a generator expression that expands each input row into one row per entry in ``rows``."""
    return inline(typed_literal(rows, f"array<struct<{schema}>>"))


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(explode_literal_rows(rows, schema))
