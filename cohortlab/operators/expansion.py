"""Collapse duplicate rows into counts, and expand counts and ranges into rows.

Encounter tables store duplicates as a count in ``copies``, so identical rows are shuffled only
once. Reports sum the count; only row-level outputs expand it back into individual rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, least, lit, sequence

from cohortlab.operators.skew import target_parallelism

CHUNK_ROWS = 20_000


def count_copies(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Deduplicate rows and store each row's occurrence count in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def replicate_rows(df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Replicate each row ``copies`` times, exploding in chunks to bound array size. ``copies`` must be positive."""
    return (
        df.withColumn("_left", expr(f"explode(sequence(copies, 1, -{chunk_rows}))"))
        .withColumn(
            "_copy", expr(f"explode(array_repeat(0, int(least(_left, {chunk_rows}))))")
        )
        .drop("copies", "_left", "_copy")
    )


def expand_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Explode the inclusive range from ``start`` to ``end`` into ``output_col``. Empty ranges produce no rows.

    Ranges are chunked and repartitioned before expansion so a large range is distributed across all tasks.
    """
    chunks = df.filter(start <= end).withColumn(
        "_start", explode(sequence(start, end, lit(chunk_rows)))
    )
    chunk_start = col("_start")
    return (
        chunks.repartition(target_parallelism(df.sparkSession), *chunks.columns)
        .withColumn(
            output_col,
            explode(sequence(chunk_start, least(chunk_start + (chunk_rows - 1), end))),
        )
        .drop("_start")
    )
