"""Skew-resistant row numbering within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize


def range_partition_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Sort each group using range partitioning, which splits large groups across partitions.

    Returns the rows with their partition id (``_slice``) and a ``_position`` that is consecutive within it,
    and a summary with the row count (``_rows``) and last position (``_last``) per group and partition.
    """
    # The checkpoint fixes the sampled range bounds, so that all consumers see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
        )
    )
    return partitioned, partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number each group's rows from 1, ascending by ``order_by``, which must be unique within a group.

    A ``row_number`` window would sort each group in one task. Here a row's number is its position
    in its partition plus the group's row count in earlier partitions.
    """
    partitioned, partition_stats = range_partition_groups(df, keys, order_by)
    cumulative_rows = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (cumulative_rows - col("_last")).alias("_shift")
    )
    return null_safe_join(partitioned, offsets).select(
        *df.columns, expr("_position + _shift").alias(output_column)
    )
