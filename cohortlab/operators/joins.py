"""Null-safe joins and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr

MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 250_000


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    how: str = "inner",
    on: Sequence[str] | None = None,
    where: str | None = None,
) -> DataFrame:
    """Join with null-safe equality on ``on`` (default: shared columns); ``where`` is an extra SQL join condition.

    Spark adds a separate shuffle for each input of a null-safe join, even one that was just grouped
    by the same keys. This plan shape lets adaptive query execution split skewed partitions.
    """
    join_keys = (
        list(on)
        if on is not None
        else [name for name in left.columns if name in right.columns]
    )
    if not join_keys:
        raise ValueError("the tables have no column to join on")
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()] + (
        [f"({where})"] if where else []
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    if how.startswith(("right", "full", "outer")):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the source files of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Mark a lookup table for broadcast if its files fit in ``max_bytes``; larger tables use a shuffle join."""
    return broadcast(df) if source_bytes(df) <= max_bytes else df


def broadcast_if_few_rows(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a materialized table and mark it for broadcast if within ``max_rows``; larger tables use a shuffle join."""
    return broadcast(df) if df.count() <= max_rows else df
