"""Hot key detection and skew mitigation for joins and aggregations.

The list of hot keys affects only how rows are partitioned; results are the same for any list.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from cohortlab.operators.joins import source_bytes
from cohortlab.session import SHUFFLE_PARTITIONS

HOT_KEY_ROW_THRESHOLD = 50_000
MAX_HOT_VALUES = 1_000
SINGLE_TASK_BYTES = 16 << 20
SAMPLE_BYTES = 64 << 20
MAX_SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 30
MIN_SALTS = 64


def target_parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages with a small input but a large output or high compute cost."""
    return max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )


def select_hot_values(
    counts: DataFrame, sample_fraction: float = 1.0
) -> dict[str, list]:
    """Return each column's non-null values that have too many rows for one task, based on their sampled ``count``.

    Only the ``MAX_HOT_VALUES`` most frequent are returned; any value beyond those has a tiny share of the rows.
    """
    frequent = counts.filter(
        col("count") >= max(HOT_KEY_ROW_THRESHOLD * sample_fraction, MIN_SAMPLE_HITS)
    )
    top_rows = frequent.orderBy(desc("count")).take(MAX_HOT_VALUES)
    return {
        name: [row[name] for row in top_rows if row[name] is not None]
        for name in counts.drop("count").columns
    }


def hot_values(df: DataFrame) -> dict[str, list]:
    """Detect each column's hot values by running ``select_hot_values`` on a sample.

    A table small enough for a single task is not scanned.
    """
    size_bytes = source_bytes(df)
    if size_bytes <= SINGLE_TASK_BYTES:
        return {name: [] for name in df.columns}
    sample_fraction = min(MAX_SAMPLE_FRACTION, SAMPLE_BYTES / size_bytes)
    sample = df.sample(sample_fraction, seed=0)
    return select_hot_values(
        sample.groupingSets([[name] for name in df.columns], *df.columns).count(),
        sample_fraction,
    )


def salt_join_inputs(
    df: DataFrame, lookup: DataFrame, key: str, hot: Sequence, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join key to both inputs, salting the ``hot`` values of ``key`` by a hash of ``spread_by``.

    Only lookup rows with hot values are replicated. The salt is deterministic, so a retried task sends
    every row to the same partition. If there are no hot values, the inputs are returned unchanged.
    """
    if not hot:
        return df, lookup
    num_salts = when(
        col(key).isin(*hot), max(MIN_SALTS, target_parallelism(df.sparkSession))
    ).otherwise(1)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return df.withColumn("_salt", pmod(F.hash(spread_by), num_salts)), replicated


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    hot: Sequence,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, salting the ``hot`` values of the first join key by column ``spread_by``."""
    df, lookup = salt_join_inputs(df, lookup, join_keys[0], hot, spread_by)
    return df.join(lookup, [*join_keys, "_salt"] if hot else list(join_keys), how).drop(
        "_salt"
    )


def with_group_totals(
    df: DataFrame, key: str, aggregates: Mapping[str, Column], hot: Sequence = ()
) -> DataFrame:
    """Add aggregates computed per ``key`` to every row.

    Regular keys use a single window pass. Hot keys are aggregated in parallel instead, and the results,
    one row per hot value, are added with a broadcast join.
    """
    window = Window.partitionBy(key)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not hot:
        return df.withColumns(window_cols)
    is_hot = col(key).isin(*hot)
    hot_rows = df.filter(is_hot)
    regular_rows = df.filter(~is_hot | isnull(key))
    hot_totals = hot_rows.groupBy(key).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return regular_rows.withColumns(window_cols).unionByName(
        hot_rows.join(broadcast(hot_totals), key)
    )
