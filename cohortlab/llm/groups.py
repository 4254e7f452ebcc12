"""Aggregate groups and join the results back to their rows, using salting to handle skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, pmod

from cohortlab.operators.skew import target_parallelism

SALTS_PER_TASK = 4


class SaltedGroups:
    """Rows grouped by ``keys`` and salted with a hash of the ``spread_by`` column.

    Each summary is partially aggregated before the shuffle and records the salts its group uses. It is replicated
    only for those salts, so small groups add no overhead while the join for a hot key is spread across all tasks.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], spread_by: str):
        self.keys = list(keys)
        n_salts = SALTS_PER_TASK * target_parallelism(rows.sparkSession)
        self._salted = rows.withColumn("salt", pmod(F.hash(spread_by), n_salts))

    def summary(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result can be filtered or extended, then passed to ``members``."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self._salted.groupBy(*self.keys).agg(
            collect_set("salt").alias("salt"), *agg_exprs
        )

    def members(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary. Null join keys never match."""
        return self._salted.join(
            summary.withColumn("salt", explode("salt")), [*self.keys, "salt"], how
        ).drop("salt")
