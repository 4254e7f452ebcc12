"""Confidence intervals for encounter rates using a patient-level Poisson bootstrap (Hanley and MacGibbon, 2006)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pandas_udf, posexplode, xxhash64

from cohortlab.functions.counts import rate_per_thousand


def encounter_rate_intervals(
    encounters: DataFrame, denominators: DataFrame, replicates: int, seed: int = 0
) -> DataFrame:
    """Return each grade's encounter rate with its standard error and a 95% percentile interval.

    Each replicate gives every patient's rows a Poisson weight with mean 1. The weights of ``n`` patients
    with the same row count sum to a Poisson variable with mean ``n``, so one draw per such group gives
    exactly the same distribution, and the resampling cost doesn't grow with the number of patients.
    """

    @pandas_udf("array<bigint>")
    def sample_group_weights(seeds: pd.Series, patient_counts: pd.Series) -> pd.Series:
        draws = (
            np.random.default_rng(group_seed % 2**64).poisson(n, replicates)
            for group_seed, n in zip(seeds.tolist(), patient_counts)
        )
        return pd.Series(draws, dtype=object)

    groups = (
        encounters.groupBy("grade", "patient_id")
        .agg(F.sum("copies").alias("rows_each"))
        .groupBy("grade", "rows_each")
        .agg(count("*").alias("patients"))
        .join(denominators.where("students > 0"), "grade")
    )
    weights = sample_group_weights(
        xxhash64(lit(seed), "grade", "rows_each"), "patients"
    )
    return (
        groups.select("*", posexplode(weights).alias("replicate", "weight"))
        .groupBy("grade", "students", "replicate")
        .agg(
            expr("sum(rows_each * patients) AS observed"),
            expr("sum(rows_each * weight) AS resampled"),
        )
        .withColumn("error", expr("cast(resampled - observed AS decimal(15))"))
        .groupBy("grade", "students", "observed")
        .agg(
            # Exact integer sums make the result independent of task completion order.
            expr(
                "sqrt((double(sum(error * error)) - pow(sum(error), 2) / count(*)) / (count(*) - 1)) AS spread"
            ),
            expr("percentile(resampled, 0.025) AS low"),
            expr("percentile(resampled, 0.975) AS high"),
        )
        .select(
            "grade",
            rate_per_thousand("observed").alias("encounter_rate"),
            rate_per_thousand("spread").alias("standard_error"),
            rate_per_thousand("low").alias("rate_low"),
            rate_per_thousand("high").alias("rate_high"),
        )
    )
