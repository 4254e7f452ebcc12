"""Detection of surges in weekly patient counts per school."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    datediff,
    exp,
    expr,
    factorial,
    greatest,
    lit,
    log,
    reduce,
    sequence,
    sqrt,
    trunc,
    unix_date,
    when,
)

from cohortlab.operators.joins import broadcast_if_few_rows
from cohortlab.storage.scratch import materialize

MIN_P_VALUE = 1e-12
MAX_FACTORIAL_INPUT = 20


def poisson_tail(count: Column, mean: Column) -> Column:
    """Return P(X >= count) for a Poisson variable X with the given mean. Both arguments must be positive.

    The series covers the side away from the mean, where terms decay quickly, so small tails keep their precision.
    """
    stirling = (count + 0.5) * log(count) - count + math.log(2 * math.pi) / 2
    stirling += (
        1 / (12 * count) - 1 / (360 * F.pow(count, 3)) + 1 / (1260 * F.pow(count, 5))
    )
    log_factorial = when(
        count <= MAX_FACTORIAL_INPUT, log(factorial(count.cast("int")))
    ).otherwise(stirling)
    pmf = exp(count * log(mean) - mean - log_factorial)
    offsets = sequence(ceil(10 * sqrt(count)) + 40, lit(1))
    upper_sum = reduce(offsets, lit(1.0), lambda acc, k: 1 + acc * mean / (count + k))
    lower_sum = reduce(
        offsets,
        lit(0.0),
        lambda acc, k: (1 + acc) * greatest(count - k + 1, lit(0)) / mean,
    )
    return when(count > mean, pmf * upper_sum).otherwise(1 - pmf * lower_sum)


def detect_surges(
    encounters: DataFrame, baseline_weeks: int, significance: float, min_patients: int
) -> DataFrame:
    """Test each school's weekly patient count against its baseline share of that week's total across all schools."""
    week_start = trunc("contact_date", "week").alias("week_start")
    by_school_week = encounters.filter("school IS NOT NULL").groupBy(
        "school", week_start
    )
    weekly_counts = materialize(
        by_school_week.agg(count_distinct("patient_id").alias("patients"))
    )
    # Each week's total also contributes to the baseline of the next baseline_weeks weeks.
    weekly_totals = (
        weekly_counts.groupBy("week_start")
        .agg(F.sum("patients").alias("patients"))
        .withColumn("ahead", expr(f"explode(sequence(0, {baseline_weeks:d}))"))
        .groupBy(expr("date_add(week_start, 7 * ahead) AS week_start"))
        .agg(
            expr("sum(if(ahead = 0, patients, 0)) AS total"),
            expr("sum(if(ahead > 0, patients, 0)) AS earlier"),
        )
    )
    baseline_window = (
        Window.partitionBy("school")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    patients = col("patients")
    first_week = weekly_counts.agg(F.min("week_start")).scalar()
    return (
        weekly_counts.withColumn(
            "baseline_patients", coalesce(F.sum(patients).over(baseline_window), lit(0))
        )
        .join(broadcast_if_few_rows(materialize(weekly_totals)), "week_start")
        .filter(datediff("week_start", first_week) >= 7 * baseline_weeks)
        .withColumn(
            "expected", expr("double(total) * (baseline_patients + 1) / (earlier + 1)")
        )
        .withColumn(
            "p_value",
            greatest(poisson_tail(patients, col("expected")), lit(MIN_P_VALUE)),
        )
        .select(
            "school",
            "week_start",
            "patients",
            "baseline_patients",
            "expected",
            "p_value",
        )
        .withColumn(
            "alert", (patients >= min_patients) & (col("p_value") < significance)
        )
    )
