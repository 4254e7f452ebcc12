"""Stateful streaming transformations that produce the same results on static DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from cohortlab.functions.dates import minutes_between


def daily_counts(visits: DataFrame, late_after_days: int) -> DataFrame:
    """Count distinct encounters per arrival date and site, and those with no record loaded on time.

    Streaming aggregations don't support distinct counts or retractions. Instead, each record emits flags that never
    need retracting: ``seen``, plus ``timely`` if it was on time. These are deduplicated per encounter and counted.
    """
    flags_expr = f"if(datediff(loaded_at, arrived_at) > {late_after_days:d}, array('seen'), array('seen', 'timely'))"
    return (
        visits.selectExpr(
            "date(arrived_at) AS arrival_date",
            "site",
            "encounter_id",
            f"explode({flags_expr}) AS fact",
        )
        .distinct()
        .groupBy("arrival_date", "site")
        .agg(
            expr("count_if(fact = 'seen') AS encounters"),
            expr(
                "count_if(fact = 'seen') - count_if(fact = 'timely') AS late_encounters"
            ),
        )
    )


def join_visits_to_admissions(
    visits: DataFrame, stays: DataFrame, within_hours: int
) -> DataFrame:
    """Join each visit to the stays of the same encounter that began within ``within_hours`` of arrival.

    Both sides are deduplicated before the join. The week is part of the join key to limit skew: a heavily reused
    encounter ID is spread across tasks and never joined against its full history.
    """
    deadline_expr = f"arrived_at + INTERVAL {within_hours:d} HOURS"
    arrivals = visits.select("encounter_id", "arrived_at", "site").distinct()
    admissions = (
        stays.filter("admitted_at IS NOT NULL")
        .select("encounter_id", "admitted_at", "unit")
        .distinct()
    )
    weeks_expr = f"sequence(trunc(date(arrived_at), 'week'), date({deadline_expr}), INTERVAL 7 DAYS)"
    return (
        arrivals.withColumn("week", explode(expr(weeks_expr)))
        .join(
            admissions.withColumn("week", expr("trunc(date(admitted_at), 'week')")),
            ["encounter_id", "week"],
        )
        .filter(f"admitted_at >= arrived_at AND admitted_at <= {deadline_expr}")
        .withColumn(
            "wait_minutes", minutes_between(col("arrived_at"), col("admitted_at"))
        )
        .drop("week")
    )
