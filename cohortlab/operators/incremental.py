"""Incremental updates to stored tables.

Each function returns the new rows for the changed keys, ready to upsert into a ``KeyedTable``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from cohortlab.functions.text import TextPairs
from cohortlab.operators.addresses import ADDRESS, geocode
from cohortlab.operators.encounters import HotKeys, join_charts, merge_cohorts
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.skew import hot_values

VISIT_VALUE_COLUMNS = (
    "record_no",
    "arrived_at",
    "left_at",
    "disposition",
    "site",
    "room",
    "codes",
    "diagnosis",
)
LINEAGE_COLUMNS = ("received_at", "file_path", "row_no")


def max_row_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's greatest row (nulls sort lowest), plus any ``extra_aggs``.

    Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    max_rows = rows.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_best"), *extra_aggs
    )
    return max_rows.select(*keys, "_best.*", *max_rows.columns[len(keys) + 1 :])


def _with_first_loaded_at(rows: DataFrame) -> DataFrame:
    return (
        rows
        if "first_loaded_at" in rows.columns
        else rows.withColumn("first_loaded_at", col("loaded_at"))
    )


def prepare_visit_versions(load: DataFrame) -> DataFrame:
    """Conform a load to the stored visits schema, keeping only the latest version of visits with a hot key."""
    versions = _with_first_loaded_at(load)
    if not (hot_ids := hot_values(load.select("encounter_id"))["encounter_id"]):
        return versions
    is_hot = col("encounter_id").isin(hot_ids).eqNullSafe(True)
    return versions.filter(~is_hot).union(current_visits(versions.filter(is_hot)))


def current_visits(load: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the latest version of each visit across ``load`` and ``stored``, which may overlap."""
    versions = _with_first_loaded_at(load)
    if stored is not None:
        versions = versions.unionByName(stored)
    first_load = F.min("first_loaded_at").alias("first_loaded_at")
    return max_row_by_key(
        versions, ["encounter_id"], ["loaded_at", *VISIT_VALUE_COLUMNS], first_load
    ).select(*versions.columns)


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed, with ``copies_before`` and ``copies_after``."""
    combined = before.withColumn("_is_after", lit(False)).unionByName(
        after.withColumn("_is_after", lit(True))
    )
    count_aggs = expr("count_if(NOT _is_after) AS copies_before"), expr(
        "count_if(_is_after) AS copies_after"
    )
    return (
        combined.groupBy(*before.columns)
        .agg(*count_aggs)
        .filter("copies_before <> copies_after")
    )


def build_initial_roster(roster: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct roster rows that have a patient id, in the schema of ``entries`` with null lineage."""
    return entries.limit(0).unionByName(
        roster.filter("patient_id IS NOT NULL").distinct(), allowMissingColumns=True
    )


def select_newer_roster_entries(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each patient's latest submitted entry, unless the stored roster has that entry or a later one."""
    latest = max_row_by_key(
        entries, ["patient_id"], [*LINEAGE_COLUMNS, "school", "student_no"]
    )
    lineage_sql = f"struct({', '.join(LINEAGE_COLUMNS)})"
    applied = stored.filter("file_path IS NOT NULL").selectExpr(
        "patient_id", f"{lineage_sql} AS applied"
    )
    newer = latest.join(applied, "patient_id", "left").filter(
        f"applied IS NULL OR {lineage_sql} > applied"
    )
    return newer.select(*stored.columns)


def remerge_encounters(
    load: DataFrame,
    charts: DataFrame,
    stored: DataFrame | None,
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Join a load of both cohorts to its charts and merge it with the ``stored`` rows of the same encounters.

    Rows retain every column that distinguishes versions of a stay, with free text hashed and race as
    recorded. A resent stay is therefore deduplicated against its stored row, while visit counts are summed.
    """
    load = load.withColumn(
        "diagnosis_digest", expr("if(admission = 1, unhex(sha2(diagnosis, 256)), NULL)")
    )
    linked = join_charts(
        load.drop("diagnosis", "discharge_date", "disposition"), charts, hot
    )
    columns = linked.columns
    if stored is not None:
        linked = (
            linked.unionByName(stored)
            .groupBy(*(column for column in columns if column not in ("ed", "copies")))
            .agg(
                expr("max(ed) AS ed"),
                expr("if(admission = 1, max(copies), sum(copies)) AS copies"),
            )
        )
    return merge_cohorts(linked, hot).select(*sorted(columns))


def geocode_pending(
    addresses: DataFrame,
    cache: DataFrame | None,
    points: DataFrame,
    street_fixes: TextPairs,
    run: int,
) -> DataFrame:
    """Geocode uncached and previously unmatched addresses, returning the new addresses and the new matches."""
    if cache is None:
        pending = addresses.withColumn("first_run", expr("int(NULL)"))
    else:
        pending = (
            null_safe_join(addresses, cache, "full")
            .filter("tier IS NULL")
            .select(*ADDRESS, "first_run")
        )
    return (
        geocode(pending, points, street_fixes)
        .filter("first_run IS NULL OR tier IS NOT NULL")
        .withColumn("first_run", expr(f"coalesce(first_run, {run:d})"))
        .selectExpr(
            *ADDRESS,
            "tier",
            "lon",
            "lat",
            "first_run",
            f"nvl2(tier, {run:d}, NULL) AS located_run",
        )
    )
