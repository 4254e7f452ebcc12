"""Jobs that update stored tables incrementally instead of rebuilding them.

Each batch is committed together with metadata that identifies it. When restarted with the same
``output_dir``, a job resumes after the last committed batch.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.functions.dates import timestamp_ntz_literal
from cohortlab.operators.addresses import ADDRESS, PRIMARY, normalize_addresses
from cohortlab.operators.cohorts import (
    select_emergency_encounters,
    select_inpatient_encounters,
)
from cohortlab.operators.encounters import (
    HotKeys,
    join_categories,
    union_cohorts,
    recode_race,
)
from cohortlab.operators.expansion import replicate_rows
from cohortlab.operators.incremental import (
    current_visits,
    geocode_pending,
    remerge_encounters,
    prepare_visit_versions,
)
from cohortlab.plans.encounters import MERGED_COLUMNS
from cohortlab.plans.ingest import roster_workbook_upsert
from cohortlab.plans.roster_refresh import RosterRefresh
from cohortlab.plans.study import CHART_SOURCES, Study
from cohortlab.storage.intake import Intake
from cohortlab.storage.scratch import materialize


def visit_version_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each emergency visit, handling duplicates, corrections and late-arriving rows.

    Rows from unprocessed source files are batched by the calendar year of ``loaded_at``. Files may
    arrive out of order or more than once.
    """
    study = Study(spark, data_dir, output_dir=output_dir)
    table = study.outputs.keyed_table("current_visits", ["encounter_id"])
    intake = Intake(
        study.sources, ["visits"], study.outputs, "current_visits", repeatable=True
    )
    for batch, metadata in intake.pending(table.notes, year("loaded_at")):
        table.merge(prepare_visit_versions(batch["visits"]), current_visits, metadata)
    return table.read()


def encounter_merge_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
    load_dates: Sequence[date] = (date(2022, 1, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Incrementally merge new stays and visits into the encounter table, rewriting only affected encounters.

    Rows from unprocessed source files are split into batches at ``load_dates``; files may arrive in any order.
    The job fails if the parameters, charts, roster or rules have changed since the first batch.
    The table stores the diagnosis code, raw race value and a ``copies`` count; the category, race group
    and duplicate rows are derived from them at read time.
    """
    study = Study(spark, data_dir, config, output_dir)
    study.bind_outputs("merged_encounters", CHART_SOURCES)
    charts = materialize(study.charts.drop("street_2"))
    table = study.outputs.keyed_table("merged_encounters", ["encounter_id"])
    intake = Intake(
        study.sources, ["stays", "visits"], study.outputs, "merged_encounters"
    )
    batch_index = sum(
        (
            (col("loaded_at") >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in load_dates
        ),
        lit(0),
    )
    for batch, metadata in intake.pending(table.notes, batch_index):
        hot_keys = HotKeys.find(*batch.values())
        inpatient = select_inpatient_encounters(
            batch["stays"], config, study.rules.units
        )
        cohorts = materialize(
            union_cohorts(
                inpatient,
                select_emergency_encounters(batch["visits"], config),
                hot_keys,
            )
        )
        table.revise(
            cohorts,
            partial(remerge_encounters, cohorts, charts, hot=hot_keys),
            metadata,
        )
    merged = join_categories(recode_race(table.read()), study.sources["categories"])
    return replicate_rows(merged).select(*MERGED_COLUMNS)


def geocode_cache_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None,
    seed_before: date = date(2023, 1, 1),
) -> DataFrame:
    """Refresh the persistent geocode cache, looking up only new and previously unmatched addresses.

    An empty cache is first seeded from the primary provider only, for encounters before ``seed_before``.
    ``first_run`` and ``located_run`` record the runs in which an address was first seen and first matched.
    """
    study = Study(spark, data_dir, config, output_dir)
    cache = study.outputs.keyed_table("geocode_cache", ADDRESS)

    def refresh_cache(addresses: DataFrame, points: DataFrame) -> None:
        run_number = cache.notes.get("run", 0) + 1
        cached = cache.read() if cache.exists else None
        cache.upsert(
            geocode_pending(
                addresses, cached, points, study.rules.street_fixes, run_number
            ),
            {"run": run_number},
        )

    if not cache.exists:
        seed_addresses = (
            normalize_addresses(study.residents(seed_before), config)
            .select(*ADDRESS)
            .distinct()
        )
        refresh_cache(
            seed_addresses, study.address_points.filter(col("provider") == PRIMARY)
        )
    refresh_cache(study.addresses, study.address_points)
    return cache.read()


def roster_change_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply newly submitted roster workbooks to the stored encounter table, and return the change set.

    The ``rostered_encounters`` table is initialized from the source roster. The change set holds each changed
    row with its ``copies_before`` and ``copies_after``, for a dashboard to apply. If the roster is unchanged
    since the last run, the refresh is a no-op and the previous change set is returned.
    """
    study = Study(spark, data_dir, config, output_dir)
    refresh = RosterRefresh(study)
    roster = roster_workbook_upsert(
        spark, data_dir, config=config, drop_dir=drop_dir, output_dir=study.outputs.path
    )
    refresh.apply(roster)
    return refresh.changes
