"""Assignment of patients to the student slots of their stratum (school, race and gender).

Slots are assigned in patient id order, so three values describe a whole stratum: its total slots, its
occupied slots, and the id of the last assigned patient. This occupancy summary replaces a join with
one row per student. Empty slots are expanded into rows only for the person-level export.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, least, row_number

from cohortlab.functions.text import remove_first, stable_id
from cohortlab.operators.enrollment import STRATUM
from cohortlab.operators.expansion import count_copies, expand_range
from cohortlab.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_few_rows,
    null_safe_join,
)
from cohortlab.operators.ranking import add_group_row_number, range_partition_groups
from cohortlab.operators.skew import select_hot_values, salt_join_inputs
from cohortlab.storage.scratch import materialize

CASE_COLUMNS = (
    "encounter_id",
    "contact_date",
    "category",
    "admission",
    "ed",
    "neighborhood",
)
HAS_SLOT = "patient_id <= last_seated"


def assign_slots(encounters: DataFrame, stratum_sizes: DataFrame) -> DataFrame:
    """Return one row per stratum and patient, with their ``slot_no``, the stratum's ``slots`` and a ``seated`` flag."""
    patients = encounters.select(*STRATUM, "patient_id").distinct()
    numbered = add_group_row_number(patients, STRATUM, ["patient_id"], "slot_no")
    return (
        null_safe_join(numbered, stratum_sizes, "left")
        .fillna({"slots": 0})
        .withColumn("seated", expr("slot_no <= slots"))
    )


class Seating:
    """Slot assignment for the patients in ``encounters``, which is read repeatedly and should be stored or materialized.

    Patients are range-partitioned and sorted. The partition row counts determine each stratum's cutoff,
    so assigned patients never need individual row numbers.
    """

    def __init__(self, encounters: DataFrame, stratum_sizes: DataFrame):
        self.encounters = encounters
        patients = encounters.select(*STRATUM, "patient_id").distinct()
        self._queue, partition_stats = range_partition_groups(
            patients, STRATUM, ["patient_id"]
        )
        running_window = Window.partitionBy(*STRATUM).orderBy("_slice")
        stratum_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_columns = {
            "slots": F.sum("slots").over(stratum_window),
            "patients": F.sum("_rows").over(stratum_window),
            "_through": F.sum("_rows").over(running_window),
            "_is_first": row_number().over(running_window) == 1,
        }
        # Union each stratum's size in as an extra partition summary row with no patients.
        with_sizes = partition_stats.unionByName(
            stratum_sizes, allowMissingColumns=True
        ).fillna(0, ["_rows", "slots"])
        self._slices = with_sizes.withColumns(window_columns)

    def materialized(self) -> "Seating":
        """Materialize the partition totals, so a job using both ``occupancy`` and ``unseated`` computes them once."""
        self._slices = materialize(self._slices)
        return self

    @property
    def occupancy(self) -> DataFrame:
        """The ``slots``, ``patients``, ``taken`` and ``last_seated`` of each stratum that has slots or patients."""
        last_position = expr(
            "if(taken > 0, _last - _through + taken, NULL) AS _position"
        )
        cutoffs = (
            self._slices.withColumn("taken", least("slots", "patients"))
            .filter(
                "if(taken > 0, taken BETWEEN _through - _rows + 1 AND _through, _is_first)"
            )
            .select(*STRATUM, "slots", "patients", "taken", last_position)
        )
        patients = self._queue.selectExpr(
            *STRATUM, "_position", "patient_id AS last_seated"
        )
        return null_safe_join(cutoffs, patients, "left").drop("_position")

    @property
    def unseated(self) -> DataFrame:
        """The unassigned patients, whose ``slot_no`` exceeds their stratum's ``slots``."""
        offset_sql = "_through - _last AS _shift"
        slot_no_sql = "_position + _shift"
        overflow_partitions = self._slices.filter("_through > slots").selectExpr(
            *STRATUM, "_slice", "slots", offset_sql
        )
        unassigned = null_safe_join(
            self._queue, overflow_partitions, where=f"{slot_no_sql} > slots"
        )
        return unassigned.selectExpr(
            *STRATUM, "patient_id", f"{slot_no_sql} AS slot_no", "slots"
        )


def reported_strata(
    occupancy: DataFrame, school_types: DataFrame, affixes: Sequence[str]
) -> DataFrame:
    """Return the strata used in reports, once per distinct school type; schools without a type row are dropped.

    Adds ``school_type``, its row count ``type_rows``, and ``short_name``, which two schools may share.
    """
    with_types = null_safe_join(
        occupancy.filter("slots > 0"), count_copies(school_types, "type_rows")
    )
    return with_types.withColumn("short_name", remove_first(col("school"), affixes))


def select_assigned_encounters(encounters: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the encounters of patients with an assigned slot, joined to each matching row of ``strata``."""
    if strata.count() <= MAX_BROADCAST_ROWS:
        return null_safe_join(encounters, broadcast(strata), on=STRATUM, where=HAS_SLOT)
    hot_schools = select_hot_values(
        strata.groupBy("school").agg(F.sum("patients").alias("count"))
    )["school"]
    join_inputs = salt_join_inputs(
        encounters, strata, "school", hot_schools, "encounter_id"
    )
    join_keys = [*STRATUM, "_salt"] if hot_schools else STRATUM
    return null_safe_join(*join_inputs, on=join_keys, where=HAS_SLOT).drop("_salt")


def summarize_overflow(encounters: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Count the patients and encounters excluded from the person-level dataset in each over-capacity stratum."""
    unassigned_encounters = null_safe_join(
        encounters,
        broadcast_if_few_rows(materialize(occupancy.filter("patients > slots"))),
        on=STRATUM,
        where="last_seated IS NULL OR patient_id > last_seated",
    )
    return unassigned_encounters.groupBy(*STRATUM, "slots", "patients").agg(
        expr("patients - slots AS unseated_patients"),
        expr("count(DISTINCT encounter_id) AS lost_encounters"),
    )


def build_case_rows(encounters: DataFrame, strata: DataFrame) -> DataFrame:
    """Build the person-level rows for occupied slots: one per encounter row and school type row."""
    return select_assigned_encounters(encounters, strata).selectExpr(
        "short_name AS school",
        "race",
        "gender",
        *CASE_COLUMNS,
        "patient_id AS personal_id",
        "school_type",
        "patient_id",
        "copies * type_rows AS copies",
    )


def build_empty_slot_rows(strata: DataFrame) -> DataFrame:
    """Build the person-level rows for empty slots. Their ids derive from the full school name and slot number."""
    with_ids = strata.withColumn("stratum_id", stable_id(*STRATUM))
    return expand_range(with_ids, col("taken") + 1, col("slots"), "slot_no").selectExpr(
        "short_name AS school",
        "race",
        "gender",
        "concat('slot:', stratum_id, ':', slot_no) AS personal_id",
        "school_type",
        "type_rows AS copies",
    )


def build_person_level_rows(encounters: DataFrame, strata: DataFrame) -> DataFrame:
    """Build rows for every student in the reported strata, with the encounters of those who were patients."""
    return build_case_rows(encounters, strata).unionByName(
        build_empty_slot_rows(strata), allowMissingColumns=True
    )


def min_person_row_count(strata: DataFrame) -> int:
    """Return a lower bound on the row count of ``build_person_level_rows``: one per slot and school type row."""
    return strata.selectExpr("zeroifnull(sum(slots * type_rows))").first()[0]
