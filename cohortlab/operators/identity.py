"""Resolve patient identities by clustering charts that share a record or student number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.components import connected_components
from cohortlab.operators.expansion import count_copies
from cohortlab.operators.joins import null_safe_join
from cohortlab.storage.scratch import materialize


def build_shared_id_edges(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Build an edge from each chart ``a`` to the lowest-ID chart ``b`` with the same record or student number.

    This connects charts sharing an identifier with one edge each instead of generating all pairs.
    """
    matched_roster = roster.join(patients, "patient_id", "left_semi")
    ids = (
        patients.selectExpr(
            "'record' AS kind", "record_no AS number", "patient_id AS a"
        )
        .union(matched_roster.selectExpr("'student'", "student_no", "patient_id"))
        .filter("trim(number) <> ''")
    )
    shared_ids = (
        ids.groupBy("kind", "number")
        .agg(F.min("a").alias("b"), F.max("a").alias("last"))
        .filter("b <> last")
    )
    return null_safe_join(ids, shared_ids, where="a <> b").select("a", "b")


def build_identity_clusters(patients: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each chart's ``cluster_id`` (the lowest patient ID in its connected component) and ``cluster_size``."""
    clusters = materialize(
        connected_components(build_shared_id_edges(patients, roster)).toDF(
            "patient_id", "cluster_id"
        )
    )
    clusters_with_size = null_safe_join(
        clusters, count_copies(clusters.select("cluster_id"), "cluster_size")
    )
    return patients.join(clusters_with_size, "patient_id", "left").selectExpr(
        "patient_id",
        "coalesce(cluster_id, patient_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
