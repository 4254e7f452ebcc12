"""Fuzzy matching and record linkage jobs for misspelled streets, misspelled schools and duplicate patient charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.models.linkage import build_chart_profiles, link_charts
from cohortlab.operators.addresses import ADDRESS, address_key
from cohortlab.operators.enrollment import with_canonical_school
from cohortlab.operators.identity import build_identity_clusters
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.similarity import find_best_matches, edit_distance_join
from cohortlab.plans.study import Study
from cohortlab.sources.tables import Sources
from cohortlab.storage.scratch import materialize


def street_spelling_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    max_edits: int = 2
) -> DataFrame:
    """Suggest the closest known street by edit distance for addresses that failed geocoding.

    Candidates are blocked on house number, city, state and ZIP code.
    """
    study = Study(spark, data_dir, config)
    unmatched = (
        study.geocoded_addresses.filter("tier IS NULL").select(*ADDRESS).dropna()
    )
    unmatched = materialize(unmatched.withColumns(address_key()))
    house_number = substring_index("street_key", " ", 1)
    blocking_keys = ["house", "city_key", "state_key", "zip_key"]
    query_df, reference_df = (
        df.withColumn("house", house_number) for df in (unmatched, study.address_points)
    )
    candidates = edit_distance_join(
        query_df, reference_df, blocking_keys, "street_key", max_edits
    )
    best_matches = candidates.groupBy(*blocking_keys, "street_key").agg(
        expr("min_by(candidate, struct(edits, candidate)) AS suggestion"),
        expr("min(edits) AS edits"),
        expr("count(*) AS candidates"),
    )
    return null_safe_join(unmatched, best_matches).select(
        *ADDRESS, "suggestion", "edits", "candidates"
    )


def school_alias_suggestions(
    spark: SparkSession, data_dir: str, *, min_similarity: float = 0.6
) -> DataFrame:
    """Suggest new aliases by fuzzy matching unmatched roster school names against the enrollment school names."""
    study = Study(spark, data_dir)
    study.sources.check(["roster", "enrollment", "site_rules"])
    canonical_schools = with_canonical_school(
        study.sources["enrollment"].select("school").distinct(), study.rules
    )
    unmatched = (
        study.sources["roster"]
        .select("school")
        .distinct()
        .join(canonical_schools, "school", "left_anti")
    )
    return find_best_matches(unmatched, canonical_schools, min_similarity).toDF(
        "school", "suggestion", "similarity"
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster charts that are transitively linked by shared record or student numbers."""
    sources = Sources(spark, data_dir)
    return build_identity_clusters(sources["patients"], sources["roster"])


def probabilistic_chart_linkage(
    spark: SparkSession, data_dir: str, *, min_probability: float = 0.5
) -> DataFrame:
    """Find likely duplicate charts with no shared identifier, using a model trained on charts that share one."""
    sources = Sources(spark, data_dir)
    sources.check(["patients", "demographics", "roster"])
    profiles = build_chart_profiles(
        sources["patients"], sources["demographics"], sources["roster"]
    )
    return link_charts(
        profiles,
        build_identity_clusters(sources["patients"], sources["roster"]),
        min_probability,
    )
