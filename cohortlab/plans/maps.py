"""Jobs that analyze the geographic distribution of patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.models.clustering import cluster_points
from cohortlab.operators.areas import rates_by_area
from cohortlab.operators.boundaries import select_neighborhood_features
from cohortlab.operators.density import (
    count_by_cell,
    find_hotspot_regions,
    smooth_patient_counts,
)
from cohortlab.operators.spatial_join import covering_shapes
from cohortlab.operators.utilization import summarize_areas
from cohortlab.plans.study import Study


def _located_encounters(study: Study) -> DataFrame:
    return study.merge(study.located_charts).filter("lon IS NOT NULL")


def neighborhood_encounter_report(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report patient and encounter counts and the top diagnosis category per neighborhood or municipality."""
    return summarize_areas(Study(spark, data_dir, config).labelled_encounters)


def patient_density_grid(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Count patients by home location on a 1/128-degree grid, with a smoothed count for a heat map."""
    return smooth_patient_counts(
        count_by_cell(_located_encounters(Study(spark, data_dir, config)))
    )


def patient_hotspot_regions(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Find connected regions of grid cells with above-average patient counts, ignoring area boundaries."""
    return find_hotspot_regions(
        count_by_cell(_located_encounters(Study(spark, data_dir, config)))
    )


def outreach_site_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    sites: int = 8
) -> DataFrame:
    """Select outreach sites by clustering the home locations of patients in the county."""
    study = Study(spark, data_dir, config)
    home_points = (
        _located_encounters(study)
        .groupBy("lon", "lat")
        .agg(count_distinct("patient_id").alias("weight"))
    )
    county_points = (
        covering_shapes(home_points, study.municipalities, "towns")
        .filter("size(towns) > 0")
        .drop("towns")
    )
    return cluster_points(county_points, sites).withColumnRenamed("weight", "patients")


def neighborhood_rates(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Report patients, encounters and admissions per 1,000 resident students by neighborhood or municipality.

    The numerators cover all years, while the denominator is a single year's population. An address on a
    shared boundary counts toward both areas.
    """
    study = Study(spark, data_dir, config)
    neighborhoods = select_neighborhood_features(
        study.features, study.rules.area_recodes
    ).select("feature_id", "neighborhood")
    municipalities = study.municipalities.filter(
        col("municipality") != config.core_city
    ).select("feature_id", "municipality")
    return rates_by_area(
        study.labelled_encounters,
        neighborhoods.union(municipalities),
        study.sources["area_population"],
    )
