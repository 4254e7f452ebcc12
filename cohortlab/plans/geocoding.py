"""Jobs that geocode the cohorts' home addresses and assign them to areas."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.functions.text import stable_id, apply_tracked_edits
from cohortlab.operators.addresses import ADDRESS, PRIMARY, RAW_ADDRESS, index_points
from cohortlab.operators.areas import fallback_area, municipality_changes
from cohortlab.operators.boundaries import municipalities
from cohortlab.operators.interpolation import interpolate
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.nearest import find_nearest_shape
from cohortlab.plans.study import Study
from cohortlab.storage.scratch import materialize


def address_normalize(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Return the cohorts' distinct home addresses in raw and normalized form, with a stable ID for each form."""
    return Study(spark, data_dir, config).raw_addresses.withColumns(
        {"raw_id": stable_id(*RAW_ADDRESS), "address_id": stable_id(*ADDRESS)}
    )


def address_repair(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Apply the spelling fixes in order to each normalized street, and count the fixes that changed it."""
    study = Study(spark, data_dir, config)
    streets = study.raw_addresses.select("street_norm").distinct()
    repaired = streets.withColumn(
        "repair", apply_tracked_edits(col("street_norm"), study.rules.street_fixes)
    )
    return repaired.selectExpr(
        "street_norm", "repair.text AS street_fixed", "size(repair.applied) AS fixes"
    )


def gazetteer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw address points to one location per provider and address."""
    return index_points(Study(spark, data_dir).address_points)


def geocode_cascade(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Geocode normalized addresses, trying the primary provider, the secondary, then the secondary after repair."""
    return Study(spark, data_dir, config).geocoded_addresses


def geocode_interpolate(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Interpolate coordinates for unmatched addresses between the primary provider's neighboring house numbers."""
    study = Study(spark, data_dir, config)
    unmatched = materialize(
        study.geocoded_addresses.filter("tier IS NULL").select(*ADDRESS)
    )
    return interpolate(
        unmatched, study.address_points.filter(col("provider") == PRIMARY)
    )


def area_keyword_fallback(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Label addresses that failed geocoding using a street keyword, falling back to the city."""
    study = Study(spark, data_dir, config)
    unmatched = study.geocoded_addresses.filter("tier IS NULL")
    return unmatched.select(
        *ADDRESS,
        fallback_area(study.rules.area_keywords, config.core_city).alias("neighborhood")
    )


def area_assign(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Label geocoded addresses with their municipality, or with their neighborhood inside the core city.

    A point on a shared boundary produces one row per area. Points in gaps between neighborhoods are dropped.
    """
    study = Study(spark, data_dir, config)
    address_areas = study.placed_addresses
    return address_areas.select(
        *ADDRESS, explode_outer("areas").alias("neighborhood")
    ).filter("neighborhood IS NOT NULL")


def address_neighborhoods(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None
) -> DataFrame:
    """Normalize and geocode every raw home address, then assign area labels by spatial join or text fallback."""
    study = Study(spark, data_dir, config, output_dir)
    labels = study.address_labels
    study.quarantine_boundaries()
    return labels


def nearest_neighborhood(
    spark: SparkSession, data_dir: str, *, config: StudyConfig = DEFAULTS
) -> DataFrame:
    """Find the nearest neighborhood for core-city addresses that fall in a gap in the neighborhood layer."""
    study = Study(spark, data_dir, config)
    address_areas = study.placed_addresses
    unassigned = address_areas.withColumn("area", explode_outer("areas")).filter(
        "area IS NULL"
    )
    gap_points = materialize(unassigned.select(*ADDRESS, "lon", "lat"))
    return null_safe_join(
        gap_points,
        find_nearest_shape(gap_points, study.neighborhoods, "neighborhood"),
        "left",
    ).drop("lon", "lat")


def boundary_vintage_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    new_vintage: int = 2023
) -> DataFrame:
    """Count the patient addresses that would change municipality under the ``new_vintage`` boundaries."""
    study = Study(spark, data_dir, config)
    new_layer = municipalities(study.features, replace(config, vintage=new_vintage))
    return municipality_changes(
        study.geocoded_addresses.filter("tier IS NOT NULL"),
        study.municipalities,
        new_layer,
    )
