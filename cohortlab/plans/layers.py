"""Jobs that prepare the boundary layers."""

from pyspark.sql import DataFrame, SparkSession

from cohortlab.config import DEFAULTS, StudyConfig
from cohortlab.functions.geometry import extent
from cohortlab.operators.addresses import index_points
from cohortlab.operators.boundaries import explode_vertices
from cohortlab.operators.outlines import measure_outlines, build_outline_segments
from cohortlab.operators.spatial_join import spatial_join
from cohortlab.plans.study import Study


def _store_and_summarize(study: Study, name: str, layer: DataFrame) -> DataFrame:
    return (
        study.outputs.table(name)
        .replace(layer)
        .read()
        .withColumns(extent("geom"))
        .drop("geom")
    )


def reproject_layer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Reproject boundary vertices to longitude and latitude, and quarantine features that cannot be reprojected."""
    study = Study(spark, data_dir, output_dir=output_dir)
    study.quarantine_boundaries()
    return explode_vertices(study.features)


def municipality_layer(
    spark: SparkSession,
    data_dir: str,
    *,
    config: StudyConfig = DEFAULTS,
    output_dir: str | None = None
) -> DataFrame:
    """Write the county's municipal boundaries with normalized names, and return the extent of each."""
    study = Study(spark, data_dir, config, output_dir)
    return _store_and_summarize(study, "municipality_layer", study.municipalities)


def neighborhood_layer(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write one geometry per recoded neighborhood name, and return the extent of each."""
    study = Study(spark, data_dir, output_dir=output_dir)
    return _store_and_summarize(study, "neighborhood_layer", study.neighborhoods)


def neighborhood_outlines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write each neighborhood's dissolved outline as segments, and return its area and perimeter."""
    study = Study(spark, data_dir, output_dir=output_dir)
    outlines = study.outputs.table("neighborhood_outlines")
    outlines.replace(build_outline_segments(study.neighborhoods, "neighborhood"))
    return measure_outlines(outlines.read(), study.neighborhoods, "neighborhood")


def points_in_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join indexed address points to every polygon that covers them, including points on a boundary."""
    study = Study(spark, data_dir)
    points = index_points(study.address_points).select("lon", "lat").distinct()
    return spatial_join(
        points, study.features.select("feature_id", "layer", "area_name", "geom")
    )
