"""Validate, reproject, label and dissolve the features of polygon layers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cohortlab.config import StudyConfig
from cohortlab.functions.geometry import map_vertices
from cohortlab.functions.projections import INVERSE_PROJECTIONS, to_lon_lat
from cohortlab.functions.text import remove_first, title_case
from cohortlab.sources.rules import Aliases, with_alias


def _rejection_reason() -> Column:
    geometry_check_sql = """
        CASE WHEN geom IS NULL OR size(flatten(flatten(geom))) = 0 THEN 'no_vertices'
             WHEN forall(flatten(flatten(geom)), v -> abs(v.x) < double('inf') AND abs(v.y) < double('inf'))
                  IS NOT TRUE THEN 'bad_coordinates' END"""
    return when(
        col("crs").isin(*INVERSE_PROJECTIONS), expr(geometry_check_sql)
    ).otherwise("unknown_crs")


def find_invalid_features(boundaries: DataFrame) -> DataFrame:
    """Return features with an unknown CRS or invalid geometry, along with the rejection ``reason``."""
    return boundaries.withColumn("reason", _rejection_reason()).filter(
        "reason IS NOT NULL"
    )


def reproject(boundaries: DataFrame) -> DataFrame:
    """Drop invalid features and reproject ``geom`` to longitude and latitude in degrees."""
    crs = col("crs")
    lon_lat_geom = map_vertices("geom", lambda vertex: to_lon_lat(vertex, crs))
    return (
        boundaries.filter(_rejection_reason().isNull())
        .withColumn("geom", lon_lat_geom)
        .drop("crs")
    )


def explode_vertices(features: DataFrame) -> DataFrame:
    """Explode geometries into one row per vertex, with 1-based polygon, ring and vertex indexes."""
    return (
        features.selectExpr("feature_id", "posexplode_outer(geom) AS (polygon, rings)")
        .selectExpr("feature_id", "polygon", "posexplode(rings) AS (ring, points)")
        .selectExpr(
            "feature_id", "polygon", "ring", "posexplode(points) AS (vertex, point)"
        )
        .selectExpr(
            "feature_id",
            "polygon + 1 AS polygon_no",
            "ring + 1 AS ring_no",
            "vertex + 1 AS vertex_no",
            "point.x AS lon",
            "point.y AS lat",
        )
    )


def municipalities(features: DataFrame, config: StudyConfig) -> DataFrame:
    """Select municipal features for the study's county and vintage, stripping legal affixes from their names."""
    return features.filter(
        (col("layer") == "municipality")
        & (col("state_code") == config.state_code)
        & (col("county") == config.county)
        & (col("vintage") == config.vintage)
    ).select(
        "feature_id",
        title_case(remove_first(col("area_name"), config.municipal_affixes)).alias(
            "municipality"
        ),
        "geom",
    )


def dissolve(features: DataFrame, label_col: str) -> DataFrame:
    """Combine ``features`` into one multipolygon per label, preserving coverage and internal boundaries."""
    return features.groupBy(label_col).agg(
        expr("count(*) AS features"),
        expr(
            "flatten(sort_array(collect_list(struct(feature_id, geom))).geom) AS geom"
        ),
    )


def select_neighborhood_features(features: DataFrame, recodes: Aliases) -> DataFrame:
    """Select the core city's neighborhood features and add the recoded name as ``neighborhood``."""
    return with_alias(
        features.filter("layer = 'neighborhood'"), "neighborhood", "area_name", recodes
    )


def neighborhoods(features: DataFrame, recodes: Aliases) -> DataFrame:
    """Return the core city's neighborhoods, dissolved by recoded name."""
    return dissolve(select_neighborhood_features(features, recodes), "neighborhood")
