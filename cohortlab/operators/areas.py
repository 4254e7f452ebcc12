"""Assign area labels to addresses and aggregate by area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    lit,
    row_number,
    size,
    transform,
    when,
)

from cohortlab.functions.counts import rate_per_thousand
from cohortlab.functions.text import TextPairs, keyword_label
from cohortlab.operators.addresses import RAW_ADDRESS
from cohortlab.operators.joins import null_safe_join
from cohortlab.operators.skew import salt_join_inputs
from cohortlab.operators.spatial_join import ShapeIndex, covering_shapes

OUT_OF_DISTRICT = "Out of district"
UNKNOWN = "Unknown"


def index_areas(municipalities: DataFrame, neighborhoods: DataFrame) -> ShapeIndex:
    """Build one spatial index over both layers so each point needs only one lookup."""
    municipality_cols = ("feature_id", "municipality", "geom")
    neighborhood_cols = ("neighborhood", "geom")
    return ShapeIndex(
        municipalities.select(*municipality_cols).unionByName(
            neighborhoods.select(*neighborhood_cols), allowMissingColumns=True
        )
    )


def with_areas(points: DataFrame, index: ShapeIndex, core_city: str) -> DataFrame:
    """Add ``areas``: the municipalities covering each point, or the covering neighborhoods within the core city.

    A point on a boundary gets the areas on both sides. Points outside all municipalities are labelled
    out of district, and points in a gap between the core city's neighborhoods get no area.
    """
    municipalities = array_compact("_covering.municipality")
    neighborhoods = array_compact("_covering.neighborhood")
    nested_areas = transform(
        municipalities,
        lambda name: when(name == core_city, neighborhoods).otherwise(array(name)),
    )
    areas = when(size(municipalities) > 0, flatten(nested_areas)).otherwise(
        lit([OUT_OF_DISTRICT])
    )
    return (
        index.covering(points, "_covering").withColumn("areas", areas).drop("_covering")
    )


def fallback_area(keywords: TextPairs, core_city: str) -> Column:
    """Infer an unlocated address's area from a keyword in its uncorrected street, falling back to its city."""
    out_of_district = when(col("city_norm") != core_city, OUT_OF_DISTRICT)
    return coalesce(
        keyword_label(col("street_norm"), keywords), out_of_district, lit(UNKNOWN)
    )


def area_labels(keywords: TextPairs, core_city: str) -> Column:
    """Return a non-empty label array: the row's ``areas``, a fallback if geocoding failed, or ``UNKNOWN``."""
    return (
        when(expr("tier IS NOT NULL AND size(areas) > 0"), col("areas"))
        .when(
            expr("tier IS NULL AND street_norm IS NOT NULL"),
            array(fallback_area(keywords, core_city)),
        )
        .otherwise(lit([UNKNOWN]))
    )


def label_areas(df: DataFrame, keywords: TextPairs, core_city: str) -> DataFrame:
    """Explode each row's area labels into a ``neighborhood`` column."""
    return df.withColumn(
        "neighborhood", explode(area_labels(keywords, core_city))
    ).drop("areas")


def join_by_address(
    charts: DataFrame, lookup: DataFrame, street_col: str, hot: Sequence[str] = ()
) -> DataFrame:
    """Left join charts to an address lookup, salting rows whose ``street_col`` value is a hot key."""
    return null_safe_join(
        *salt_join_inputs(charts, lookup, street_col, hot, "patient_id"), "left"
    ).drop("_salt")


def join_area_labels(
    charts: DataFrame, labels: DataFrame, hot_streets: Sequence[str] = ()
) -> DataFrame:
    """Add ``neighborhood`` from precomputed labels keyed by raw address. Unmatched rows get ``UNKNOWN``.

    An address on a boundary has multiple labels, numbered by ``label_no``. Each chart has one row with ``label_no`` 1.
    """
    label_no = (
        row_number()
        .over(Window.partitionBy(*RAW_ADDRESS).orderBy("neighborhood"))
        .alias("label_no")
    )
    labelled = join_by_address(
        charts,
        labels.select(*RAW_ADDRESS, "neighborhood", label_no),
        "street",
        hot_streets,
    )
    return labelled.fillna({"neighborhood": UNKNOWN, "label_no": 1})


def rates_by_area(
    labelled: DataFrame, area_features: DataFrame, population: DataFrame
) -> DataFrame:
    """Compute distinct patients, encounters and admissions per 1,000 resident students by ``neighborhood``.

    ``area_features`` maps features to areas. Population rows are deduplicated, and negative counts, which mark
    uncounted blocks, are excluded. Labels with no matching area, such as ``UNKNOWN``, have null rates.
    """
    blocks = (
        population.filter("students >= 0")
        .distinct()
        .groupBy("feature_id")
        .agg(F.sum("students").alias("students"))
    )
    blocks_by_area = area_features.join(blocks, "feature_id", "left").groupBy(
        "neighborhood"
    )
    counts = labelled.groupBy("neighborhood").agg(
        expr("count(DISTINCT patient_id) AS patients"),
        expr("count(DISTINCT encounter_id) AS encounters"),
        expr("count(DISTINCT if(admission = 1, encounter_id, NULL)) AS admissions"),
    )
    rates = {
        f"{name}_rate": rate_per_thousand(f"{name}s")
        for name in ("patient", "encounter", "admission")
    }
    joined = blocks_by_area.agg(F.sum("students").alias("students")).join(
        counts, "neighborhood", "full"
    )
    return joined.fillna(0, counts.columns[1:]).withColumns(rates)


def municipality_changes(
    points: DataFrame, old_layer: DataFrame, new_layer: DataFrame
) -> DataFrame:
    """Count the addresses and distinct points whose municipality differs between two layers."""
    distinct_points = points.groupBy("lon", "lat").agg(count("*").alias("addresses"))
    combined_layers = old_layer.withColumnRenamed(
        "municipality", "old_label"
    ).unionByName(
        new_layer.withColumnRenamed("municipality", "new_label"),
        allowMissingColumns=True,
    )
    labels = {
        name: array_min(f"covering.{name}") for name in ("old_label", "new_label")
    }
    # Filter on the aggregate: a label predicate would be pushed down and repeat the point-in-polygon test per label.
    return (
        covering_shapes(distinct_points, combined_layers, "covering")
        .withColumns(labels)
        .fillna(OUT_OF_DISTRICT, list(labels))
        .groupBy("old_label", "new_label")
        .agg(
            F.sum("addresses").alias("addresses"),
            expr("count_if(old_label <> new_label) AS points"),
        )
        .filter("points > 0")
    )
