"""Linear interpolation of address coordinates between known house numbers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, desc, expr, last

from cohortlab.operators.addresses import ADDRESS, address_key
from cohortlab.operators.joins import null_safe_join

ROAD_KEYS = ("road", "city_key", "state_key", "zip_key")


def _numbered(df: DataFrame) -> DataFrame:
    """Keep rows whose street key starts with a house number, and split the key into ``number`` and ``road``."""
    return df.filter(col("street_key").rlike(r"\A[0-9]{1,6} ")).withColumns(
        {
            "number": expr("try_cast(substring_index(street_key, ' ', 1) AS int)"),
            "road": expr("substring(street_key, instr(street_key, ' ') + 1)"),
        }
    )


def interpolate(addresses: DataFrame, points: DataFrame) -> DataFrame:
    """Interpolate coordinates for ``addresses`` that have a lower and a higher number on their road in ``points``.

    Reference and target numbers are aggregated to one row per road and number before sorting, so the
    six-digit limit bounds the size of every window partition. ``addresses`` is read twice.
    """
    targets = _numbered(addresses.dropna(subset=ADDRESS).withColumns(address_key()))
    house_numbers = (
        _numbered(points)
        .selectExpr(*ROAD_KEYS, "number", "struct(lon, lat, number) AS known")
        .unionByName(
            targets.selectExpr(*ROAD_KEYS, "number", "true AS wanted"),
            allowMissingColumns=True,
        )
        .groupBy(*ROAD_KEYS, "number")
        .agg(F.min("known").alias("known"), bool_or("wanted").alias("wanted"))
    )

    def find_nearest_known(order_by):
        preceding_window = (
            Window.partitionBy(*ROAD_KEYS)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("known", ignorenulls=True).over(preceding_window)

    with_bounds = house_numbers.withColumns(
        {
            "low": find_nearest_known(asc("number")),
            "high": find_nearest_known(desc("number")),
        }
    )
    fraction = "(number - low.number) / (high.number - low.number)"
    return null_safe_join(
        targets, with_bounds.filter("wanted AND low IS NOT NULL AND high IS NOT NULL")
    ).selectExpr(
        *ADDRESS,
        "low.number AS low_no",
        "high.number AS high_no",
        *(
            f"low.{axis} + {fraction} * (high.{axis} - low.{axis}) AS {axis}"
            for axis in ("lon", "lat")
        ),
    )
