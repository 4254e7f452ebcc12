"""Geocoding quality metrics: matches per tier and spelling fix, and mismatches between providers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from cohortlab.functions.geometry import metres_between
from cohortlab.functions.literals import create_literal_df
from cohortlab.functions.text import TextPairs, apply_tracked_edits
from cohortlab.operators.addresses import (
    ADDRESS,
    ADDRESS_KEY,
    PRIMARY,
    SECONDARY,
    address_key,
)


def count_outcomes_by_zip(geocoded: DataFrame) -> DataFrame:
    """Summarize address matches by tier, the match rate and resident ``patients`` per ZIP code."""
    return geocoded.groupBy("zip5").agg(
        expr("count(*) AS addresses"),
        *(expr(f"count_if(tier = {tier}) AS tier_{tier}") for tier in (1, 2, 3)),
        expr("count_if(tier IS NULL) AS unlocated"),
        expr("count(tier) / count(*) AS match_rate"),
        expr("sum(patients) AS patients"),
        expr("sum(if(tier IS NULL, patients, 0)) AS unlocated_patients"),
    )


def count_outcomes_by_fix(geocoded: DataFrame, street_fixes: TextPairs) -> DataFrame:
    """Count the addresses each spelling fix changes, by outcome: matched as typed, matched after repair or unmatched."""
    applied_fixes = apply_tracked_edits(col("street_norm"), street_fixes)["applied"]
    fix_outcomes = geocoded.select(
        explode(applied_fixes).alias("fix_no"), expr("coalesce(tier, 0) AS tier")
    )
    configured_fixes = create_literal_df(
        geocoded.sparkSession,
        [
            {"fix_no": fix_no, "old": old, "new": new}
            for fix_no, (old, new) in enumerate(street_fixes, 1)
        ],
        "fix_no: int, old: string, new: string",
    )
    return (
        fix_outcomes.unionByName(configured_fixes, allowMissingColumns=True)
        .groupBy("fix_no")
        .agg(
            expr("max(old) AS match_text"),
            expr("max(new) AS result_text"),
            expr("count_if(tier IN (1, 2)) AS found_as_typed"),
            expr("count_if(tier = 3) AS found_repaired"),
            expr("count_if(tier = 0) AS unlocated"),
        )
    )


def geocode_by_provider(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Join addresses to the gazetteer index, returning coordinates per address and matching provider."""
    matches = addresses.withColumns(address_key()).join(index, list(ADDRESS_KEY))
    return matches.select(*ADDRESS, "provider", "lon", "lat")


def find_area_mismatches(points_with_areas: DataFrame) -> DataFrame:
    """Return addresses whose ``areas`` differ between the two providers, with the distance between their points."""
    provider_results = points_with_areas.groupBy(*ADDRESS).agg(
        *(
            expr(
                f"min(struct(lon, lat, sort_array(areas) AS areas)) FILTER (WHERE provider = '{name}') AS {alias}"
            )
            for name, alias in ((PRIMARY, "a"), (SECONDARY, "b"))
        )
    )
    return provider_results.filter("a.areas <> b.areas").select(
        *ADDRESS,
        expr("nullif(array_join(a.areas, '; '), '') AS primary_areas"),
        expr("nullif(array_join(b.areas, '; '), '') AS secondary_areas"),
        metres_between(col("a"), col("b")).alias("distance_metres"),
    )
