"""Normalize home addresses and geocode them against a gazetteer. No address leaves the cluster."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, substring, when

from cohortlab.config import StudyConfig
from cohortlab.functions.text import (
    TextPairs,
    truncate_at_markers,
    replace_first,
    starts_with_any,
    title_case,
)

RAW_ADDRESS = ("street", "city", "state_code", "zip")
ADDRESS = ("street_norm", "city_norm", "state_code", "zip5")
ADDRESS_KEY = ("street_key", "city_key", "state_key", "zip_key")
PRIMARY, SECONDARY = "primary", "secondary"


def is_home_address(config: StudyConfig) -> Column:
    street = col("street")
    return street.isNotNull() & ~starts_with_any(
        street, config.excluded_street_prefixes
    )


def normalize_addresses(df: DataFrame, config: StudyConfig) -> DataFrame:
    """Add ``street_norm``, ``city_norm`` and ``zip5``. ``street_norm`` is null where there is no home address."""
    return df.withColumns(
        {
            "street_norm": when(
                is_home_address(config),
                truncate_at_markers(title_case("street"), config.dwelling_markers),
            ),
            "city_norm": title_case("city"),
            "zip5": substring("zip", 1, 5),
        }
    )


def address_key(columns: Sequence[str] = ADDRESS) -> dict[str, Column]:
    """Build the join key expressions by trimming and uppercasing each of the four address columns."""
    return {
        key: expr(f"upper(trim({column}))")
        for key, column in zip(ADDRESS_KEY, columns, strict=True)
    }


def filter_valid_points(gazetteer: DataFrame) -> DataFrame:
    """Return gazetteer rows with a complete address and in-range coordinates, keyed by address."""
    address_cols = ("street", "city", "state_code", "zip5")
    return (
        gazetteer.dropna(subset=address_cols)
        .filter("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90")
        .withColumns(address_key(address_cols))
        .select("provider", *ADDRESS_KEY, "lon", "lat")
    )


def index_points(points: DataFrame) -> DataFrame:
    """Deduplicate by provider and address key, keeping the minimum (lon, lat) and the number of ``candidates``."""
    return (
        points.groupBy("provider", *ADDRESS_KEY)
        .agg(expr("min(struct(lon, lat)) AS point"), expr("count(*) AS candidates"))
        .select("provider", *ADDRESS_KEY, "point.*", "candidates")
    )


def geocode(df: DataFrame, points: DataFrame, street_fixes: TextPairs) -> DataFrame:
    """Add ``tier``, ``lon`` and ``lat`` to rows with a normalized address. All three are null if there is no match.

    Tier 1 is the primary provider, tier 2 the secondary, and tier 3 the secondary with corrected spelling.
    Both providers are combined in one lookup table, which is shuffled once for both joins. All rows for an
    address go to the same task, so pass distinct addresses rather than one row per resident to avoid skew.
    """
    # One string key is much cheaper to hash and sort than four. Key parts are uppercase, so a lowercase
    # separator can't occur in them, and an address with a null part has too few separators to match.
    join_key = expr(f"concat_ws('x', {', '.join(ADDRESS_KEY)}) AS address_key")
    lookup = points.groupBy(join_key).agg(
        expr(
            f"""array(min(struct(lon, lat)) FILTER (WHERE provider = '{PRIMARY}'),
                      min(struct(lon, lat)) FILTER (WHERE provider = '{SECONDARY}')) AS answers"""
        )
    )

    def join_lookup(addresses: DataFrame, street: Column, output_col: str) -> DataFrame:
        keyed = addresses.withColumn("tried", street).withColumns(
            address_key(["tried", *ADDRESS[1:]])
        )
        joined = keyed.select("*", join_key).join(lookup, "address_key", "left")
        return joined.drop("address_key").withColumnRenamed("answers", output_col)

    street = col("street_norm")
    geocoded = join_lookup(
        join_lookup(df, street, "as_typed"),
        replace_first(street, street_fixes),
        "repaired",
    )
    return geocoded.withColumn(
        "point", expr("coalesce(as_typed[0], as_typed[1], repaired[1])")
    ).selectExpr(
        *df.columns,
        """CASE WHEN as_typed[0] IS NOT NULL THEN 1
                WHEN as_typed[1] IS NOT NULL THEN 2
                WHEN repaired[1] IS NOT NULL THEN 3 END AS tier""",
        "point.*",
    )
