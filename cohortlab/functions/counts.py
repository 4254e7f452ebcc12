"""Column expressions for parsing head counts from strings and computing rates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, trim, try_divide, when

RATE_BASE = 1000.0


def parse_count(cell: Column | str, marker: str | None = None) -> Column:
    """Parse a count of one to nine digits, returning null for the suppression marker or any other value."""
    text = trim(cell)
    is_valid = text.rlike(r"\A[0-9]{1,9}\z")
    if marker is not None and marker.isdigit():
        is_valid &= text != marker
    return when(is_valid, text.try_cast("long"))


def rate_per_thousand(
    count: Column | str, population: Column | str = "students"
) -> Column:
    """Return the rate per 1,000, or null if the population is 0."""
    count = col(count) if isinstance(count, str) else count
    return try_divide(count * RATE_BASE, population)
