"""Timestamp and school calendar expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    make_date,
    when,
)

GRADES = ("K", *(str(number) for number in range(1, 13)))
FIRST_SCHOOL_MONTH = 9
KINDERGARTEN_AGE = 5
DAYS_PER_YEAR = 365.25


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to the later timestamp ``end``."""
    return floor((end - start).cast("long") / 60)


def school_year(day: Column | str, limits: tuple[int, int] | None = None) -> Column:
    """Return the year of the most recent 1 September on or before ``day``.

    If ``limits`` is given, the result is clamped to that range and a null day maps to the lower bound.
    """
    year = F.year(add_months(day, 1 - FIRST_SCHOOL_MONTH))
    if limits is None:
        return year
    return least(greatest(year, lit(limits[0])), lit(limits[1]))


def school_age(birth_date: Column | str, year: Column | str) -> Column:
    """Return the age on the first day of the school year, in whole years of 365.25 days."""
    first_day = make_date(year, lit(FIRST_SCHOOL_MONTH), lit(1))
    return floor(datediff(first_day, birth_date) / DAYS_PER_YEAR).cast("int")


def grade_for_age(age: Column) -> Column:
    """Map an age to a grade: 'K' up to kindergarten age, then '1', '2' and so on with no upper bound."""
    return when(age <= KINDERGARTEN_AGE, "K").otherwise(
        (age - KINDERGARTEN_AGE).cast("string")
    )


def grade_number(grade: Column) -> Column:
    """Return a grade's sort order in reports: 1 for 'K', 2 for '1' and so on."""
    return when(grade == "K", 1).otherwise(grade.try_cast("int") + 1)
