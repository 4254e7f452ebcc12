"""Inverse map projections to longitude and latitude, without a datum shift.

Formulas follow Snyder, "Map Projections: A Working Manual" (1987); the series for the authalic
latitude is from Karney, "On auxiliary latitudes" (2024).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan,
    atan2,
    coalesce,
    degrees,
    greatest,
    least,
    lit,
    sin,
    sinh,
    struct,
    when,
)

DEGREE_DECIMALS = 6

# The GRS80 ellipsoid.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257222101
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))

InverseProjection = Callable[[Column, Column], tuple[Column, Column]]


def geographic(x: Column, y: Column) -> tuple[Column, Column]:
    return x, y


def spherical_mercator(x: Column, y: Column) -> tuple[Column, Column]:
    return degrees(x / EQUATORIAL_RADIUS), degrees(atan(sinh(y / EQUATORIAL_RADIUS)))


def _authalic_q(latitude: float) -> float:
    """Return Snyder's q, which is proportional to the area between the equator and a parallel."""
    sin_lat = math.sin(math.radians(latitude))
    e_sin_lat = ECCENTRICITY * sin_lat
    return (1 - ECCENTRICITY**2) * (
        sin_lat / (1 - e_sin_lat**2) + math.atanh(e_sin_lat) / ECCENTRICITY
    )


def _parallel_radius(latitude: float) -> float:
    """Return Snyder's m, the radius of a parallel in equatorial radii."""
    lat_rad = math.radians(latitude)
    return math.cos(lat_rad) / math.sqrt(1 - (ECCENTRICITY * math.sin(lat_rad)) ** 2)


def _geodetic_latitude(authalic: Column) -> Column:
    n = FLATTENING / (2 - FLATTENING)
    coefficients = (
        4 / 3 * n + 4 / 45 * n**2 - 16 / 35 * n**3 - 2582 / 14175 * n**4,
        46 / 45 * n**2 + 152 / 945 * n**3 - 11966 / 14175 * n**4,
        3044 / 2835 * n**3 + 3802 / 14175 * n**4,
        6059 / 4725 * n**4,
    )
    return sum(
        (
            sin(authalic * (2 * order)) * factor
            for order, factor in enumerate(coefficients, 1)
        ),
        authalic,
    )


@dataclass(frozen=True)
class AlbersEqualArea:
    """An Albers conic projection of the northern hemisphere, with its parameters in degrees."""

    parallels: tuple[float, float]
    origin_lat: float
    origin_lon: float

    def __call__(self, x: Column, y: Column) -> tuple[Column, Column]:
        south, north = self.parallels
        cone = (_parallel_radius(south) ** 2 - _parallel_radius(north) ** 2) / (
            _authalic_q(north) - _authalic_q(south)
        )
        albers_c = _parallel_radius(south) ** 2 + cone * _authalic_q(south)
        apex_dy = (
            EQUATORIAL_RADIUS
            * math.sqrt(albers_c - cone * _authalic_q(self.origin_lat))
            / cone
            - y
        )
        q = (
            albers_c - (x * x + apex_dy * apex_dy) * (cone / EQUATORIAL_RADIUS) ** 2
        ) / cone
        authalic = asin(greatest(least(q / _authalic_q(90), lit(1.0)), lit(-1.0)))
        return degrees(atan2(x, apex_dy)) / cone + self.origin_lon, degrees(
            _geodetic_latitude(authalic)
        )


INVERSE_PROJECTIONS: dict[str, InverseProjection] = {
    "EPSG:4269": geographic,
    "EPSG:3857": spherical_mercator,
    "EPSG:5070": AlbersEqualArea(
        parallels=(29.5, 45.5), origin_lat=23.0, origin_lon=-96.0
    ),
}


def to_lon_lat(vertex: Column, crs: Column) -> Column:
    """Reproject a ``struct<x, y>`` vertex to degrees, rounded to six decimals; an unsupported ``crs`` yields null."""
    x, y = vertex["x"], vertex["y"]

    def to_vertex(lon: Column, lat: Column) -> Column:
        return struct(
            F.round(lon, DEGREE_DECIMALS).alias("x"),
            F.round(lat, DEGREE_DECIMALS).alias("y"),
        )

    return coalesce(
        *(
            when(crs == name, to_vertex(*invert(x, y)))
            for name, invert in INVERSE_PROJECTIONS.items()
        )
    )
