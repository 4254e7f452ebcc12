"""Deterministic weighted k-means for geographic points.

Spark ML's k-means initializes by sampling, so its result depends on the partitioning, and it scans
all points in each of its many iterations. Here the search runs on a fixed-size raster, and only
the last few iterations of Lloyd's algorithm scan the full data, using exact sums.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from cohortlab.storage.scratch import materialize

RASTER_SIDE = 32
RESTARTS = 8
MAX_PASSES = 100
TOLERANCE_DEGREES = 5e-4

Point = tuple[float, float]

# Decimal sums are exact, so they don't depend on the order in which rows are added.
WEIGHTED_MEANS = tuple(
    f"double(sum(cast({axis} AS decimal(15, 12)) * weight)) / sum(weight) AS {axis}"
    for axis in ("lon", "lat")
)


def _raster(points: DataFrame) -> np.ndarray:
    """Rasterize the points and return the weighted mean lon and lat and total weight of each non-empty cell."""
    west, east, south, north = (
        points.selectExpr("min(lon)", "max(lon)", "min(lat)", "max(lat)")
        .fillna(0)
        .first()
    )
    cell_size = (max(east - west, north - south) + 1e-9) / RASTER_SIDE
    cells = points.groupBy(
        floor((col("lon") - west) / cell_size), floor((col("lat") - south) / cell_size)
    )
    summary = cells.agg(
        *map(expr, WEIGHTED_MEANS), F.sum("weight").alias("weight")
    ).select("lon", "lat", "weight")
    return np.array(sorted(summary.collect()), dtype=float)


def _seed_centres(raster: np.ndarray, num_clusters: int) -> list[Point]:
    """Return initial centres from the best of several k-means++ runs on the raster (Arthur and Vassilvitskii, 2007)."""
    coords, weights = raster[:, :2], raster[:, 2]

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (coords[:, :1] - centres[:, 0]) ** 2 + (
            coords[:, 1:] - centres[:, 1]
        ) ** 2

    def run_kmeans(seed: int) -> tuple[float, list[Point]]:
        rng = np.random.default_rng(seed)
        centres, sampling_weights = coords[:0], weights
        while len(centres) < num_clusters and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(coords, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(MAX_PASSES):
            labels = squared_distances(centres).argmin(axis=1)
            masks = (labels == label for label in np.unique(labels))
            means = [
                np.average(coords[mask], axis=0, weights=weights[mask])
                for mask in masks
            ]
            if np.array_equal(means, centres):
                break
            centres = np.array(means)
        return weights @ squared_distances(centres).min(axis=1), sorted(
            map(tuple, centres.tolist())
        )

    return min(map(run_kmeans, range(RESTARTS)))[1]


def _assign_to_centres(points: DataFrame, centres: list[Point]) -> DataFrame:
    centre_exprs = (
        f"struct(hypot(lon - {lon!r}D, lat - {lat!r}D) AS distance,"
        f" {site_no} AS site_no, {lon!r}D AS site_lon, {lat!r}D AS site_lat)"
        for site_no, (lon, lat) in enumerate(centres, 1)
    )
    nearest = expr(f"array_min(array({', '.join(centre_exprs)}))")
    return points.withColumn("site", nearest).select(*points.columns, "site.*")


def cluster_points(points: DataFrame, num_clusters: int) -> DataFrame:
    """Group distinct points with ``lon``, ``lat`` and an integer ``weight`` into non-empty clusters.

    Adds ``site_no``, ``site_lon`` and ``site_lat`` of the nearest centre. Every centre lies within
    ``TOLERANCE_DEGREES`` of the weighted mean of its points.
    """
    points = materialize(points)
    raster = _raster(points)
    centres = _seed_centres(raster, num_clusters) if len(raster) else [(0.0, 0.0)]
    for _ in range(MAX_PASSES):
        assigned = _assign_to_centres(points, centres)
        outlier = expr(
            "if(count(*) > 1, max(struct(distance, lon, lat)), NULL) AS outlier"
        )
        sites = sorted(
            assigned.groupBy("site_no")
            .agg(*map(expr, WEIGHTED_MEANS), outlier)
            .collect()
        )
        # Reseed missing clusters at the points farthest from their assigned centres.
        outliers = sorted(
            (site.outlier for site in sites if site.outlier), reverse=True
        )[: num_clusters - len(sites)]
        shifts = (
            math.dist((site.lon, site.lat), centres[site.site_no - 1]) for site in sites
        )
        if not outliers and all(shift <= TOLERANCE_DEGREES for shift in shifts):
            return assigned.drop("distance")
        centres = sorted((point.lon, point.lat) for point in (*sites, *outliers))
    raise RuntimeError(f"the clusters did not settle in {MAX_PASSES} passes")
