"""Validate spatial operators against exact arithmetic and brute-force references."""

import math
import random
from fractions import Fraction
from itertools import product

import pytest

from cohortlab.operators.areas import index_areas, with_areas
from cohortlab.operators.boundaries import reproject, find_invalid_features
from cohortlab.operators.nearest import find_nearest_shape
from cohortlab.operators.outlines import measure_outlines, build_outline_segments
from cohortlab.operators.spatial_join import spatial_join
from cohortlab.plans.layers import neighborhood_outlines
from cohortlab.plans.study import Study
from cohortlab.storage.outputs import OutputStore
from tests.support import assert_same_rows, assert_scalable_plan, physical_plan

GEOM_SCHEMA = "geom array<array<array<struct<x: double, y: double>>>>"


def make_ring(*vertices):
    return [(float(x), float(y)) for x, y in (*vertices, vertices[0])]


def make_box(west, south, east, north):
    return make_ring((west, south), (east, south), (east, north), (west, north))


def edges(rings):
    return [edge for ring in rings for edge in zip(ring, ring[1:] + ring[:1])]


def exactly_covers(rings, point) -> bool:
    x, y = map(Fraction, point)
    crossings = 0
    for start, end in edges(rings):
        x1, y1, x2, y2 = map(Fraction, (*start, *end))
        if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(
            start, end
        ) <= point <= max(start, end):
            return True
        crossings += (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
    return crossings % 2 == 1


@pytest.mark.parametrize("broadcast_edges", [0, 10_000])
def test_spatial_join_matches_exact_brute_force(spark, broadcast_edges):
    rng = random.Random(3)

    def make_random_ring():
        return [
            (float(rng.randint(-6, 6)), float(rng.randint(-6, 6)))
            for _ in range(rng.randint(1, 7))
        ]

    def make_random_polygon():
        return [make_random_ring() for _ in range(rng.randint(1, 2))]

    shapes = [
        [make_random_polygon() for _ in range(rng.randint(1, 2))] for _ in range(15)
    ]
    shapes += [
        [[make_box(-4, -4, 4, 4), make_box(-1, -1, 1, 1)]],
        [[make_box(-1e7, -1e7, 1e7, 1e7)]],
        [[[]], [], [make_box(0, 0, 1, 1)]],
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-13, 14), repeat=2)]
    joined_df = spatial_join(
        spark.createDataFrame([*points, (None, None)], "lon double, lat double"),
        spark.createDataFrame(list(enumerate(shapes)), f"shape int, {GEOM_SCHEMA}"),
        broadcast_edges,
    )
    expected = [
        (*point, shape_id)
        for point in points
        for shape_id, shape in enumerate(shapes)
        if any(exactly_covers(rings, point) for rings in shape)
    ]
    assert_same_rows(joined_df, expected)
    assert_scalable_plan(joined_df)
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == (broadcast_edges > 0)


def test_area_assignment_on_boundaries_in_gaps_and_outside_district(spark):
    municipalities = [
        (1, "Core", [[make_box(0, 0, 4, 4), make_box(3, 1, 3.5, 2)]]),
        (2, "Suburb", [[make_box(4, 0, 8, 4)]]),
    ]
    neighborhoods = [
        ("Joined", [[make_box(0, 0, 1, 2)], [make_box(1, 0, 2, 2)]]),
        ("Spilling", [[make_box(2, 0, 5, 2)]]),
    ]
    cases = [
        (1.0, 1.0, ["Joined"]),
        (2.0, 1.0, ["Joined", "Spilling"]),
        (1.0, 3.0, []),
        (4.0, 1.0, ["Spilling", "Suburb"]),
        (4.0, 3.0, ["Suburb"]),
        (4.5, 1.0, ["Suburb"]),
        (3.25, 1.5, ["Out of district"]),
        (-50.0, 1.0, ["Out of district"]),
    ]
    index = index_areas(
        spark.createDataFrame(
            municipalities, f"feature_id long, municipality string, {GEOM_SCHEMA}"
        ),
        spark.createDataFrame(neighborhoods, f"neighborhood string, {GEOM_SCHEMA}"),
    )
    actual_df = with_areas(
        spark.createDataFrame([case[:2] for case in cases], "lon double, lat double"),
        index,
        "Core",
    )
    assert_same_rows(actual_df.selectExpr("lon", "lat", "sort_array(areas)"), cases)


def test_invalid_features_are_rejected_with_reason(spark):
    features = [
        ("EPSG:4269", [[make_box(0, 0, 1, 1)], []], None),
        ("LOCAL:FEET", [[make_box(0, 0, 1, 1)]], "unknown_crs"),
        (None, [[make_box(0, 0, 1, 1)]], "unknown_crs"),
        ("EPSG:4269", None, "no_vertices"),
        ("EPSG:4269", [[[]]], "no_vertices"),
        ("EPSG:4269", [[make_box(0, 0, 1, 1)], None], "bad_coordinates"),
        ("EPSG:4269", [[make_box(0, 0, 1, 1), None]], "bad_coordinates"),
        *(
            ("EPSG:3857", [[[(0.0, 0.0), vertex]]], "bad_coordinates")
            for vertex in (None, (None, 0.0), (0.0, math.nan))
        ),
        ("EPSG:5070", [[[(-math.inf, 0.0)]]], "bad_coordinates"),
    ]
    layer_df = spark.createDataFrame(
        features, f"crs string, {GEOM_SCHEMA}, expected string"
    )
    assert_same_rows(
        find_invalid_features(layer_df).select("expected", "reason"),
        [(row[2], row[2]) for row in features[1:]],
    )
    assert_same_rows(reproject(layer_df).select("expected"), [(None,)])


def distance_to_segment(point, start, end) -> float:
    p, a, b = (complex(*coords) for coords in (point, start, end))
    projection = 0 if a == b else min(1, max(0, ((p - a) / (b - a)).real))
    return abs(p - a - projection * (b - a))


def test_nearest_shape_matches_brute_force_at_any_distance(spark):
    rng = random.Random(4)
    shapes = {
        f"s{x}{y}": [make_box(x, y, x + 0.5, y + 0.75)]
        for x, y in product(range(5), repeat=2)
    }
    points = [(rng.uniform(-1, 6), rng.uniform(-1, 6)) for _ in range(400)] + [
        (0.75, 0.5),
        (40.0, -30.0),
    ]
    actual_df = find_nearest_shape(
        spark.createDataFrame(points * 2, "lon double, lat double"),
        spark.createDataFrame(
            [(name, [rings]) for name, rings in shapes.items()],
            f"name string, {GEOM_SCHEMA}",
        ),
        "name",
    )

    def find_nearest_brute_force(point):
        distance, name = min(
            (distance_to_segment(point, *edge), name)
            for name in shapes
            for edge in edges(shapes[name])
        )
        return (*point, name, distance)

    assert_same_rows(actual_df, map(find_nearest_brute_force, points))
    assert_scalable_plan(actual_df)


def measure_shapes(spark, shapes: dict):
    layer_df = spark.createDataFrame(
        list(shapes.items()), f"name string, {GEOM_SCHEMA}"
    )
    return measure_outlines(build_outline_segments(layer_df, "name"), layer_df, "name")


def test_outlines_match_known_areas_and_perimeters(spark):
    sqrt2 = math.sqrt(2)
    cases = {
        "adjoining": ([[make_box(0, 0, 1, 1)], [make_box(1, 0, 2, 1)[::-1]]], 2.0, 6.0),
        "adjoining in part": (
            [[make_box(0, 0, 1, 3)], [make_box(1, 1, 2, 2)]],
            4.0,
            10.0,
        ),
        "drawn twice": ([[make_box(0, 0, 1, 1)], [make_box(0, 0, 1, 1)]], 1.0, 4.0),
        "hole": ([[make_box(0, 0, 3, 3), make_box(1, 1, 2, 2)]], 8.0, 16.0),
        "filled hole": (
            [[make_box(0, 0, 3, 3), make_box(1, 1, 2, 2)], [make_box(1, 1, 2, 2)]],
            9.0,
            12.0,
        ),
        "spike": (
            [[make_ring((0, 0), (1, 0), (5, 0), (1, 0), (1, 1), (0, 1))]],
            1.0,
            4.0,
        ),
        "bow tie": ([[make_ring((0, 0), (2, 2), (2, 0), (0, 2))]], 2.0, 4 + 4 * sqrt2),
        "slanted seam": (
            [[make_ring((0, 0), (3, 0), (3, 3))], [make_ring((1, 1), (2, 2), (1, 2))]],
            5.0,
            8 + 2 * sqrt2,
        ),
        "star": (
            [[make_box(-2, -2, 2, 2)], [make_ring((3, 0), (0, 3), (-3, 0), (0, -3))]],
            20.0,
            8 + 8 * sqrt2,
        ),
        "line": ([[make_ring((0, 0), (1, 1))]], 0.0, 0.0),
        "point": ([[make_ring((0, 0))]], 0.0, 0.0),
    }
    actual_df = measure_shapes(spark, {name: case[0] for name, case in cases.items()})
    assert_same_rows(actual_df, [(name, *case[1:]) for name, case in cases.items()])


def test_outlines_of_overlapping_sheared_boxes_match_tile_counts(spark):
    rng = random.Random(5)
    basis_x = complex(0.003001, 0.000707)
    basis_y = complex(-0.001103, 0.002009)

    def to_lon_lat(x, y):
        point = complex(-100.5, 43.25) + x * basis_x + y * basis_y
        return round(point.real, 6), round(point.imag, 6)

    shapes, expected = {}, []
    for name in map(str, range(25)):
        bounds = [
            (*sorted(rng.sample(range(8), 2)), *sorted(rng.sample(range(8), 2)))
            for _ in range(5)
        ]
        shapes[name] = [
            [[to_lon_lat(*vertex) for vertex in make_box(w, s, e, n)]]
            for w, e, s, n in bounds
        ]
        tiles = {
            tile for w, e, s, n in bounds for tile in product(range(w, e), range(s, n))
        }
        half_perimeter = sum(
            ((x, y + 1) not in tiles) * abs(basis_x)
            + ((x + 1, y) not in tiles) * abs(basis_y)
            for x, y in tiles
        )
        expected.append(
            (
                name,
                len(tiles) * (basis_x.conjugate() * basis_y).imag,
                2 * half_perimeter,
            )
        )
    assert_same_rows(measure_shapes(spark, shapes), expected)


def test_neighborhood_outlines_dissolve_shared_boundaries(spark, tiny_dir, tmp_path):
    """The sample neighborhoods meet vertex to vertex without overlap, so their areas and perimeters are simple sums."""

    def ring_area(ring):
        exact_ring = [tuple(map(Fraction, point)) for point in ring]
        return (
            abs(sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in edges([exact_ring])))
            / 2
        )

    expected = []
    for name, _, geom in Study(spark, tiny_dir).neighborhoods.collect():
        undirected_edges = [
            tuple(sorted(edge)) for rings in geom for edge in edges(rings)
        ]
        perimeter = sum(
            math.dist(*edge)
            for edge in undirected_edges
            if undirected_edges.count(edge) == 1
        )
        expected.append(
            (
                name,
                float(
                    sum(
                        ring_area(outer) - sum(map(ring_area, holes))
                        for outer, *holes in geom
                    )
                ),
                perimeter,
            )
        )
    assert_same_rows(
        neighborhood_outlines(spark, tiny_dir, output_dir=tmp_path), expected
    )

    segments_df = OutputStore(spark, tmp_path).table("neighborhood_outlines").read()
    assert_same_rows(
        segments_df.select("neighborhood", "x1", "y1"),
        segments_df.select("neighborhood", "x2", "y2").collect(),
    )
