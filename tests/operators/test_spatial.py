"""Test nearest-site search against brute force, and check clustering invariants."""

import math
import random

import pytest

from marketloom.functions.geo import EARTH_RADIUS_KM
from marketloom.operators.clustering import cluster_positions
from marketloom.operators.proximity import nearest_and_within
from tests.support.compare import assert_rows, create_df

POINT_SCHEMA = "point int, lat double, lng double"
SITE_SCHEMA = "site int, lat double, lng double, weight long"


def great_circle_km(point_a, point_b) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = (
        map(math.radians, position) for position in (point_a, point_b)
    )
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
    )


def random_coordinates(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate coordinates in and around a dense city, on both sides of the date line, near a pole, and worldwide."""
    regions = [
        (-25, -22, -48, -45),
        (-1, 1, 179, 180),
        (-1, 1, -180, -179),
        (89, 90, -180, 180),
        (-90, 90, -180, 180),
    ]
    regions += [(-23.52, -23.50, -46.62, -46.60)] * 4
    return [
        (rng.uniform(south, north), rng.uniform(west, east))
        for south, north, west, east in rng.choices(regions, k=count)
    ]


@pytest.mark.parametrize(
    ("site_count", "radius_km"), [(100, 100), (1500, 100), (1500, 6000)]
)
def test_nearest_and_within_matches_brute_force(spark, site_count, radius_km):
    rng = random.Random(11)
    points = random_coordinates(rng, 150)
    positions = random_coordinates(rng, site_count)
    sites = [
        (site, position, 1 + site % 3)
        for site, position in enumerate(positions + positions[:10] + points[:5])
    ]
    expected = []
    for point_id, point in enumerate(points):
        distances = [
            (great_circle_km(point, position), site, weight)
            for site, position, weight in sites
        ]
        km, nearest_site, _ = min(distances)
        expected.append(
            (
                point_id,
                nearest_site,
                km,
                sum(weight for km, _, weight in distances if km <= radius_km),
            )
        )

    result_df = nearest_and_within(
        create_df(
            spark,
            [(point_id, *point) for point_id, point in enumerate(points)],
            POINT_SCHEMA,
        ),
        create_df(
            spark,
            [(site, *position, weight) for site, position, weight in sites],
            SITE_SCHEMA,
        ),
        "point",
        radius_km,
    )
    assert_rows(
        result_df.select("point", "nearest_site", "distance_km", "weight_within"),
        expected,
    )


def test_points_are_preserved_when_there_are_no_sites(spark):
    result_df = nearest_and_within(
        create_df(spark, [(1, 0.0, 0.0)], POINT_SCHEMA),
        create_df(spark, [], SITE_SCHEMA),
        "point",
        100,
    )
    assert_rows(result_df, [(1, 0.0, 0.0, None, None, 0)])


@pytest.mark.parametrize(
    "positions", [[], [(1.0, 2.0)], [(1.0, 2.0), (1.0, 2.0), (1.0, 2.001), (50.0, 2.0)]]
)
def test_one_cluster_per_distinct_position_when_fewer_than_k(spark, positions):
    points_df = create_df(
        spark,
        [(*position, 3) for position in positions],
        "lat double, lng double, weight long",
    )
    actual = cluster_positions(
        points_df, "weight", clusters=8, tolerance=0.01, seed=1
    ).collect()
    assert len(actual) == len(positions)
    assert {row.cluster for row in actual} == set(range(1, len(set(positions)) + 1))
    assert all(
        math.dist((row.lat, row.lng), (row.centre_lat, row.centre_lng)) <= 0.01
        for row in actual
    )
