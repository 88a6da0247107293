"""Coordinates and distances on a spherical Earth. Latitudes and longitudes are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the great-circle distance using the haversine formula. Identical coordinates give exactly 0."""
    lat_term = sin(radians(col(lat_b) - col(lat_a)) / 2) ** 2
    lng_term = sin(radians(col(lng_b) - col(lng_a)) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Floating-point error can push the haversine slightly outside [0, 1]; abs handles that and preserves nulls.
    return atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding special cases at the poles and date line."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return {
        "x": cos(lat_rad) * cos(lng_rad),
        "y": cos(lat_rad) * sin(lng_rad),
        "z": sin(lat_rad),
    }


def chord_length(km: float) -> float:
    """Return the Euclidean distance between two unit vectors that are ``km`` apart on the surface."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
