"""Coordinates and distances on a spherical Earth. Arguments are column names or SQL expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle (haversine) distance between two coordinates given in degrees."""
    haversine = (
        f"pow(sin(radians(({lat_b}) - ({lat_a})) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians(({lon_b}) - ({lon_a})) / 2), 2)"
    )
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Return Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in km.

    A grid over these coordinates needs no special handling for the poles or the antimeridian.
    """
    xy_radius = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({longitude}))"),
        "y": expr(f"{xy_radius} * sin(radians({longitude}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({latitude}))"),
    }


def chord_km(arc_km: float) -> float:
    """Return the chord length between two points that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
