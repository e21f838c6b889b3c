"""Positions and distances on a spherical Earth, in degrees and metres."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_M = 6_371_000


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range and are not the placeholder (0, 0)."""
    return (
        (F.abs(latitude) <= 90)
        & (F.abs(longitude) <= 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance using the haversine formula. Identical positions give exactly 0."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians(lon2 - lon1) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1).otherwise(haversine)))


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z in metres, avoiding grid discontinuities at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    xy_radius = EARTH_RADIUS_M * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def arc_to_chord_m(arc: float | np.ndarray) -> float | np.ndarray:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_M * np.sin(np.minimum(arc / (2 * EARTH_RADIUS_M), np.pi / 2))
    )


def chord_to_arc_m(chord: float | np.ndarray) -> float | np.ndarray:
    """Convert a straight-line (chord) distance to a great-circle distance."""
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1))
