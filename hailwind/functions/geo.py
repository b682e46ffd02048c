"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

EARTH_RADIUS_MILES = 3958.8


def great_circle_miles(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Return the haversine distance between two points given in degrees; exactly 0 if identical."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    central_angle = nanvl(2 * asin(sqrt(haversine)), pi())
    return EARTH_RADIUS_MILES * central_angle
