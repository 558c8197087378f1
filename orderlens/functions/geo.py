"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from orderlens.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    from_lat: ColumnOrName,
    from_lng: ColumnOrName,
    to_lat: ColumnOrName,
    to_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    lat_a, lng_a, lat_b, lng_b = (
        radians(degrees) for degrees in (from_lat, from_lng, to_lat, to_lng)
    )
    lat_term = sin((lat_b - lat_a) / 2) ** 2
    lng_term = cos(lat_a) * cos(lat_b) * sin((lng_b - lng_a) / 2) ** 2
    haversine = lat_term + lng_term
    # Floating-point error can push the value just outside [0, 1], where sqrt or asin is undefined.
    bounded = when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(bounded))
