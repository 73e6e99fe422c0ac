"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from nimbostar.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Compute the haversine distance between two coordinates in km."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    hav_angle = haversine(lat1, lat2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * haversine(lon1, lon2)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def unit_vector(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert a coordinate to x, y and z on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
