"""Column expressions for article coordinates and publisher hostnames."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


class MapView(NamedTuple):
    """An inclusive bounding box in degrees. It crosses the antimeridian if ``west > east``."""

    west: float
    east: float
    south: float
    north: float


WORLD = MapView(west=-180, east=180, south=-90, north=90)


def coordinate(cell: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast also accepts ``NaN``, ``1d`` or hex."""
    number = cell.try_cast("double")
    return F.when(cell.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def geo_point(longitude: Column, latitude: Column) -> Column:
    """Build a ``[longitude, latitude]`` array, in the order that mapping tools expect."""
    return F.array(longitude, latitude)


def get_longitude(location: Column) -> Column:
    """Return the longitude (first element) of a location, or null."""
    return F.get(location, 0)


def get_latitude(location: Column) -> Column:
    """Return the latitude (second element) of a location, or null."""
    return F.get(location, 1)


def in_bounding_box(location: Column, bbox: MapView = WORLD) -> Column:
    """Check that the location has exactly two coordinates and lies within ``bbox``. Never null."""
    longitude = get_longitude(location)
    if bbox.west <= bbox.east:
        in_longitude_range = longitude.between(bbox.west, bbox.east)
    else:
        in_longitude_range = longitude.between(bbox.west, 180) | longitude.between(
            -180, bbox.east
        )
    in_bounds = in_longitude_range & get_latitude(location).between(
        bbox.south, bbox.north
    )
    return F.coalesce((F.size(location) == 2) & in_bounds, F.lit(False))


def url_host(url: Column) -> Column:
    """Extract the host verbatim, without user info or port. Null if the URL or host is invalid."""
    return F.try_parse_url(url, F.lit("HOST"))
