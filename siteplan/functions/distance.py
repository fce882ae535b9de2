"""Great-circle distances as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteplan.config import EARTH_RADIUS_M, EARTH_RADIUS_MILES


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float) -> Column:
    """Haversine distance in the unit of ``radius``; inputs in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dl = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Site distance in miles (radius 3959)."""
    return haversine(lat1, lon1, lat2, lon2, EARTH_RADIUS_MILES)


def metres(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Road length in metres (radius 6371008.8 m)."""
    return haversine(lat1, lon1, lat2, lon2, EARTH_RADIUS_M)


def in_range(lat: Column, lon: Column) -> Column:
    """Both coordinates present and within [-90, 90] x [-180, 180]."""
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
