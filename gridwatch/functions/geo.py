"""Spherical geometry as Spark Column expressions (JVM side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridwatch.config import DISTANCE_TIE_DECIMALS, EARTH_RADIUS_M


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    ``2R * atan2(sqrt(h), sqrt(1 - h))`` with
    ``h = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``; the degree
    differences are taken before converting to radians.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = F.radians(_col(lat2) - _col(lat1))
    dlon = F.radians(_col(lon2) - _col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_m) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def lat_half_width_deg(radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> float:
    """Latitude half-width of a search box, in degrees."""
    import math
    return math.degrees(radius_m / earth_radius_m)


def _safe_ratio(numerator: Column, lat) -> Column:
    cos_lat = F.cos(F.radians(_col(lat)))
    ratio = F.when(cos_lat > F.lit(1e-12), numerator / cos_lat).otherwise(F.lit(1.0))
    return F.least(F.lit(1.0), ratio)


def lon_half_width_deg(lat, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> Column:
    """Longitude half-width of a search box at latitude ``lat``, in degrees.

    ``2 * asin(sin(r / 2R) / cos(lat))``; the ``asin`` argument is clamped to 1
    so boxes near the poles span every longitude instead of failing.
    """
    import math
    s = F.lit(math.sin(radius_m / (2.0 * earth_radius_m)))
    return F.degrees(F.lit(2.0) * F.asin(_safe_ratio(s, lat)))


def cap_lon_half_width_deg(lat, radius_m: float, earth_radius_m: float = EARTH_RADIUS_M) -> Column:
    """Largest longitude offset of any point within ``radius_m`` of latitude ``lat``.

    ``asin(sin(r/R) / cos(lat))``: the exact longitude extent of a spherical cap,
    so a box with this half-width contains the whole disc of that radius.  A disc
    that holds a pole reaches every longitude.
    """
    import math
    angle = radius_m / earth_radius_m
    s = F.lit(math.sin(min(angle, math.pi / 2)))
    holds_pole = F.abs(_col(lat)) + F.lit(math.degrees(angle)) >= F.lit(90.0)
    return F.when(holds_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(_safe_ratio(s, lat))))


def tie_distance(distance) -> Column:
    """Distance rounded for tie-breaking between candidates."""
    return F.round(_col(distance), DISTANCE_TIE_DECIMALS)
