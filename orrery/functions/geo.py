"""Geographic expressions: unit conversion, calendar checks, great-circle angles,
web-map tile coordinates and bilinear blending."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_celsius(fahrenheit) -> Column:
    """(F - 32) * 5 / 9, evaluated in that order."""
    return (_col(fahrenheit) - 32) * 5 / 9


def days_in_month(year, month) -> Column:
    """Length of the month in the proleptic Gregorian calendar (no exceptions on bad input)."""
    y, m = _col(year), _col(month)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def is_valid_date(year, month, day) -> Column:
    """True when (year, month, day) names a calendar date; false for nulls and impossible dates."""
    y, m, d = _col(year), _col(month), _col(day)
    ok = (y.isNotNull() & m.isNotNull() & d.isNotNull() & m.between(1, 12) & (d >= 1)
          & (d <= days_in_month(y, m)))
    return F.coalesce(ok, F.lit(False))


def checked_date(year, month, day) -> Column:
    """The calendar date, or null when it does not exist."""
    return F.when(is_valid_date(year, month, day), F.make_date(_col(year), _col(month), _col(day)))


def central_angle(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle central angle by the spherical law of cosines, in radians.

    Exactly 0 for equal points and pi for antipodes; the cosine is clamped to
    [-1, 1] so rounding never produces NaN.
    """
    a1, o1, a2, o2 = _col(lat1), _col(lon1), _col(lat2), _col(lon2)
    p1, p2 = F.radians(a1), F.radians(a2)
    cosine = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(F.radians(o1) - F.radians(o2))
    clamped = F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))
    return (F.when((a1 == a2) & (o1 == o2), F.lit(0.0))
            .when((a1 == -a2) & (F.abs(o1 - o2) == 180), F.lit(math.pi))
            .otherwise(F.acos(clamped)))


def great_circle_km(lat1, lon1, lat2, lon2) -> Column:
    return central_angle(lat1, lon1, lat2, lon2) * EARTH_RADIUS_KM


def tile_lon(x, zoom) -> Column:
    """Longitude of the west edge of tile column ``x`` at ``zoom`` (real division)."""
    return F.lit(360.0) * _col(x) / F.pow(F.lit(2.0), _col(zoom)) - 180.0


def tile_lat(y, zoom) -> Column:
    """Latitude of the north edge of tile row ``y`` at ``zoom`` (web Mercator)."""
    n = F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * _col(y) / F.pow(F.lit(2.0), _col(zoom)))
    return F.degrees(F.atan(F.sinh(n)))


def bilinear(fx, fy, d00, d01, d10, d11) -> Column:
    """Blend four unit-cell corners; ``dXY`` is the corner at x offset X and y offset Y."""
    fx, fy = _col(fx), _col(fy)
    a = _col(d00) + fx * (_col(d10) - _col(d00))
    b = _col(d01) + fx * (_col(d11) - _col(d01))
    return a + fy * (b - a)
