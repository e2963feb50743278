"""WGS84 -> UTM projection as native column expressions.

Uses the Krüger series for the transverse Mercator projection as given by
Karney (2011), "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85, truncated after the fourth power of the third flattening n
(truncation error well under a millimetre).  Being plain ``sin``/``sinh``/
``atanh``/``atan2`` columns, it runs inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500_000.0
UTM_FALSE_NORTHING_SOUTH = 10_000_000.0

_N = WGS84_F / (2 - WGS84_F)
# Rectifying radius A and the series coefficients alpha_1..alpha_4.
_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_ALPHA = [
    _N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16 + 41 * _N ** 4 / 180,
    13 * _N ** 2 / 48 - 3 * _N ** 3 / 5 + 557 * _N ** 4 / 1440,
    61 * _N ** 3 / 240 - 103 * _N ** 4 / 140,
    49561 * _N ** 4 / 161280,
]
_C = 2 * math.sqrt(_N) / (1 + _N)


def utm_zone_meridian(zone: int | Column) -> float | Column:
    """Central meridian of a UTM zone in degrees."""
    return zone * 6.0 - 183.0


def utm_zone(lat, lon) -> Column:
    """The UTM zone, 1 to 60, that a point lies in.

    Zones are 6 degrees wide, except that zone 32 is widened over southern
    Norway, and zones 32, 34 and 36 give way to their neighbours over Svalbard.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    norway = (lat >= 56) & (lat < 64) & (lon >= 3) & (lon < 12)
    svalbard = (lat >= 72) & (lon >= 0) & (lon < 42)
    return (F.when(norway, 32)
            .when(svalbard, F.when(lon < 9, 31).when(lon < 21, 33).when(lon < 33, 35).otherwise(37))
            .otherwise(F.pmod(F.floor((lon + 180) / 6), F.lit(60)) + 1).cast("int"))


# Latitude bands of 8 degrees from 80 degrees south; the last one is 12 degrees high.
UTM_BANDS = "CDEFGHJKLMNPQRSTUVWX"


def utm_band(lat) -> Column:
    """The letter of the UTM latitude band that a latitude between 80 S and 84 N lies in."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    band = F.when(lat >= 72, len(UTM_BANDS)).otherwise(F.floor((lat + 80) / 8).cast("int") + 1)
    return F.substring(F.lit(UTM_BANDS), band, F.lit(1))


def in_utm_range(lat, lon) -> Column:
    """Whether UTM covers a point: 80 S to 84 N and any longitude; not for null or NaN."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.coalesce(lat.between(-80, 84) & lon.between(-180, 180), F.lit(False))


def utm_xy(lat, lon, zone: int | Column = 23, south: bool | Column = True) -> tuple[Column, Column]:
    """Easting and northing in metres of WGS84 degrees in the given zone.

    A fixed zone projects all points into the zone of the map they are
    matched against, whatever their own zone; columns give each point its
    own.  Null inputs give null outputs.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    phi = F.radians(lat)
    meridian = utm_zone_meridian(zone)
    lam = F.radians(lon) - (F.radians(meridian) if isinstance(meridian, Column) else F.lit(math.radians(meridian)))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(_C) * F.atanh(F.lit(_C) * sin_phi))
    xi = F.atan2(t, F.cos(lam))
    eta = F.atanh(F.sin(lam) / F.sqrt(F.lit(1.0) + t * t))
    east = eta
    north = xi
    for j, a in enumerate(_ALPHA, start=1):
        east = east + F.lit(a) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
        north = north + F.lit(a) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
    x = F.lit(UTM_FALSE_EASTING) + F.lit(UTM_K0 * _A) * east
    origin = F.when(south if isinstance(south, Column) else F.lit(south), UTM_FALSE_NORTHING_SOUTH).otherwise(0.0)
    y = origin + F.lit(UTM_K0 * _A) * north
    return x, y
