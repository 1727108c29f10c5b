"""Points and the Lambert-93 to longitude/latitude reprojection.

Stations are located in Lambert-93 (EPSG:2154), a Lambert conformal conic
projection of the GRS80 ellipsoid; maps need WGS84 degrees (EPSG:4326).  The
inverse projection is closed-form (Snyder, *Map Projections: A Working Manual*,
USGS Professional Paper 1395, 1987, eqs. 14-9 to 15-11 and 3-5), so it is
written as native column arithmetic and needs no geometry library or UDF.
No datum shift is applied: RGF93 and WGS84 agree to well under a metre.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lambert-93 definition: GRS80 ellipsoid, standard parallels 44 and 49 N,
# origin 3 E 46.5 N, false easting 700000 m, false northing 6600000 m.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
LAT_1, LAT_2, LAT_0, LON_0 = 44.0, 49.0, 46.5, 3.0
FALSE_EASTING, FALSE_NORTHING = 700000.0, 6600000.0
LAMBERT93_SRID = 2154


def _cone_constants():
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (LAT_1, LAT_2, LAT_0))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    c = GRS80_A * big_f  # radius scale of the cone
    rho0 = c * t(p0) ** n
    y_pole = FALSE_NORTHING + rho0  # northing of the cone's apex
    return e, n, c, y_pole


E, N, C, Y_POLE = _cone_constants()

# Series coefficients turning the conformal latitude into the geodetic one.
_E2, _E4, _E6, _E8 = E**2, E**4, E**6, E**8
_K2 = _E2 / 2 + 5 * _E4 / 24 + _E6 / 12 + 13 * _E8 / 360
_K4 = 7 * _E4 / 48 + 29 * _E6 / 240 + 811 * _E8 / 11520
_K6 = 7 * _E6 / 120 + 81 * _E8 / 1120
_K8 = 4279 * _E8 / 161280


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def lambert93_to_lon(x: Column | str, y: Column | str) -> Column:
    """Longitude in degrees of a Lambert-93 point; null if a coordinate is null."""
    dx = _c(x) - FALSE_EASTING
    dy = F.lit(Y_POLE) - _c(y)
    return F.lit(LON_0) + F.degrees(F.atan2(dx, dy) / N)


def lambert93_to_lat(x: Column | str, y: Column | str) -> Column:
    """Latitude in degrees of a Lambert-93 point; null if a coordinate is null."""
    dx = _c(x) - FALSE_EASTING
    dy = F.lit(Y_POLE) - _c(y)
    t = F.pow(F.hypot(dx, dy) / C, 1 / N)
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    phi = (
        chi
        + _K2 * F.sin(2 * chi)
        + _K4 * F.sin(4 * chi)
        + _K6 * F.sin(6 * chi)
        + _K8 * F.sin(8 * chi)
    )
    # One step of Snyder's fixed point (eq. 7-9) removes the series'
    # truncation error (about 1e-13 rad) down to rounding.
    s = E * F.sin(phi)
    phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - s) / (1 + s), E / 2))
    return F.degrees(phi)


def lambert93_point(x: Column | str, y: Column | str) -> Column:
    """A Lambert-93 point as struct(x, y, srid); null when a coordinate is null."""
    x, y = _c(x), _c(y)
    point = F.struct(x.alias("x"), y.alias("y"), F.lit(LAMBERT93_SRID).alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)
