"""Projection and distance expressions built from Spark's trigonometric functions.

The transverse Mercator projection uses the Krueger series of order n^6
(Karney, "Transverse Mercator with an accuracy of a few nanometers",
J. Geodesy 85, 2011).  Constants are computed once on the driver and the
per-row work stays in whole-stage generated code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator projection on an ellipsoid."""

    a: float
    inv_f: float
    lon0: float
    k0: float
    false_easting: float
    false_northing: float

    def constants(self) -> tuple[float, float, list[float]]:
        f = 1.0 / self.inv_f
        n = f / (2.0 - f)
        e = math.sqrt(f * (2.0 - f))
        n2, n3, n4, n5, n6 = n ** 2, n ** 3, n ** 4, n ** 5, n ** 6
        big_a = self.a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0 + n6 / 256.0)
        alpha = [
            n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180 - 127 * n5 / 288 + 7891 * n6 / 37800,
            13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440 + 281 * n5 / 630 - 1983433 * n6 / 1935360,
            61 * n3 / 240 - 103 * n4 / 140 + 15061 * n5 / 26880 + 167603 * n6 / 181440,
            49561 * n4 / 161280 - 179 * n5 / 168 + 6601661 * n6 / 7257600,
            34729 * n5 / 80640 - 3418889 * n6 / 1995840,
            212378941 * n6 / 319334400,
        ]
        return e, big_a, alpha


# SIRGAS 2000 / UTM zone 23S (EPSG:31983): GRS80, central meridian -45.
UTM_23S = TransverseMercator(a=6378137.0, inv_f=298.257222101, lon0=-45.0, k0=0.9996,
                             false_easting=500000.0, false_northing=10000000.0)

# Longitude and latitude in degrees, and the codes of SIRGAS 2000 / UTM zones 18S to 25S.  WGS84 and SIRGAS 2000 count
# as the same datum.
CRS84 = "CRS84"
UTM_SOUTH = {f"EPSG:{31960 + zone}": zone for zone in range(18, 26)}


def known_system(name: Column) -> Column:
    """The system that a layer's ``crs`` names (in any of the usual forms), null if it is none of those above."""
    code = F.regexp_extract(name, r"(?i)(?:^|:)(CRS84|EPSG:{1,2}(?:[\d.]+:)?\d+)$", 1)
    short = F.upper(F.regexp_replace(code, r":.*:", ":"))
    return F.when(short.isin(CRS84, *UTM_SOUTH), short)


def project_to(system: Column, lat: Column, lon: Column) -> Column:
    """struct(x, y) of WGS84 degrees in a known system, which may differ from row to row."""
    meridian = F.substring_index(system, ":", -1).try_cast("int") * 6 - (31960 * 6 + 183)
    plain = F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lon.alias("x"), lat.alias("y")))
    return F.when(system == CRS84, plain).when(system.isin(*UTM_SOUTH), project(lat, lon, UTM_23S, meridian.cast("double")))


def project(lat: Column, lon: Column, proj: TransverseMercator = UTM_23S, meridian: Column | None = None) -> Column:
    """struct(x, y) in metres for WGS84 degrees; null when either input is null or NaN.

    ``meridian`` takes the place of the projection's own central meridian.
    """
    e, big_a, alpha = proj.constants()
    phi = F.radians(lat)
    dlam = F.radians(lon - (F.lit(proj.lon0) if meridian is None else meridian))
    sin_phi = F.sin(phi)
    t = F.sinh(F.atanh(sin_phi) - F.lit(e) * F.atanh(F.lit(e) * sin_phi))
    scale = proj.k0 * big_a

    def metres(point: Column) -> Column:
        xi, eta = point["xi"], point["eta"]
        sx, sy = eta, xi
        for j, aj in enumerate(alpha, start=1):
            sx = sx + F.lit(aj) * F.cos(F.lit(2.0 * j) * xi) * F.sinh(F.lit(2.0 * j) * eta)
            sy = sy + F.lit(aj) * F.sin(F.lit(2.0 * j) * xi) * F.cosh(F.lit(2.0 * j) * eta)
        x = F.lit(proj.false_easting) + F.lit(scale) * sx
        y = F.lit(proj.false_northing) + F.lit(scale) * sy
        return F.struct(x.alias("x"), y.alias("y"))

    # An array of one point, so that xi and eta are worked out once and not for each term of the series: spelled out, the
    # series makes a method that is too long for the JVM to compile.
    sphere = F.transform(F.array(t), lambda t: F.struct(
        F.atan2(t, F.cos(dlam)).alias("xi"), F.atanh(F.sin(dlam) / F.sqrt(F.lit(1.0) + t * t)).alias("eta")))
    valid = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    return F.when(valid, F.transform(sphere, metres)[0])


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                   radius: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
