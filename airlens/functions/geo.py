"""WGS84 latitude/longitude to SAD69 / UTM zone 23S (EPSG:29193) metres.

Steps: geodetic to geocentric on WGS84 at height 0, a fixed datum shift,
back to geodetic on the SAD69 ellipsoid (Bowring), then the transverse
Mercator projection by the fourth-order Krüger series (Karney 2011).

The same algebra runs over Python floats (tests) and Spark columns (jobs);
``_MathOps`` supplies the primitive functions for each.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
# SAD69 ellipsoid and the geocentric shift from WGS84 to SAD69, in metres.
SAD69_A = 6378160.0
SAD69_F = 1 / 298.25
SAD69_SHIFT = (67.35, -3.88, 38.22)
# UTM zone 23S.
CENTRAL_MERIDIAN = -45.0
SCALE = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 10000000.0


class _MathOps:
    def __init__(self, spark: bool):
        if spark:
            self.sin, self.cos, self.sqrt = F.sin, F.cos, F.sqrt
            self.atan2, self.sinh, self.cosh = F.atan2, F.sinh, F.cosh
            self.atanh, self.radians, self.degrees = F.atanh, F.radians, F.degrees
        else:
            self.sin, self.cos, self.sqrt = math.sin, math.cos, math.sqrt
            self.atan2, self.sinh, self.cosh = math.atan2, math.sinh, math.cosh
            self.atanh, self.radians, self.degrees = math.atanh, math.radians, math.degrees


def _to_geocentric(m, lat, lon):
    e2 = WGS84_F * (2 - WGS84_F)
    phi, lam = m.radians(lat), m.radians(lon)
    sphi = m.sin(phi)
    n = WGS84_A / m.sqrt(1 - e2 * sphi * sphi)
    return (n * m.cos(phi) * m.cos(lam), n * m.cos(phi) * m.sin(lam), n * (1 - e2) * sphi)


def _to_geodetic_sad69(m, x, y, z):
    a, f = SAD69_A, SAD69_F
    b = a * (1 - f)
    e2 = f * (2 - f)
    ep2 = e2 / (1 - e2)
    p = m.sqrt(x * x + y * y)
    theta = m.atan2(z * a, p * b)
    st, ct = m.sin(theta), m.cos(theta)
    phi = m.atan2(z + ep2 * b * st * st * st, p - e2 * a * ct * ct * ct)
    return phi, m.atan2(y, x)


def _kruger_coefficients(f):
    n = f / (2 - f)
    big_a = 1 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alphas = (
        n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
        13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
        61 * n ** 3 / 240 - 103 * n ** 4 / 140,
        49561 * n ** 4 / 161280,
    )
    e = 2 * math.sqrt(n) / (1 + n)
    return big_a, alphas, e


def _transverse_mercator(m, phi, lam):
    big_a, alphas, e = _kruger_coefficients(SAD69_F)
    dlam = lam - math.radians(CENTRAL_MERIDIAN)
    sphi = m.sin(phi)
    t = m.sinh(m.atanh(sphi) - e * m.atanh(e * sphi))
    xi = m.atan2(t, m.cos(dlam))
    eta = m.atanh(m.sin(dlam) / m.sqrt(1 + t * t))
    east, north = eta, xi
    for j, alpha in enumerate(alphas, start=1):
        east = east + alpha * m.cos(2 * j * xi) * m.sinh(2 * j * eta)
        north = north + alpha * m.sin(2 * j * xi) * m.cosh(2 * j * eta)
    k = SCALE * SAD69_A * big_a
    return FALSE_EASTING + k * east, FALSE_NORTHING + k * north


def project_utm_point(lat: float, lon: float) -> tuple[float, float]:
    """Plain-Python projection of one point; used to check the column form."""
    m = _MathOps(spark=False)
    x, y, z = _to_geocentric(m, lat, lon)
    dx, dy, dz = SAD69_SHIFT
    phi, lam = _to_geodetic_sad69(m, x + dx, y + dy, z + dz)
    return _transverse_mercator(m, phi, lam)


def with_utm(df: DataFrame, lat: str, lon: str, x_out: str = "x", y_out: str = "y") -> DataFrame:
    """Add projected easting/northing columns.

    The formula is staged over three ``select`` steps so each expression tree
    stays small; Catalyst collapses the projections into one codegen stage.
    """
    m = _MathOps(spark=True)
    base = df.columns
    keep = [F.col(c) for c in base if c not in (x_out, y_out)]
    gx, gy, gz = _to_geocentric(m, F.col(lat), F.col(lon))
    dx, dy, dz = SAD69_SHIFT
    step1 = df.select(*keep, (gx + dx).alias("_gx"), (gy + dy).alias("_gy"), (gz + dz).alias("_gz"))
    phi, lam = _to_geodetic_sad69(m, F.col("_gx"), F.col("_gy"), F.col("_gz"))
    step2 = step1.select(*keep, phi.alias("_phi"), lam.alias("_lam"))
    east, north = _transverse_mercator(m, F.col("_phi"), F.col("_lam"))
    return step2.select(*keep, east.alias(x_out), north.alias(y_out))
