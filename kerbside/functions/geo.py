"""Map projection and distances as Spark Column arithmetic.

Car park feeds give points on the SVY21 plane grid (metres); everything else
uses latitude and longitude on WGS84.  The inverse transverse Mercator uses
Krueger's series to third order, which is accurate to well below a millimetre
over the grid's extent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# SVY21 grid: origin latitude and longitude in degrees, scale factor, false
# easting and false northing in metres.
SVY21_ORIGIN_LAT = 1 + 22 / 60
SVY21_ORIGIN_LON = 103 + 50 / 60
SVY21_SCALE = 1.0
SVY21_FALSE_EASTING = 28001.642
SVY21_FALSE_NORTHING = 38744.572

# Mean earth radius of the haversine distance, metres.
SPHERE_RADIUS_M = 6371008.8


def _tm_constants(a: float, f: float, origin_lat_deg: float, k0: float):
    """Series coefficients of the transverse Mercator on an ellipsoid."""
    n = f / (2 - f)
    e = math.sqrt(f * (2 - f))
    rect = a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    alpha = [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16,
             13 * n ** 2 / 48 - 3 * n ** 3 / 5,
             61 * n ** 3 / 240]
    beta = [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96,
            n ** 2 / 48 + n ** 3 / 15,
            17 * n ** 3 / 480]
    delta = [2 * n - 2 * n ** 2 / 3 - 2 * n ** 3,
             7 * n ** 2 / 3 - 8 * n ** 3 / 5,
             56 * n ** 3 / 15]
    phi0 = math.radians(origin_lat_deg)
    chi0 = math.atan(math.sinh(math.atanh(math.sin(phi0)) - e * math.atanh(e * math.sin(phi0))))
    xi0 = chi0 + sum(alpha[j] * math.sin(2 * (j + 1) * chi0) for j in range(3))
    return rect * k0, rect * k0 * xi0, beta, delta


def with_grid_latlon(df: DataFrame, x: str, y: str, lat: str = "latitude",
                     lon: str = "longitude", *, a: float = WGS84_A, f: float = WGS84_F,
                     origin_lat: float = SVY21_ORIGIN_LAT, origin_lon: float = SVY21_ORIGIN_LON,
                     k0: float = SVY21_SCALE, false_easting: float = SVY21_FALSE_EASTING,
                     false_northing: float = SVY21_FALSE_NORTHING) -> DataFrame:
    """Add (lat, lon) in degrees from grid metres columns ``x``, ``y``.

    Inverse transverse Mercator.  The intermediates are added as columns in
    successive projections: each is used several times by the next step, so
    the optimizer keeps them as columns instead of inlining one huge
    expression into every use.  Existing columns named ``lat`` or ``lon``
    must not be present.
    """
    rect, m0, beta, delta = _tm_constants(a, f, origin_lat, k0)
    xi, eta = F.col("_tm_xi"), F.col("_tm_eta")
    staged = df.withColumns({
        "_tm_xi": (F.col(y) - F.lit(false_northing) + F.lit(m0)) / F.lit(rect),
        "_tm_eta": (F.col(x) - F.lit(false_easting)) / F.lit(rect)})
    xi_p, eta_p = xi, eta
    for j, b in enumerate(beta, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    staged = staged.withColumns({"_tm_xip": xi_p, "_tm_etap": eta_p})
    staged = staged.withColumn(
        "_tm_chi", F.asin(F.sin(F.col("_tm_xip")) / F.cosh(F.col("_tm_etap"))))
    chi = F.col("_tm_chi")
    phi = chi
    for j, d in enumerate(delta, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.lit(math.radians(origin_lon)) + F.atan2(F.sinh(F.col("_tm_etap")), F.cos(F.col("_tm_xip")))
    # The result leaves through a one-row generator: filters on the new
    # columns (say, "has a point") then stay above it instead of being pushed
    # down with the whole series inlined into them.
    point = F.inline(F.array(F.struct(F.degrees(phi).alias(lat), F.degrees(lam).alias(lon))))
    return (staged.select("*", point)
            .drop("_tm_xi", "_tm_eta", "_tm_xip", "_tm_etap", "_tm_chi"))


def geodesic_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Short-range distance on the WGS84 ellipsoid, in metres.

    Uses the meridional and prime-vertical radii of curvature at the mean
    latitude.  Within a few kilometres it agrees with the exact ellipsoidal
    geodesic to a fraction of a millimetre; do not use it for radii beyond
    about 10 km.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    mid = (p1 + p2) / 2
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(mid), 2)
    meridional = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 1.5)
    normal = F.lit(WGS84_A) / F.sqrt(w)
    north = meridional * (p2 - p1)
    east = normal * F.cos(mid) * (F.radians(lon2) - F.radians(lon1))
    return F.hypot(north, east)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_m: float = SPHERE_RADIUS_M) -> Column:
    """Great-circle distance on a sphere, in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlam = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    # Clamp rounding above 1 without least(), which would turn a null into 1.
    clamped = F.when(h > F.lit(1.0), F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius_m) * F.asin(F.sqrt(clamped))


def metres_per_degree_lat_min() -> float:
    """Smallest length of one degree of latitude on WGS84 (at the equator)."""
    return math.radians(1) * WGS84_A * (1 - WGS84_E2)


def metres_per_degree_lon(at_lat_deg: float) -> float:
    """Length of one degree of longitude at the given latitude on WGS84."""
    phi = math.radians(at_lat_deg)
    normal = WGS84_A / math.sqrt(1 - WGS84_E2 * math.sin(phi) ** 2)
    return math.radians(1) * normal * math.cos(phi)
