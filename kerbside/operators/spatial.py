"""Space-time joins as equi-joins on grid cells and time buckets.

A naive "within r metres and within a time window" join is a nested loop.
Here each probe point gets exactly one grid cell and one time bucket, and
each context row is copied to the 3 x 3 cells around its own and to the (at
most two) time buckets it can reach.  The equi-join on (cell, bucket) keeps
every true pair exactly once, and the exact distance and time predicates run
as the join's residual condition.  The plan is a hash or sort-merge join that
partitions on the bucket keys, so it spreads over the cluster; adaptive
execution splits a skewed bucket.

Cells must be at least one radius wide in both directions.  Their width in
degrees is derived per grid row from its latitude.  Context rows near the 180th
meridian are also placed beyond it, so that partners across it are found.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (SPHERE_RADIUS_M, geodesic_m, haversine_m,
                             metres_per_degree_lat_min)
from ..functions.parse import epoch_seconds, seconds_interval
from ..session import WorkTables

#: Absorbs rounding and the short-range distance approximation.
MARGIN = 1.001

#: Side of the smallest cells of the nearest-neighbour search, about a centimetre.
FINEST_CELL_DEG = 1e-7


def row_height_deg(radius_m: float) -> float:
    """Height in degrees of grid rows that are at least ``radius_m`` high."""
    if radius_m <= 0:
        raise ValueError("radius must be positive")
    return radius_m * MARGIN / metres_per_degree_lat_min()


def cell_width_deg(row: Column, radius_m: float) -> Column:
    """Width in degrees of the cells of a grid row.

    A cell is at least ``radius_m`` wide even at the far edge of the next row
    towards the pole, so partners in neighbouring rows stay within one cell.
    Rows at a pole have a single cell.
    """
    edge = (F.greatest(F.abs(row), F.abs(row + 1)) + 1) * row_height_deg(radius_m)
    metres = F.cos(F.radians(F.least(edge, F.lit(90.0)))) * F.lit(math.radians(1) * SPHERE_RADIUS_M)
    return F.least(F.lit(radius_m * MARGIN) / F.greatest(metres, F.lit(1e-3)), F.lit(720.0))


def _around(cell: Column) -> Column:
    return F.sequence(cell - 1, cell + 1)


def _reached(at: Column, reach: Column | float, size: Column | float) -> Column:
    """The cells of a given size that hold a number at most ``reach`` away from ``at``."""
    return F.sequence(F.floor((at - reach) / size), F.floor((at + reach) / size))


def _seen_from(lon: Column, width: Column | float) -> Column:
    """Array of the longitude and, within ``width`` degrees of the 180th meridian, its value counted the other way."""
    ways = F.array(lon, F.when(lon >= 180 - width, lon - 360), F.when(lon <= width - 180, lon + 360))
    return F.filter(ways, lambda way: way.isNotNull())


def with_cell(points: DataFrame, cell_m: float, lat: str, lon: str) -> DataFrame:
    """Add the grid cell ``_cy``, ``_cx`` of each point; cells are at least ``cell_m`` wide and high."""
    return (points.withColumn("_cy", F.floor(F.col(lat) / row_height_deg(cell_m)))
            .withColumn("_cx", F.floor(F.col(lon) / cell_width_deg(F.col("_cy"), cell_m))))


def with_cells_around(context: DataFrame, radius_m: float, lat: str, lon: str, cell_m: float | None = None) -> DataFrame:
    """Located context rows, once for each cell ``_cy``, ``_cx`` that may hold points within the radius.

    ``_lon`` is the longitude as counted from that cell.  Cells are a radius
    wide, or ``cell_m`` if that is more: of larger cells, a row reaches fewer.
    """
    cell_m = max(cell_m or radius_m, radius_m)
    share = radius_m / cell_m
    return (context
            .filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .withColumn("_cy", F.explode(_reached(F.col(lat), row_height_deg(radius_m), row_height_deg(cell_m))))
            .withColumn("_w", cell_width_deg(F.col("_cy"), cell_m))
            .withColumn("_lon", F.explode(_seen_from(F.col(lon), F.col("_w"))))
            .withColumn("_cx", F.explode(_reached(F.col("_lon"), F.col("_w") * share, F.col("_w")))).drop("_w"))


def near_join(points: DataFrame, context: DataFrame, radius_m: float, *,
              point_lat: str, point_lon: str, ctx_lat: str, ctx_lon: str,
              point_time: str | None = None, ctx_time: str | None = None,
              before_s: float = 0.0, after_s: float = 0.0,
              on: Sequence[str] = (), how: str = "inner", distance: str = "geodesic",
              distance_col: str | None = None) -> DataFrame:
    """Join points to context rows within ``radius_m`` (bounds inclusive).

    With times, a context row matches a point at time t when
    t - before_s <= ctx_time <= t + after_s.  ``on`` lists further equality
    keys present on both sides (for example a window id).  Column names of
    the two sides must not clash except for ``on``.  ``how`` is 'inner' or
    'left' (points without partners kept once, context columns null).
    Rows with a null coordinate (or time) on either side never match.
    """
    timed = point_time is not None
    width = max(before_s + after_s, 1.0)

    p = with_cell(points, radius_m, point_lat, point_lon)
    c = with_cells_around(context, radius_m, ctx_lat, ctx_lon)
    helpers = ["_cy", "_cx"]
    if timed:
        p = p.withColumn("_tb", F.floor(epoch_seconds(F.col(point_time)) / width))
        secs = epoch_seconds(F.col(ctx_time))
        c = (c.filter(F.col(ctx_time).isNotNull())
             .withColumn("_tb", F.explode(F.sequence(F.floor((secs - after_s) / width),
                                                      F.floor((secs + before_s) / width)))))
        helpers.append("_tb")
    keys = [*helpers, *on]

    dist_fn = geodesic_m if distance == "geodesic" else haversine_m
    dist = dist_fn(F.col(point_lat), F.col(point_lon), F.col(ctx_lat), F.col("_lon"))
    c = c.withColumnsRenamed({k: f"_r{k}" for k in keys})
    cond = [p[k] == c[f"_r{k}"] for k in keys]
    apart = F.col(point_lon) - F.col("_lon")
    residual = (dist <= F.lit(float(radius_m))) & (apart >= -180) & (apart < 180)
    if timed:
        t, ct = F.col(point_time), F.col(ctx_time)
        residual = residual & (ct >= t - seconds_interval(before_s)) & (ct <= t + seconds_interval(after_s))
    joined = p.join(c, on=[*cond, residual], how=how)
    if distance_col:
        joined = joined.withColumn(distance_col, F.when(F.col(f"_r{keys[0]}").isNotNull(), dist))
    return joined.drop("_lon", *helpers, *[f"_r{k}" for k in keys])


def _safe_radius(lat: Column, cell_deg: float) -> Column:
    """Largest distance certain to stay inside the 3 x 3 cells of a point.

    On a sphere two points d apart differ by at most d / R in latitude and by
    at most 2 asin(sin(d / 2R) / cos(phi_max)) in longitude.
    """
    c = math.radians(cell_deg)
    phi_max = F.radians(F.least(F.abs(lat) + F.lit(cell_deg), F.lit(89.999999)))
    by_lon = F.lit(2 * SPHERE_RADIUS_M) * F.asin(F.cos(phi_max) * F.lit(math.sin(c / 2)))
    return F.least(F.lit(SPHERE_RADIUS_M * c), by_lon) * F.lit(0.999999)


def crowd(points: DataFrame, cell_deg: float) -> int:
    """Points in the fullest cell of a grid."""
    cells = points.groupBy(F.floor(F.col("lat") / cell_deg), F.floor(F.col("lon") / cell_deg)).count()
    return cells.agg(F.max("count")).first()[0] or 0


def nearest_neighbour(points: DataFrame, lat: str = "latitude", lon: str = "longitude",
                      start_cell_deg: float = 0.005, growth: float = 4.0, crowded: int = 200) -> DataFrame:
    """Haversine distance from each distinct point to the closest other point.

    Input: one row per item with its point; several items may share a point.
    Output: one row per distinct point (lat, lon) with ``items`` (how many
    share it) and ``nearest_m``: 0 when shared, otherwise the distance to the
    nearest other distinct point, null when there is none.

    Exact, with no all-pairs step: points first look in the 3 x 3 cells of a
    fine grid; a minimum is accepted only if it is within the distance the
    3 x 3 cells are certain to cover.  The rest retry on a grid ``growth``
    times coarser, until the 3 x 3 cells span the globe.  The first grid is
    refined until no cell holds more than ``crowded`` points, so dense places
    find their neighbours in small cells and few of their points go on.  Each
    level is written once to the shared folder.
    """
    work = WorkTables(points.sparkSession)
    distinct = work.save(points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
                         .groupBy(F.col(lat).alias("lat"), F.col(lon).alias("lon"))
                         .agg(F.count(F.lit(1)).alias("items")), "distinct-points")
    everyone = distinct.select(F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    cell = start_cell_deg
    while cell > FINEST_CELL_DEG and crowd(distinct, cell) > crowded:
        cell /= growth

    found = distinct.filter("items > 1").withColumn("nearest_m", F.lit(0.0))
    remaining = distinct.filter("items = 1").select("lat", "lon")
    while True:
        p = remaining.withColumns({"_cy": F.floor(F.col("lat") / cell),
                                   "_cx": F.floor(F.col("lon") / cell)})
        o = (everyone.withColumn("_ry", F.explode(_around(F.floor(F.col("o_lat") / cell))))
             .withColumn("_lon", F.explode(_seen_from(F.col("o_lon"), cell)))
             .withColumn("_rx", F.explode(_around(F.floor(F.col("_lon") / cell)))))
        other = ~((F.col("lat") == F.col("o_lat")) & (F.col("lon") == F.col("o_lon")))
        cand = p.join(o, [p["_cy"] == o["_ry"], p["_cx"] == o["_rx"], other], "left")
        best = (cand.groupBy("lat", "lon")
                .agg(F.min(haversine_m(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")))
                     .alias("nearest_m"))
                .select("lat", "lon", F.lit(1).cast("bigint").alias("items"), "nearest_m"))
        best = work.save(best, f"nearest-within-{cell:g}")
        settled = F.lit(True) if cell >= 360.0 else F.coalesce(
            F.col("nearest_m") <= _safe_radius(F.col("lat"), cell), F.lit(False))
        found = found.unionByName(best.filter(settled))
        remaining = best.filter(~settled).select("lat", "lon")
        if remaining.isEmpty():
            return found
        cell *= growth
