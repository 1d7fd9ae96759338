"""Grid joins at high latitudes, time slices, correlations, rounding and merged windows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from kerbside.functions.geo import haversine_m
from kerbside.operators.spatial import near_join, nearest_neighbour
from kerbside.plans.dashboard import top_carparks_by_utilisation
from kerbside.plans.tables import CleanTables, slice_tables
from pyspark.sql import functions as F


def test_near_join_finds_all_pairs_at_any_latitude(spark):
    rng = random.Random(1)
    for lat in (1.3, 45.0, -65.0, 89.9):
        spread = 0.05 if abs(lat) < 80 else 0.09
        at = [(i, lat + rng.uniform(-spread, spread), 10 + rng.uniform(-spread, spread) * 2) for i in range(400)]
        points = spark.createDataFrame(at[:200], "p long, p_lat double, p_lon double")
        context = spark.createDataFrame(at[200:], "c long, c_lat double, c_lon double")
        near = haversine_m(F.col("p_lat"), F.col("p_lon"), F.col("c_lat"), F.col("c_lon")) <= 2000
        all_pairs = {(r.p, r.c) for r in points.crossJoin(context).where(near).collect()}
        found = near_join(points, context, 2000.0, point_lat="p_lat", point_lon="p_lon", ctx_lat="c_lat",
                          ctx_lon="c_lon", distance="haversine")
        assert all_pairs and {(r.p, r.c) for r in found.collect()} == all_pairs


def test_date_slices_include_the_last_day_and_prune_the_scan(spark, small_dir):
    tables = CleanTables.from_landing(spark, small_dir)
    sliced = slice_tables(tables, "2025-03-01", dt.date(2025, 3, 2)).availability
    day = F.to_date("datetime")
    expected = tables.availability.where((day >= "2025-03-01") & (day <= "2025-03-02"))
    assert sliced.exceptAll(expected).count() == expected.exceptAll(sliced).count() == 0 < sliced.count()
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at,2025-03-01T00:00)" in plan


def test_utilisation_rounds_halves_up(spark):
    tariffs = spark.createDataFrame([("A", "Alpha", 160)], "carparkNo string, carparkName string, parkCapacity int")
    readings = spark.createDataFrame([("A", 137)], "carparkNo string, lotsAvailable int")
    assert top_carparks_by_utilisation(readings, tariffs).first().utilisation_pct == 14.38


def test_partners_across_the_180th_meridian(spark):
    points = [(lat, lon) for lat in (-60.0, 0.0, 89.999) for lon in (-180.0, -179.999, 179.999, 180.0, 0.0)]
    rows = spark.createDataFrame(points, "lat double, lon double")
    others = spark.createDataFrame(points, "c_lat double, c_lon double")
    pairs = near_join(rows, others, 500.0, point_lat="lat", point_lon="lon", ctx_lat="c_lat", ctx_lon="c_lon", distance="haversine")

    def apart(a, b):
        p, q, turn = math.radians(a[0]), math.radians(b[0]), math.radians(a[1] - b[1])
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2))

    expected = sorted((*a, *b) for a in points for b in points if apart(a, b) <= 500)
    assert sorted(map(tuple, pairs.collect())) == expected
    nearest = nearest_neighbour(rows.where("lat = 0"), "lat", "lon").where("lon = -179.999").first()
    assert nearest.nearest_m == pytest.approx(apart((0.0, -179.999), (0.0, -180.0)))
