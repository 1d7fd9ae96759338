"""Grid/bucket space-time joins agree with brute-force evaluation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions.geo import WGS84_A, WGS84_E2, geodesic_m, haversine_m
from kerbside.operators.spatial import nearest_neighbour, with_cell, with_cells_around
from kerbside.plans import features as fx
from kerbside.plans.site_hours import events_by_cell, gauges_by_cell, widest_step
from kerbside.plans.tables import CleanTables


def np_geodesic(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    mid = (p1 + p2) / 2
    w = 1 - WGS84_E2 * np.sin(mid) ** 2
    north = WGS84_A * (1 - WGS84_E2) / w ** 1.5 * (p2 - p1)
    east = WGS84_A / np.sqrt(w) * np.cos(mid) * (np.radians(lon2) - np.radians(lon1))
    return np.hypot(north, east)


def np_haversine(lat1, lon1, lat2, lon2, r=6371008.8):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(np.minimum(1.0, h)))


@pytest.fixture(scope="module")
def tables(spark, mid_dir):
    return CleanTables.from_landing(spark, mid_dir)


def reading_points(tables):
    return fx.normalize_inputs(tables.availability).select("latitude", "longitude", "datetime", "win").distinct()


@pytest.fixture(scope="module")
def points(tables):
    return reading_points(tables).toPandas()


def _brute_flags(points: pd.DataFrame, ctx: pd.DataFrame, before_h: float) -> np.ndarray:
    ctx = ctx.dropna()
    out = np.zeros(len(points), dtype=bool)
    if ctx.empty:
        return out
    clat, clon = ctx.iloc[:, 0].to_numpy(float), ctx.iloc[:, 1].to_numpy(float)
    ct = ctx.iloc[:, 2].to_numpy("datetime64[us]")
    window = np.timedelta64(int(before_h * 3600 * 1e6), "us")
    plat, plon = points.latitude.to_numpy(float), points.longitude.to_numpy(float)
    pt = points.datetime.to_numpy("datetime64[us]")
    for start in range(0, len(points), 2000):
        sl = slice(start, start + 2000)
        d = np_geodesic(plat[sl, None], plon[sl, None], clat[None, :], clon[None, :])
        dt_ok = (ct[None, :] >= pt[sl, None] - window) & (ct[None, :] <= pt[sl, None])
        out[sl] = ((d <= 2000.0) & dt_ok).any(axis=1)
    return out


def test_distance_law(spark):
    row = spark.range(1).select(
        geodesic_m(F.lit(1.3), F.lit(103.8), F.lit(1.31805), F.lit(103.8)).alias("north"),
        geodesic_m(F.lit(1.3), F.lit(103.8), F.lit(1.3), F.lit(103.81798)).alias("east"),
        haversine_m(F.lit(1.3), F.lit(103.8), F.lit(1.31805), F.lit(103.8)).alias("sphere")).first()
    assert row["north"] <= 2000.0 and abs(row["north"] - 1995.9) < 0.1
    assert row["east"] > 2000.0 and abs(row["east"] - 2001.0) < 0.1
    assert abs(row["sphere"] - 2007.1) < 0.1


def test_incident_flags_match_brute_force(tables, points):
    got = fx.with_incident_flag(reading_points(tables), tables.incidents).toPandas()
    ctx = tables.incidents.select("latitude", "longitude", "incident_time").toPandas()
    merged = points.merge(got, on=list(points.columns))
    assert len(merged) == len(points)
    expected = _brute_flags(merged, ctx, 3.0)
    assert (merged.is_traffic.to_numpy() == expected).all()
    assert expected.any()


def test_attraction_flags_match_brute_force(tables, points):
    got = fx.with_attraction_flag(reading_points(tables), tables.attractions).toPandas()
    ctx = tables.attractions.select("latitude", "longitude", "datetime").toPandas()
    merged = points.merge(got, on=list(points.columns))
    assert len(merged) == len(points)
    assert (merged.has_nearby_event.to_numpy() == _brute_flags(merged, ctx, 8.0)).all()


def test_rainfall_matches_brute_force(tables, points):
    got = fx.with_rainfall(reading_points(tables), tables.rainfall).toPandas()
    rain = tables.rainfall.select("station_id", "latitude", "longitude", "datetime", "rainfall_amount").toPandas()
    rain = rain[rain.station_id.notna()]
    stations = rain[["station_id", "latitude", "longitude"]].drop_duplicates().dropna()
    merged = points.merge(got, on=list(points.columns))
    assert len(merged) == len(points)
    expected = np.zeros(len(merged))
    hour = np.timedelta64(3600, "s")
    by_station = {s: g.dropna(subset=["datetime"]) for s, g in rain.groupby("station_id")}
    for (lat, lon), idx in merged.groupby(["latitude", "longitude"]).groups.items():
        d = np_geodesic(lat, lon, stations.latitude.to_numpy(), stations.longitude.to_numpy())
        near = set(stations.station_id[d <= 2000.0])
        rows = [by_station[s] for s in near if s in by_station]
        if not rows:
            continue
        cand = pd.concat(rows)
        ct = cand.datetime.to_numpy("datetime64[us]")
        vals = cand.rainfall_amount.to_numpy(float)
        for i in idx:
            t = np.datetime64(merged.at[i, "datetime"], "us")
            sel = (ct >= t - hour) & (ct <= t + hour) & ~np.isnan(vals)
            expected[merged.index.get_loc(i)] = vals[sel].mean() if sel.any() else 0.0
    assert np.allclose(merged.rainfall.to_numpy(float), expected, atol=1e-9)


def test_time_windows_include_their_bounds_across_hours(spark):
    # Made-up readings of one site around an incident at 10:20:30 and rain at 10:20:30 and 12:00:00.
    day = "2025-03-02 "
    times = ["10:20:29", "10:20:30", "10:59:59", "13:20:30", "13:20:31", "09:20:30", "09:20:29", "11:00:00", "11:20:31"]
    readings = spark.createDataFrame([(day + t,) for t in times], "t string").select(
        "t", F.col("t").cast("timestamp_ntz").alias("datetime"), F.lit(1.3).alias("latitude"),
        F.lit(103.8).alias("longitude"), F.lit(0).alias("win"))
    near = spark.createDataFrame([("10:20:30", 1.0), ("12:00:00", 4.0)], "t string, rainfall_amount double").select(
        F.concat(F.lit(day), "t").cast("timestamp_ntz").alias("datetime"), "rainfall_amount", F.lit("S1").alias("station_id"),
        F.lit(1.301).alias("latitude"), F.lit(103.8).alias("longitude"), F.lit(0).alias("win"))
    incident = near.where("rainfall_amount = 1").withColumnRenamed("datetime", "incident_time")
    flags = {r["t"][11:]: r["is_traffic"] for r in fx.with_incident_flag(readings, incident).collect()}
    assert [t for t in times if flags[t]] == ["10:20:30", "10:59:59", "13:20:30", "11:00:00", "11:20:31"]
    rain = {r["t"][11:]: r["rainfall"] for r in fx.with_rainfall(readings, near).collect()}
    assert rain == {"10:20:29": 1.0, "10:20:30": 1.0, "10:59:59": 1.0, "13:20:30": 0.0, "13:20:31": 0.0,
                    "09:20:30": 1.0, "09:20:29": 0.0, "11:00:00": 2.5, "11:20:31": 4.0}


def made_up_context(spark, times: list[str]):
    """One made-up place with an event and 1 mm of rain at each time."""
    return spark.createDataFrame([(t, 1.0) for t in times], "t string, rainfall_amount double").select(
        F.col("t").cast("timestamp_ntz").alias("datetime"), "rainfall_amount", F.lit("S1").alias("station_id"),
        F.lit(1.301).alias("latitude"), F.lit(103.8).alias("longitude"), F.lit(0).alias("win"))


def test_rain_is_gathered_once_per_cell_and_hour_whatever_sites_there_are(spark):
    rain = made_up_context(spark, ["2025-03-02 10:20:30", "2025-03-02 10:25:30"])
    got = gauges_by_cell(rain, 2000.0, 1.0, 1.0).collect()
    assert len(got) == 9 * 3 and all(len(g["sums"]) == 2 for row in got for g in row["gauges"])
    assert gauges_by_cell(rain.withColumn("rainfall_amount", F.lit(0.0)), 2000.0, 1.0, 1.0).isEmpty()


@pytest.mark.parametrize("window_h", [3.0, 8.0])
def test_events_are_gathered_once_per_cell_and_hour_whatever_sites_there_are(spark, window_h):
    events = made_up_context(spark, ["2025-03-02 10:20:30", "2025-03-02 10:25:30"])
    got = events_by_cell(events, "datetime", 2000.0, window_h).collect()
    assert len(got) == 9 * (window_h + 1) and all(len(row["events"]) == 1 for row in got)


def test_events_reach_two_spans_as_long_as_their_window(spark):
    events = made_up_context(spark, ["2025-03-02 10:20:30", "2025-03-02 10:25:30", "2025-03-02 15:59:59"])
    assert widest_step(8.0) == 8 and widest_step(5.5) == 4 and widest_step(1.0) == 1 and widest_step(90.0) == 24
    got = events_by_cell(events, "datetime", 2000.0, 8.0, step=8).collect()
    assert len(got) == 9 * 2 and all(len(row["events"]) == 1 for row in got)


def test_rain_of_a_day_is_shuffled_to_a_cell_once(spark):
    # Made up: a station that reports every five minutes from 2:00 to 21:55.
    rain = made_up_context(spark, [f"2025-03-02 {hour:02}:{minute:02}:00" for hour in range(2, 22) for minute in range(0, 60, 5)])
    gathered = gauges_by_cell(rain, 2000.0, 1.0, 1.0, 4000.0)
    assert gathered.count() <= 6 * 22
    shuffled = gathered._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression [_place")[0]
    assert "explode(sequence(midnight" in shuffled


def test_nearest_neighbour_matches_brute_force(spark, tables):
    got = jobs.dash.nearest_carpark(tables.tariffs).toPandas().sort_values("carparkNo")
    pts = got[["latitude", "longitude"]].to_numpy(float)
    d = np_haversine(pts[:, 0, None], pts[:, 1, None], pts[None, :, 0], pts[None, :, 1])
    np.fill_diagonal(d, np.inf)
    expected = d.min(axis=1)
    expected[np.isinf(expected)] = np.nan
    assert np.allclose(got.nearest_m.to_numpy(float), expected, equal_nan=True)


def test_nearest_neighbour_shared_and_lone_points(spark):
    # Two car parks at one point, one close by, one far away: made-up points.
    df = spark.createDataFrame(
        [("A", 1.30, 103.80), ("B", 1.30, 103.80), ("C", 1.301, 103.80), ("D", 1.45, 104.05)],
        "id string, latitude double, longitude double")
    got = {(r["lat"], r["lon"]): r["nearest_m"] for r in nearest_neighbour(df).collect()}
    assert got[(1.30, 103.80)] == 0.0
    far = np_haversine(1.45, 104.05, 1.301, 103.80)
    assert math.isclose(got[(1.45, 104.05)], float(far), rel_tol=1e-12)
    lone = nearest_neighbour(spark.createDataFrame([("X", 1.3, 103.8)], "id string, latitude double, longitude double"))
    assert lone.first()["nearest_m"] is None


def test_nearest_neighbour_among_crowded_points(spark):
    # Made-up points: 900 within some 30 metres, and 50 spread over the island.
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal((1.3, 103.8), 1e-4, (900, 2)), rng.uniform((1.2, 103.6), (1.45, 104.0), (50, 2))])
    got = nearest_neighbour(spark.createDataFrame(pd.DataFrame(pts, columns=["latitude", "longitude"])), crowded=20)
    found = {(r["lat"], r["lon"]): r["nearest_m"] for r in got.collect()}
    d = np_haversine(pts[:, 0, None], pts[:, 1, None], pts[None, :, 0], pts[None, :, 1])
    np.fill_diagonal(d, np.inf)
    assert len(found) == len(pts)
    assert np.allclose([found[tuple(p)] for p in pts], d.min(axis=1), rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("latitude", [1.3, 59.9, -89.99])
def test_wide_cells_hold_every_partner_of_their_points_once(spark, latitude):
    # Made-up points around one spot near the 180th meridian.
    rng = np.random.default_rng(5)
    lon = 179.99 + rng.uniform(-0.06, 0.06, 400) / max(math.cos(math.radians(latitude)), 0.01)
    points = pd.DataFrame({"lat": np.clip(latitude + rng.uniform(-0.03, 0.03, 400), -90, 90), "lon": (lon + 180) % 360 - 180})
    spot = spark.createDataFrame([(latitude, 179.99)], "latitude double, longitude double")
    cells = {(r["_cy"], r["_cx"]) for r in with_cells_around(spot, 2000.0, "latitude", "longitude", 4000.0).collect()}
    rows = with_cell(spark.createDataFrame(points), 4000.0, "lat", "lon").collect()
    near = [r for r in rows if np_haversine(r["lat"], r["lon"], latitude, 179.99) <= 2000.0]
    assert near and all((r["_cy"], r["_cx"]) in cells for r in near)


def test_wide_cells_need_fewer_copies_of_rain_and_events(spark):
    context = made_up_context(spark, ["2025-03-02 10:20:30", "2025-03-02 10:25:30"])
    assert gauges_by_cell(context, 2000.0, 1.0, 1.0, 4000.0).count() <= 6 * 3
    assert events_by_cell(context, "datetime", 2000.0, 3.0, 4000.0).count() <= 6 * 4
