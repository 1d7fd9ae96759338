"""Edge cases of cleaning, parsing and feature rules on small built rows.

All rows here are made up for the tests; codes, names and messages are not
real feeds.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.functions.parse import clock_seconds, duration_minutes
from kerbside.functions.regions import region, region_with_central
from kerbside.operators import clean
from kerbside.plans import dashboard as dash
from kerbside.plans import features as fx
from kerbside.schemas import LANDED

T0 = dt.datetime(2025, 3, 6, 10, 0, 0, 123456)  # a Thursday


def geo(*coords):
    return None if coords == (None,) else [{"coordinates": c} for c in coords]


def lot_rows(spark, rows):
    full = [(i + 1, T0, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDED["lot_readings"])


def tariff_rows(spark, rows, fetched=T0):
    full = [(1, fetched, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LANDED["tariff_rows"])


def test_real_points_project_to_map_markers(spark):
    pts = [("38758.9630,32135.3705", 1.3068935207044758, 103.92999292150182),
           ("26250.1942,27838.8938", 1.268039517324791, 103.81759598210787),
           ("26559.0302,27674.9872", 1.2665572188626226, 103.82037098540346),
           ("28716.2497,32600.2734", 1.3110998019426634, 103.83975443333432),
           ("39407.6997,32185.7007", 1.3073484560097448, 103.93582213821036),
           ("27582.8950,31962.0601", 1.3053280313222797, 103.82957069514453),
           ("35511.4690,32795.0198", 1.3128601116288021, 103.90081283677691),
           ("32413.8058,42305.5178", 1.3988702482283173, 103.87298020876845),
           ("27035.7463,30190.3283", 1.2893051001294185, 103.82465436208517),
           ("28001.642,38744.572", 1 + 22 / 60, 103 + 50 / 60)]
    df = spark.createDataFrame(pts, "coordinates string, elat double, elon double")
    for r in clean.project_coordinates(df).collect():
        assert abs(r["latitude"] - r["elat"]) < 1e-9 and abs(r["longitude"] - r["elon"]) < 1e-9


def test_bad_geometries_give_null_points(spark):
    df = lot_rows(spark, [("A1", "C", "5", geo()), ("A2", "C", "5", None), ("A3", "C", "5", geo("abc")),
                          ("A4", "C", "5", geo("1,2,3")), ("A5", "C", "5", [{"coordinates": None}]),
                          ("A6", "C", "5", geo("28001.642,38744.572", "1,1"))])
    got = {r["carparkNo"]: (r["latitude"], r["longitude"]) for r in clean.clean_availability(df).collect()}
    for k in ("A1", "A2", "A3", "A4", "A5"):
        assert got[k] == (None, None)
    assert abs(got["A6"][0] - (1 + 22 / 60)) < 1e-9


def test_lot_counts_and_lot_types(spark):
    df = lot_rows(spark, [("B1", "C", "12.0", None), ("B2", "C", "", None), ("B3", "C", "-", None),
                          ("B4", "C", "N/A", None), ("B5", "C", None, None), ("B6", "C", "99999", None),
                          ("B7", "c", "1", None), ("B8", None, "1", None), ("B9", "M", "1", None)])
    got = {r["carparkNo"]: r for r in clean.clean_availability(df).collect()}
    assert set(got) == {"B1", "B2", "B3", "B4", "B5", "B6"}
    assert got["B1"]["lotsAvailable"] == 12 and got["B6"]["lotsAvailable"] == 99999
    assert all(got[k]["lotsAvailable"] is None for k in ("B2", "B3", "B4", "B5"))
    assert got["B1"]["datetime"] == T0.replace(microsecond=0)
    assert got["B1"]["time"] == "10:00:00" and got["B1"]["date"] == T0.date()
    assert got["B1"]["region"] == "West"


def test_regions(spark):
    df = spark.createDataFrame([(1.40, 103.95), (1.356, 103.95), (1.26, 103.83), (1.40, 103.80), (None, None),
                                (1.28, 103.83)], "lat double, lon double")
    got = [(r[0], r[1]) for r in df.select(region(F.col("lat"), F.col("lon")),
                                            region_with_central(F.col("lat"), F.col("lon"))).collect()]
    assert [g[0] for g in got] == ["North", "East", "South", "West", "West", "West"]
    assert got[5][1] == "Central" and got[0][1] == "North"


def test_tariff_money_and_capacity(spark):
    base = ("P1", "N", "Car", "07.00 AM", "05.00 PM")
    rows = [base + ("$1.20", "30 mins", "$", "30 mins", None, "n/a", None),
            base + (" $0.60 ", "30 mins", "n/a", "30 mins", "$2", "245.0", None),
            ("P2", "N", "Motorcycle", None, None, None, None, None, None, None, None, None)]
    got = clean.clean_tariffs(tariff_rows(spark, rows)).orderBy("src_pos").collect()
    assert len(got) == 2
    assert got[0]["weekdayRate"] == 1.2 and got[0]["satdayRate"] == 0.0 and got[0]["sunPHRate"] is None
    assert got[0]["parkCapacity"] == 0
    assert got[1]["weekdayRate"] == 0.6 and got[1]["satdayRate"] is None and got[1]["parkCapacity"] == 245


def test_season_rate_dollar_is_zero(spark):
    rows = [(1, T0, 0, "S1", "N", "Car", "$90", None), (1, T0, 1, "S2", "N", "Car", "105.50", None),
            (1, T0, 2, "S3", "N", "Car", None, None)]
    got = {r["carparkNo"]: r["monthlyRate"]
           for r in clean.clean_season_rates(spark.createDataFrame(rows, LANDED["season_rows"])).collect()}
    assert got == {"S1": 0, "S2": 105, "S3": 0}


def test_incident_messages(spark):
    body = ('{"value":[{"Type":"Accident","Latitude":1.3,"Longitude":103.8,"Message":"(5/4)09:05 Accident"},'
            '{"Type":"Accident","Latitude":1.3,"Longitude":103.8,"Message":"(5/4)9:05 Accident"},'
            '{"Type":"Roadwork","Latitude":1.3,"Longitude":103.8,"Message":"(30/2)10:00 Roadwork"},'
            '{"Type":null,"Latitude":null,"Longitude":103.8,"Message":null}]}')
    polls = spark.createDataFrame([(7, dt.datetime(2025, 4, 5, 10, 0), body), (8, T0, '{"other":1}')],
                                  LANDED["incident_polls"])
    got = clean.clean_incidents(polls).collect()
    assert len(got) == 4
    assert got[0]["incident_time"] == dt.datetime(2025, 4, 5, 9, 5) and got[0]["incident_description"] == "Accident"
    assert got[1]["incident_time"] is None and got[1]["incident_description"] == "(5/4)9:05 Accident"
    assert got[2]["incident_time"] is None and got[2]["incident_description"] == "Roadwork"
    assert got[3]["incident_time"] is None and got[3]["incident_description"] is None


def test_rainfall_ignores_unknown_stations_and_later_items(spark):
    body = ('{"metadata":{"stations":[{"id":"S1","name":"One","location":{"latitude":1.3,"longitude":103.8}}],'
            '"reading_unit":"mm"},"items":[{"timestamp":"2025-03-02T14:05:00+08:00",'
            '"readings":[{"station_id":"S1","value":0.4},{"station_id":"S9","value":2.0}]},'
            '{"timestamp":"2025-03-02T14:10:00+08:00","readings":[{"station_id":"S1","value":9.9}]}]}')
    polls = spark.createDataFrame([(1, T0, body), (2, T0, '{"metadata":{"stations":[]},"items":[]}')],
                                  LANDED["rain_polls"])
    got = clean.clean_rainfall(polls).collect()
    assert len(got) == 1
    assert got[0]["rainfall_amount"] == 0.4 and got[0]["datetime"] == dt.datetime(2025, 3, 2, 14, 5)


def test_attraction_falsy_values_become_null(spark):
    body = ('{"data":[{"name":"","type":"Park","description":" ","location":{"latitude":0,"longitude":103.8},'
            '"address":{"streetName":"","postalCode":"1"},"rating":0,"nearestMrtStation":"X",'
            '"admissionInfo":"","ticketed":false,"officialWebsite":""},'
            '{"name":"Hill","type":null,"description":"d","location":{"latitude":1.3,"longitude":103.8},'
            '"address":{"streetName":"S","postalCode":"2"},"rating":4.5,"nearestMrtStation":"Y",'
            '"admissionInfo":"Free","ticketed":"No","officialWebsite":"w"}]}')
    got = clean.clean_attractions(spark.createDataFrame([(1, T0, body)], LANDED["attraction_polls"])).collect()
    a, b = got
    assert a["name"] is None and a["latitude"] is None and a["rating"] is None and a["ticketed"] is None
    assert a["description"] == " " and a["street"] is None
    assert b["ticketed"] == "No" and b["rating"] == 4.5 and b["datetime"] == T0.replace(microsecond=0)


def test_clock_and_duration_parsing(spark):
    df = spark.createDataFrame([("12.00 AM", "30 mins"), ("07:00 PM", "0 mins"), ("13.00 PM", "30mins"),
                                ("07.00 AM", None), (None, "510 mins")], "t string, m string")
    got = [(r[0], r[1]) for r in df.select(clock_seconds(F.col("t")), duration_minutes(F.col("m"))).collect()]
    assert got == [(0, 30), (19 * 3600, 0), (None, None), (7 * 3600, None), (None, 510)]


def _bands(spark, rows):
    return tariff_rows(spark, [("Q1", "Q", "Car", s, e, w, wm, sa, sm, None, "100", geo("28001.642,38744.572"))
                               for s, e, w, wm, sa, sm in rows])


def _rate_at(spark, tariffs, when):
    readings = spark.createDataFrame([(1, 0, "Q1", when)], "poll_id bigint, src_pos int, carparkNo string, "
                                                            "datetime timestamp_ntz")
    return fx.attach_parking_rate(readings, clean.clean_tariffs(tariffs)).first()["parking_rate"]


def test_band_wraps_midnight_and_half_open(spark):
    t = _bands(spark, [("10.00 PM", "07.00 AM", "$1.00", "30 mins", "$2.00", "30 mins"),
                       ("07.00 AM", "07.00 AM", "$5.00", "30 mins", "$5.00", "30 mins")])
    thu = dt.datetime(2025, 3, 6)
    assert _rate_at(spark, t, thu.replace(hour=22)) == 2.0
    assert _rate_at(spark, t, thu.replace(hour=6, minute=59)) == 2.0
    assert _rate_at(spark, t, thu.replace(hour=7)) is None
    assert _rate_at(spark, t, dt.datetime(2025, 3, 9, 23)) == 4.0  # Sunday uses the Saturday rate


def test_first_usable_band_wins(spark):
    t = _bands(spark, [("07.00 AM", "05.00 PM", "$0.60", "0 mins", "$0.60", "0 mins"),
                       ("07.00 AM", "05.00 PM", "$0.60", "30 mins", "$0.60", "30 mins")])
    assert _rate_at(spark, t, dt.datetime(2025, 3, 6, 9)) == 1.2


def test_capacity_from_first_located_row_and_utilisation(spark):
    t1 = tariff_rows(spark, [("C1", "N", "Car", None, None, None, None, None, None, None, "50", geo("1,1"))],
                     fetched=dt.datetime(2025, 1, 1))
    t2 = tariff_rows(spark, [("C1", "N", "Car", None, None, None, None, None, None, None, "80", geo("1,1"))],
                     fetched=dt.datetime(2025, 1, 2))
    tariffs = clean.clean_tariffs(t1.unionByName(t2))
    readings = spark.createDataFrame([(1, 0, "C1", T0, 1.3, 103.8, 25), (2, 0, "C1", T0, 1.3, 103.8, 120),
                                      (3, 0, "ZZ", T0, 1.3, 103.8, 5)],
                                     "poll_id bigint, src_pos int, carparkNo string, datetime timestamp_ntz, "
                                     "latitude double, longitude double, lotsAvailable bigint")
    got = fx.utilisation(fx.attach_capacity(readings, tariffs)).orderBy("poll_id").collect()
    assert [r["total_lots"] for r in got] == [50, 50]
    assert [r["utilisation_rate"] for r in got] == [0.5, 0.0]


def test_imputation_uses_window_mean(spark):
    rows = spark.createDataFrame([(1, 0, 1.0), (2, 0, 3.0), (3, 0, None), (4, 1, None)],
                                 "poll_id bigint, win int, parking_rate double")
    got = {r["poll_id"]: (r["parking_rate"], r["imputed"]) for r in fx.impute_parking_rate(rows).collect()}
    assert got[3] == (2.0, True) and got[1] == (1.0, False) and got[4] == (None, True)


def test_top_carparks_keep_unnamed_and_negative_utilisation(spark):
    avail = spark.createDataFrame([("U1", 10, 1.3, 103.8), ("U1", 120, 1.3, 103.8), ("U2", 7, None, None)],
                                  "carparkNo string, lotsAvailable bigint, latitude double, longitude double")
    tariffs = spark.createDataFrame([("U1", "Name", 100)], "carparkNo string, carparkName string, parkCapacity bigint")
    top = {r["carparkNo"]: r for r in dash.top_carparks_by_availability(avail, tariffs).collect()}
    assert top["U2"]["carpark_name"] is None and top["U1"]["available_lots"] == 120
    util = dash.top_carparks_by_utilisation(avail, tariffs).first()
    assert util["utilisation_pct"] == -20.0
