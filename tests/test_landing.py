"""Landed files whose columns drift, and the ingest stream across a restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from kerbside import jobs
from kerbside.functions.parse import to_whole, with_grid_xy
from kerbside.operators import clean
from kerbside.plans.tables import CleanTables
from kerbside.schemas import LANDED
from kerbside.sources import feeds, store
from kerbside.sources.landed import Landing, SchemaMismatch
from kerbside.streaming import ingest

NINE = dt.datetime(2025, 3, 6, 9)


def lots(spark, first, rows=2):
    return spark.createDataFrame([(first + i, NINE + dt.timedelta(days=i), i, "A1", "C", None, [("1,2",)]) for i in range(rows)],
                                 LANDED["lot_readings"]).coalesce(1)


@pytest.mark.parametrize("missing", ["poll_id", "src_pos", "lotsAvailable", "geometries"])
@pytest.mark.parametrize("first", [True, False])
def test_a_file_without_a_column_is_rejected(spark, tmp_path, missing, first):
    """Whichever file Spark takes the schema from; real nulls in the column are fine."""
    path = str(tmp_path / "lot_readings.parquet")
    parts = [lots(spark, 1).drop(missing), lots(spark, 5)]
    for part in parts if first else parts[::-1]:
        part.write.mode("append").parquet(path)
    with pytest.raises((SchemaMismatch, PySparkException), match=missing):
        Landing(spark, str(tmp_path)).lot_readings.where(F.col("fetched_at") > NINE).select(missing).collect()


def test_absent_values_and_time_ranges_are_read_as_before(spark, tmp_path):
    lots(spark, 1).write.parquet(str(tmp_path / "lot_readings.parquet"))
    landed = Landing(spark, str(tmp_path)).lot_readings
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, lots(spark, 1).collect()))
    plan = landed.where(F.col("fetched_at") > NINE)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(fetched_at" in plan


def test_first_coordinates_of_all_car_park_feeds(spark):
    tariff = spark.createDataFrame([(1, NINE, 0, "P1", "n", "Car", *[None] * 8, [("5,6",), ("7,8",)])], LANDED["tariff_rows"])
    season = spark.createDataFrame([(1, NINE, 3, " p2", "n", None, None, [])], LANDED["season_rows"])
    found = {tuple(r) for r in feeds.read_carpark_feeds(lots(spark, 1, 1), tariff, season).collect()}
    assert found == {("availability", 1, NINE, 0, "A1", "C", "1,2"), ("tariffs", 1, NINE, 0, "P1", "Car", "5,6"),
                     ("season", 1, NINE, 3, " p2", None, None)}


def test_readings_of_the_first_rain_interval(spark):
    body = ('{"items":[{"timestamp":"t1","readings":[{"station_id":"S1","value":0.2},{"station_id":"S2","value":null}]},'
            '{"timestamp":"t2","readings":[{"station_id":"S3","value":1}]}]}')
    polls = spark.createDataFrame([(1, NINE, body), (2, NINE, '{"items":[]}'), (3, NINE, "{}")], LANDED["rain_polls"])
    assert [tuple(r) for r in feeds.read_rainfall_feed(polls).collect()] == [
        (1, NINE, "t1", "S1", 0.2, 0), (1, NINE, "t1", "S2", None, 1)]


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 12.0 ", "-3.9", "1e2", ".5", "12d", "12F", "0x1p3", "NaN", "Infinity", "1 2", "", None]
    rows = spark.createDataFrame([(text, f"{text},1") for text in texts], "text string, point string")
    assert [r[0] for r in rows.select(to_whole(F.col("text"))).collect()] == [12, 12, -3, 100, 0] + [None] * 8
    xs = [r["_gx"] for r in with_grid_xy(rows, F.col("point")).collect()]
    assert xs == [12.0, 12.0, -3.9, 100.0, 0.5] + [None] * 8


def test_preview_and_sql_over_the_store(spark, tmp_path):
    path = store.table_path(str(tmp_path), "availability")
    store.append_table(spark, clean.clean_availability(lots(spark, 1, 7)), path, partition_by=["date"])
    assert len(store.preview_table(spark, path, 5).collect()) == 5
    found = store.run_sql(spark, str(tmp_path), "SELECT count(*) AS n FROM availability WHERE date < :day", {"day": dt.date(2025, 3, 9)})
    assert found.first()["n"] == 3
    with pytest.raises(PySparkException):
        store.run_sql(spark, str(tmp_path), "SELECT nothing FROM availability").collect()
    with pytest.raises(PySparkException):
        store.preview_table(spark, str(tmp_path / "none"))


def test_ingest_resumes_without_loss_or_double_loading(spark, small_dir, tmp_path):
    landing, polls = str(tmp_path / "landing"), Landing(spark, small_dir)

    def land(part):
        for name in LANDED:
            rows = getattr(polls, name)
            rows.where(F.pmod("poll_id", F.lit(2)) == part).coalesce(1).write.mode("append").parquet(f"{landing}/{name}.parquet")
        done = ingest.run_ingest(spark, landing, str(tmp_path / "store"), str(tmp_path / "log"))
        return {r.table_name: r.rows for r in done.collect()}

    halves = [land(0), land(1), ingest.run_ingest(spark, landing, str(tmp_path / "store"), str(tmp_path / "log"))]
    whole = CleanTables.from_landing(spark, small_dir)
    expected = {name: getattr(whole, name).count() for name in halves[0]}
    assert {r.table_name: r.rows for r in halves[2].collect()} == halves[1] == expected
    assert all(halves[0][name] <= expected[name] for name in expected) and halves[0] != expected


def test_scoring_reads_only_its_days(spark, small_dir):
    part = jobs._readings_before(CleanTables.from_landing(spark, small_dir), jobs.RUN_TIME, jobs.HISTORY_END)
    plan = part.availability._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fetched_at,2025-04-15" in plan and "LessThan(fetched_at" in plan
    whole = CleanTables.from_landing(spark, small_dir).availability
    assert part.availability.count() == whole.where("datetime >= '2025-04-15' and datetime < '2025-04-22'").count() > 0
