"""Reloaded days, quarantine, training from stored tables, and streams that stop and restart."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F
from kerbside.operators import clean
from kerbside.plans import features as fx
from kerbside.plans.dashboard import current_availability
from kerbside.plans.tables import CleanTables, slice_tables
from kerbside.schemas import LANDED
from kerbside.sources import store
from kerbside.sources.landed import Landing
from kerbside.streaming import alerts, ingest


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def lots(spark, days, poll=1):
    """Made-up readings, one per day of March 2025."""
    return spark.createDataFrame([(poll, dt.datetime(2025, 3, day, 9), day, "A1", "C", "5", None) for day in days],
                                 LANDED["lot_readings"])


def test_reloading_days_replaces_only_them(spark, tmp_path):
    path = str(tmp_path / "availability")
    for _ in range(2):
        store.append_table(spark, clean.clean_availability(lots(spark, [1, 2, 3, 4])), path, partition_by=["date"])
    landed = lots(spark, [1, 2, 4]).unionAll(lots(spark, [2])).unionAll(lots(spark, [2], poll=7))
    for _ in range(2):
        store.reload_days(spark, landed, path, dt.date(2025, 3, 2), dt.date(2025, 3, 3))
        found = store.records_by_day(store.read_table(spark, path)).collect()
        assert {(r["date"].day, r["rows"], r["records"]) for r in found} == {(1, 2, 1), (2, 2, 2), (4, 2, 1)}


def test_stored_tables_slice_like_landed_ones_and_read_only_their_days(spark, small_dir, tmp_path):
    assert {row["status"] for row in store.load_all_feeds(spark, small_dir, str(tmp_path)).collect()} == {"success"}
    bounds = "2025-03-01", "2025-03-02"
    stored = slice_tables(CleanTables.from_store(spark, str(tmp_path)), *bounds)
    landed = slice_tables(CleanTables.from_landing(spark, small_dir), *bounds)
    for name in ("availability", "rainfall", "incidents", "attractions", "tariffs", "holidays"):
        expected = getattr(landed, name)
        assert same(getattr(stored, name).select(*expected.columns), expected), name
    plan = stored.availability._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2025-03-01" in plan


def test_streams_resume_with_late_and_repeated_polls(spark, small_dir, tmp_path):
    landed = Landing(spark, small_dir).lot_readings
    folder, late = tmp_path / "landing", F.col("poll_id") % 3 == 0
    target = str(folder / "lot_readings.parquet")
    work = {name: str(tmp_path / name) for name in ("state", "state_log", "hours", "hours_log")}

    def resume():
        state = ingest.run_current_availability(spark, str(folder), work["state"], work["state_log"], 1)
        hours = ingest.run_hourly_region_availability(spark, str(folder), work["hours"], work["hours_log"])
        return state, hours

    landed.filter(~late).repartition(3).write.parquet(target)
    resume()
    landed.filter(late).unionAll(landed.filter(~late).limit(50)).coalesce(1).write.mode("append").parquet(target)
    state, hours = resume()
    cleaned = clean.clean_availability(spark.read.schema(LANDED["lot_readings"]).parquet(target))
    assert same(state, current_availability(cleaned).select(*state.columns))
    assert hours.agg(F.sum("readings")).first()[0] == cleaned.count()
    assert len([path for path in (tmp_path / "state").iterdir() if path.name.startswith("epoch=")]) == 3


def test_null_audit_counts_the_rows_of_the_feature_matrix(spark, small_dir):
    tables = CleanTables.from_landing(spark, small_dir)
    audit = fx.feature_null_audit(tables).first()
    assert audit["feature_rows"] == fx.feature_matrix(tables).count() == audit["target_rows"] - audit["dropped_rows"]
    assert 0 < audit["rate_nulls"] < audit["candidate_rows"]
    nothing = fx.feature_null_audit(replace(tables, availability=tables.availability.limit(0))).first()
    assert tuple(nothing) == (0, 0, None, 0, 0, 0)


def test_records_are_counted_by_poll_without_grouping_by_place(spark):
    # Made-up rows: places in two words of 64 bits, one of them stored twice, and one without a place.
    day = dt.date(2025, 3, 2)
    stored = spark.createDataFrame([(day, 1, 0), (day, 1, 0), (day, 1, 63), (day, 1, 64), (day, 2, 0), (day, 2, None)],
                                   "date date, poll_id long, src_pos int")
    counted = store.records_by_day(stored)
    assert [tuple(row) for row in counted.collect()] == [(day, 6, 5)]
    assert counted._jdf.queryExecution().optimizedPlan().toString().count("bit_or") == 1


def test_changes_of_a_day_are_found_by_sorting_it_once(spark):
    # Made-up readings: of the two at 9:00 the one of the later poll counts.
    readings = spark.createDataFrame([("A", "2025-03-02 09:00:00", 1, 0, 5), ("A", "2025-03-02 09:00:00", 2, 0, 0),
                                      ("A", "2025-03-02 10:00:00", 3, 0, 0), ("A", "2025-03-02 11:00:00", 4, 0, 1),
                                      ("A", "2025-03-02 12:00:00", 5, 0, None), (None, "2025-03-02 12:00:00", 6, 0, 1)],
                                     "carparkNo string, datetime string, poll_id long, src_pos int, lotsAvailable long")
    changes = alerts.day_changes(alerts.known(readings.withColumn("datetime", F.col("datetime").cast("timestamp_ntz"))))
    (row,) = changes.collect()
    assert [(at.hour, full) for at, full in row["changes"]] == [(9, True), (11, False)]
    plan = changes._jdf.queryExecution().sparkPlan().toString()
    assert "SortAggregate" not in plan and plan.count("Window") >= 2
