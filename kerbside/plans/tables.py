"""The cleaned tables as one bundle, and time slices of it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clean
from ..sources import store
from ..sources.landed import Landing


@dataclass(frozen=True)
class CleanTables:
    """Cleaned tables feeding features and reports.

    Every frame carries a ``win`` column: the id of the time window (batch) a
    row belongs to.  A whole-table or single-slice build uses window 0; a
    replay over several windows tags rows with each window they fall in, so
    one plan builds the features of all windows side by side.
    """

    availability: DataFrame
    tariffs: DataFrame
    season_rates: DataFrame
    rainfall: DataFrame
    incidents: DataFrame
    attractions: DataFrame
    holidays: DataFrame
    #: The landed readings behind ``availability``, so that a slice can prune their scan.
    landed_readings: DataFrame | None = None

    @classmethod
    def from_landing(cls, spark: SparkSession, landing_dir: str) -> "CleanTables":
        land = Landing(spark, landing_dir)
        w0 = F.lit(0).alias("win")
        return cls(
            availability=clean.clean_availability(land.lot_readings).select("*", w0),
            tariffs=clean.clean_tariffs(land.tariff_rows),
            season_rates=clean.clean_season_rates(land.season_rows),
            rainfall=clean.clean_rainfall(land.rain_polls).select("*", w0),
            incidents=clean.clean_incidents(land.incident_polls).select("*", w0),
            attractions=clean.clean_attractions(land.attraction_polls).select("*", w0),
            holidays=clean.clean_holidays(land.holiday_files),
            landed_readings=land.lot_readings)

    @classmethod
    def from_store(cls, spark: SparkSession, store_dir: str) -> "CleanTables":
        """The stored tables; slices of them read only the days they need."""
        def stored(name: str) -> DataFrame:
            return store.read_table(spark, store.table_path(store_dir, name))

        w0 = F.lit(0).alias("win")
        return cls(
            availability=stored("availability").select("*", w0),
            tariffs=stored("tariffs"), season_rates=stored("season_rates"),
            rainfall=stored("rainfall").select("*", w0), incidents=stored("incidents").select("*", w0),
            attractions=stored("attractions").select("*", w0), holidays=stored("holidays"))


def _ts(value, whole_day: bool = False) -> F.Column:
    """A time bound; a plain date is its midnight, or the next one with ``whole_day``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value) if len(value) == 10 else dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day) + dt.timedelta(days=whole_day)
    return F.lit(value).cast("timestamp_ntz")


def cut_readings(tables: CleanTables, start=None, end=None) -> CleanTables:
    """Readings in [start, end), either end open if None; all other tables stay whole.

    A reading's time is its fetch time without the fraction of a second, so the
    landed readings are first cut by fetch time, which the Parquet scan prunes
    by; stored readings are cut by date, which selects their folders.
    """
    landed, availability = tables.landed_readings, tables.availability
    bounds = [] if start is None else [(start, lambda a, b: a >= b, F.expr("interval 0 second"))]
    bounds += [] if end is None else [(end, lambda a, b: a < b, F.expr("interval 1 second"))]
    if landed is not None:
        for bound, holds, slack in bounds:
            landed = landed.filter(holds(F.col("fetched_at"), bound + slack))
        availability = clean.clean_availability(landed).select("*", F.lit(0).alias("win"))
    for bound, holds, _ in bounds:
        availability = availability.filter(holds(F.col("datetime"), bound))
    if start is not None:
        availability = availability.filter(F.col("date") >= F.to_date(start))
    if end is not None:
        availability = availability.filter(F.col("date") <= F.to_date(end))
    return replace(tables, landed_readings=landed, availability=availability)


def slice_tables(tables: CleanTables, start, end, *, context_before_h: float = 8.0,
                 context_after_h: float = -1.0) -> CleanTables:
    """Readings in [start, end) and context in [start - before, end + after).

    Plain dates include their whole last day: [start 00:00, end + 1 day 00:00).
    Tariffs and holidays stay whole.  Null times fall outside.
    """
    s, e = _ts(start), _ts(end, whole_day=True)
    cs = s - F.make_dt_interval(secs=F.lit(context_before_h * 3600.0))
    ce = e + F.make_dt_interval(secs=F.lit(context_after_h * 3600.0))

    def between(df: DataFrame, col: str, lo, hi) -> DataFrame:
        return df.filter((F.col(col) >= lo) & (F.col(col) < hi))

    return replace(
        cut_readings(tables, s, e),
        rainfall=between(tables.rainfall, "datetime", cs, ce),
        incidents=between(tables.incidents, "incident_time", cs, ce),
        attractions=between(tables.attractions, "datetime", cs, ce))


def slice_counts(sliced: CleanTables) -> DataFrame:
    """Row counts of the six slices used by feature building."""
    parts = [("readings", sliced.availability), ("rainfall", sliced.rainfall),
             ("incidents", sliced.incidents), ("attractions", sliced.attractions),
             ("tariffs", sliced.tariffs), ("holidays", sliced.holidays)]
    counted = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
               for name, df in parts]
    out = counted[0]
    for df in counted[1:]:
        out = out.unionByName(df)
    return out


@dataclass(frozen=True)
class Window:
    """One batch: readings in [start, end), context in [ctx_start, ctx_end)."""

    win: int
    start: dt.datetime
    end: dt.datetime
    ctx_start: dt.datetime
    ctx_end: dt.datetime


def tag_windows(spark: SparkSession, tables: CleanTables, windows: list[Window]) -> CleanTables:
    """Tag rows with every window they belong to (a row may sit in two).

    Windows are matched by an equi-join on the calendar day against a small
    table of (day, window) pairs - one row per day of each window's range,
    so its size is bounded by the days spanned - and then by the exact
    bounds.  No row is compared with every window.
    """
    rows = []
    for w in windows:
        day = w.ctx_start.date()
        while day <= w.ctx_end.date():
            rows.append((day, w.win, w.start, w.end, w.ctx_start, w.ctx_end))
            day += dt.timedelta(days=1)
    days = spark.createDataFrame(
        rows, "_day date, win int, _s timestamp_ntz, _e timestamp_ntz, _cs timestamp_ntz, _ce timestamp_ntz")

    def tag(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
        base = df.drop("win")
        joined = base.join(F.broadcast(days), F.to_date(F.col(col)) == F.col("_day"))
        return (joined.filter((F.col(col) >= F.col(lo)) & (F.col(col) < F.col(hi)))
                .drop("_day", "_s", "_e", "_cs", "_ce"))

    return replace(
        tables,
        landed_readings=None,
        availability=tag(tables.availability, "datetime", "_s", "_e"),
        rainfall=tag(tables.rainfall, "datetime", "_cs", "_ce"),
        incidents=tag(tables.incidents, "incident_time", "_cs", "_ce"),
        attractions=tag(tables.attractions, "datetime", "_cs", "_ce"))
