"""Stored tables: Parquet folders below one store root.

Facts are partitioned by local date so time-sliced reads prune whole
folders.  Appends may add columns (read back with ``mergeSchema``); a batch
that changes the type of an existing column is rejected before anything is
written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..operators import clean
from .landed import Landing, SchemaMismatch

# Stored table name -> (cleaner over the landing zone, partition columns).
STORED_TABLES: dict[str, tuple[Callable[[SparkSession, Landing], DataFrame], list[str]]] = {
    "availability": (lambda s, l: clean.clean_availability(l.lot_readings), ["date"]),
    "tariffs": (lambda s, l: clean.clean_tariffs(l.tariff_rows), []),
    "season_rates": (lambda s, l: clean.clean_season_rates(l.season_rows), []),
    "rainfall": (lambda s, l: clean.clean_rainfall(l.rain_polls), []),
    "attractions": (lambda s, l: clean.clean_attractions(l.attraction_polls), []),
    "incidents": (lambda s, l: clean.clean_incidents(l.incident_polls), []),
    "holidays": (lambda s, l: clean.clean_holidays(l.holiday_files), []),
}


def table_path(store_dir: str, name: str) -> str:
    return f"{store_dir.rstrip('/')}/{name}"


def existing_schema(spark: SparkSession, path: str):
    """Schema of a stored table, or None when it does not exist yet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


_UNKNOWN = object()


def append_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "append",
                 partition_by: list[str] | None = None, observe: Observation | None = None,
                 stored_schema=_UNKNOWN) -> None:
    """Append (or overwrite) a batch; the table is created if absent.

    New columns are allowed.  A column whose type differs from the stored
    one is rejected with ``SchemaMismatch`` and nothing is written.
    ``stored_schema`` may pass the table's schema (None: absent) when the
    caller has already looked it up.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    if mode != "append":
        stored = None
    else:
        stored = existing_schema(spark, path) if stored_schema is _UNKNOWN else stored_schema
    if stored is not None:
        have = {f.name: f.dataType for f in stored.fields}
        changed = [f"{f.name}: {have[f.name].simpleString()} -> {f.dataType.simpleString()}"
                   for f in df.schema.fields if f.name in have and have[f.name] != f.dataType]
        if changed:
            raise SchemaMismatch(f"{path}: type change rejected ({', '.join(changed)})")
    if observe is not None:
        df = df.observe(observe, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        # One day's rows meet in few tasks, so a load adds few files per day; large days are split.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a stored table with merged schema; optionally fix the column order."""
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.select(*columns) if columns else df


def preview_table(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Up to k rows of a stored table; a missing table raises."""
    return spark.read.option("mergeSchema", "true").parquet(path).limit(k)


def reload_days(spark: SparkSession, lot_readings: DataFrame, path: str, first: dt.date, last: dt.date) -> None:
    """Replace the stored readings of the dates first to last by the landed ones.

    Landed rows equal in (poll_id, src_pos) are copies and are stored once.
    Other dates are left alone, and a rerun leaves the table as it is.  A date
    without landed rows ends up empty.
    """
    landed = lot_readings.filter((F.col("fetched_at") >= F.lit(first).cast("timestamp_ntz"))
                                 & (F.col("fetched_at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz")))
    readings = clean.clean_availability(landed)
    days = readings.dropDuplicates(["poll_id", "src_pos"])
    (days.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))
    reloaded = {row["date"] for row in readings.select("date").distinct().collect()}
    stored = read_table(spark, path).filter(F.col("date").between(first, last)).select("date").distinct()
    for (day,) in stored.collect():
        if day not in reloaded:
            days.drop("date").filter(F.lit(False)).write.mode("overwrite").parquet(f"{path}/date={day}")


def records_by_day(stored: DataFrame) -> DataFrame:
    """Stored readings and distinct landed records per date; they differ where a day was loaded twice.

    Each poll notes its places in words of 64 bits, one per place, so that no set
    of all records is held; a missing place counts as one.
    """
    words = (stored.groupBy("date", "poll_id", F.floor(F.col("src_pos") / 64))
             .agg(F.count("*").alias("rows"), F.bit_or(F.expr("shiftleft(1L, pmod(src_pos, 64))")).alias("places")))
    return words.groupBy("date").agg(F.sum("rows").alias("rows"),
                                     F.sum(F.coalesce(F.bit_count("places"), F.lit(1))).alias("records"))


def register_store(spark: SparkSession, store_dir: str) -> list[str]:
    """Register every stored table present as a temporary view; returns their names."""
    names = []
    for name in STORED_TABLES:
        if existing_schema(spark, table_path(store_dir, name)) is not None:
            read_table(spark, table_path(store_dir, name)).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, store_dir: str, query: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the stored tables.  Errors propagate; they never become empty results."""
    register_store(spark, store_dir)
    return spark.sql(query, args or {})


def load_all_feeds(spark: SparkSession, landing_dir: str, store_dir: str,
                   polls: Callable[[DataFrame], DataFrame] | None = None,
                   preview_rows: int = 5) -> DataFrame:
    """Clean all seven landed feeds and append them to the store.

    ``polls`` optionally narrows each landed table (for example to one day's
    polls).  One status row per table: table_name, status, rows appended,
    message.  A failing table is reported and does not stop the others; each
    loaded table is read back (a short preview) to confirm it is readable.
    """
    land = _FilteredLanding(spark, landing_dir, polls)
    # Look up every stored schema before the first observed write, so that a
    # probe of a table not created yet is not reported to an earlier
    # observation's listener as a failed query.
    stored, status = {}, []
    for name in STORED_TABLES:
        try:
            stored[name] = existing_schema(spark, table_path(store_dir, name))
        except Exception as exc:
            status.append((name, "error", None, f"{type(exc).__name__}: {exc}"))
    for name, (build, partitions) in STORED_TABLES.items():
        if name not in stored:
            continue
        try:
            obs = Observation(f"load_{name}")
            append_table(spark, build(spark, land), table_path(store_dir, name),
                         partition_by=partitions, observe=obs, stored_schema=stored[name])
            rows = int(obs.get.get("rows", 0))
            preview_table(spark, table_path(store_dir, name), preview_rows).collect()
            status.append((name, "success", rows, None))
        except Exception as exc:
            status.append((name, "error", None, f"{type(exc).__name__}: {exc}"))
    return spark.createDataFrame(status, "table_name string, status string, rows bigint, message string")


class _FilteredLanding(Landing):
    def __init__(self, spark, landing_dir, polls):
        super().__init__(spark, landing_dir)
        self._polls = polls

    def __getattr__(self, name):
        df = super().__getattr__(name)
        return self._polls(df) if self._polls else df
