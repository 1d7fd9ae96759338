"""Incremental ingest and live views with Structured Streaming.

Landed tables are read as file streams in landing order.  Every query keeps
its own checkpoint, so a stopped or failed run resumes where it left off: a
landed file is never loaded twice, and file sinks expose only committed
files through their metadata log.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.regions import region_with_central
from ..operators import clean
from ..schemas import LANDED
from ..session import Epochs
from ..sources.landed import landed_path, marked, without_marks
from ..sources.store import STORED_TABLES, table_path

LANDED_FOR = {"availability": "lot_readings", "tariffs": "tariff_rows", "season_rates": "season_rows",
              "rainfall": "rain_polls", "attractions": "attraction_polls",
              "incidents": "incident_polls", "holidays": "holiday_files"}


def landed_stream(spark: SparkSession, landing_dir: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a stream with its declared schema, oldest files first; a file without a column fails it."""
    reader = spark.readStream.schema(marked(LANDED[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = landed_path(landing_dir, name)
    local = path.replace("file:", "", 1) if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A table landed as one file: watch its folder for files of that name.
        folder, file_name = os.path.split(local)
        return without_marks(reader.option("pathGlobFilter", file_name).parquet(folder), name)
    return without_marks(reader.parquet(path), name)


class _StreamLanding:
    def __init__(self, spark, landing_dir):
        self.spark, self.dir = spark, landing_dir

    def __getattr__(self, name):
        if name in LANDED:
            return landed_stream(self.spark, self.dir, name)
        raise AttributeError(name)


def start_ingest(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str,
                 available_now: bool = True, interval: str = "1 hour") -> list[StreamingQuery]:
    """Start one append-only stream per stored table; returns the running queries."""
    land = _StreamLanding(spark, landing_dir)
    queries = []
    for name, (build, partitions) in STORED_TABLES.items():
        writer = (build(spark, land).writeStream.format("parquet")
                  .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
                  .outputMode("append").queryName(f"ingest_{name}_{abs(hash(store_dir)) % 10**8}"))
        if partitions:
            writer = writer.partitionBy(*partitions)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
        queries.append(writer.start(table_path(store_dir, name)))
    return queries


def stored_row_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rows currently stored per table (committed files only)."""
    parts = [spark.read.parquet(table_path(store_dir, name))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far (available-now trigger), then report counts."""
    for q in start_ingest(spark, landing_dir, store_dir, checkpoint_dir, available_now=True):
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return stored_row_counts(spark, store_dir)


STATE_COLUMNS = ["carparkNo", "datetime", "lotsAvailable", "latitude", "longitude", "region"]


def _latest(df: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("datetime", "poll_id", "src_pos", "lotsAvailable", "latitude", "longitude",
                               "region"), F.struct("datetime", "poll_id", "src_pos"))
    return (df.filter(F.col("carparkNo").isNotNull()).groupBy("carparkNo").agg(latest.alias("r"))
            .select("carparkNo", "r.*"))


def read_state(spark: SparkSession, state_dir: str, before_epoch: int | None = None) -> DataFrame | None:
    """The newest complete state, or the newest before an epoch; None if nothing is committed yet."""
    try:
        table = spark.read.parquet(state_dir)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None  # nothing committed yet
    if before_epoch is not None:
        table = table.filter(F.col("epoch") < before_epoch)
    last = table.agg(F.max("epoch")).first()[0]
    if last is None:
        return None
    return table.filter(F.col("epoch") == last).drop("epoch")


def current_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest committed current-availability table."""
    state = read_state(spark, state_dir)
    if state is None:
        raise FileNotFoundError(f"no state stored at {state_dir}")
    return state.select(*STATE_COLUMNS)


def run_current_availability(spark: SparkSession, landing_dir: str, state_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the newest reading per car park into a state table, batch by batch.

    Each micro-batch is reduced to its latest row per car park, merged with
    the previous state keeping the greater (datetime, poll_id, src_pos) - so
    late polls never overwrite newer rows - and written as a new state epoch
    named by the batch id.  Replaying a batch after a failure rewrites the
    same epoch, so the result is exactly-once.
    """
    epochs = Epochs(state_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = _latest(batch)
        prev = read_state(spark, state_dir, before_epoch=batch_id)
        merged = incoming if prev is None else _latest(prev.unionByName(incoming))
        epochs.write(merged, batch_id)

    readings = clean.clean_availability(landed_stream(spark, landing_dir, "lot_readings",
                                                      max_files_per_trigger))
    q = (readings.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return current_state(spark, state_dir)


def run_hourly_region_availability(spark: SparkSession, landing_dir: str, out_dir: str,
                                   checkpoint_dir: str) -> DataFrame:
    """Streaming hourly mean free lots per dashboard region.

    No watermark: late polls still update their hour.  The state holds one
    row per (hour, region), bounded by the calendar, and each micro-batch
    writes the complete result as a new epoch.
    """
    readings = clean.clean_availability(landed_stream(spark, landing_dir, "lot_readings"))
    hourly = (readings.withColumn("region", region_with_central(F.col("latitude"), F.col("longitude")))
              .groupBy(F.window("datetime", "1 hour").alias("w"), "region")
              .agg(F.avg("lotsAvailable").alias("mean_lots"), F.count(F.lit(1)).alias("readings"))
              .select(F.col("w.start").alias("window_start"), "region", "mean_lots", "readings"))

    q = (hourly.writeStream.outputMode("complete").foreachBatch(Epochs(out_dir).write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    state = read_state(spark, out_dir)
    return state.select("window_start", "region", "mean_lots", "readings")
