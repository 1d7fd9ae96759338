"""Alerts from the readings stream: a car park fills up, or has free lots again.

Polls may land late by any time, so an alert is never final.  The readings are
kept by day, in few files each.  Each micro-batch works out anew only the days
that it touches, as one row per car park and day with the times at which the car
park filled up or emptied.  The alerts follow from these rows, so a late poll
withdraws those that it disproves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import clean
from ..session import Epochs
from .ingest import landed_stream, read_state


def known(readings: DataFrame) -> DataFrame:
    """Readings with a car park, a time and a lot count, by day; ``seen`` orders those of one time."""
    return (readings.dropna(subset=["carparkNo", "lotsAvailable", "datetime"])
            .select("carparkNo", "datetime", F.struct("poll_id", "src_pos", "lotsAvailable").alias("seen"),
                    F.to_date("datetime").alias("day")))


def day_changes(seen: DataFrame) -> DataFrame:
    """Per car park and day, its changes between full and not full; the first reading of a day counts as one.

    Of readings at one time the greatest (poll_id, src_pos) counts.  It is the
    last one in the order by which changes are found, so a day is sorted once.
    """
    in_day = Window.partitionBy("carparkNo", "day").orderBy("datetime", "seen")
    newest = (seen.withColumn("next", F.lead("datetime").over(in_day))
              .filter(F.col("next").isNull() | (F.col("next") != F.col("datetime"))))
    flags = newest.withColumn("full", F.col("seen.lotsAvailable") <= 0)
    return (flags.withColumn("before", F.lag("full").over(in_day))
            .filter(F.col("before").isNull() | (F.col("before") != F.col("full")))
            .groupBy("carparkNo", "day").agg(F.sort_array(F.collect_list(F.struct("datetime", "full"))).alias("changes")))


def alerts_of(days: DataFrame) -> DataFrame:
    """carparkNo, datetime and kind ('full' or 'free'), from the changes of all days."""
    day_before = F.lag(F.element_at("changes", -1)["full"]).over(Window.partitionBy("carparkNo").orderBy("day"))
    changes = (days.withColumn("day_before", day_before)
               .select("carparkNo", "day_before", F.posexplode("changes").alias("place", "change")))
    was = F.when(F.col("place") == 0, F.coalesce("day_before", F.lit(False))).otherwise(~F.col("change.full"))
    return (changes.filter(was != F.col("change.full"))
            .select("carparkNo", "change.datetime", F.when(F.col("change.full"), "full").otherwise("free").alias("kind")))


def run_full_alerts(spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the alerts up to date with everything landed so far, and return them.

    Below ``alerts_dir`` lie the readings of each batch by day, and two
    states that every batch writes anew: the changes by car park and day, and
    the alerts.  A batch replayed after a failure rewrites its own folders.
    """
    seen_dir = f"{alerts_dir}/readings"
    days, alerts = Epochs(f"{alerts_dir}/days"), Epochs(f"{alerts_dir}/alerts")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known(batch).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{seen_dir}/batch={batch_id}")
        touched = [row["day"] for row in session.read.schema("carparkNo string, day date").parquet(
            f"{seen_dir}/batch={batch_id}").select("day").distinct().collect()]
        previous = read_state(session, days.root, before_epoch=batch_id)
        if touched:
            seen = session.read.option("basePath", seen_dir).parquet(f"{seen_dir}/batch=*")
            changed = day_changes(seen.filter((F.col("batch") <= batch_id) & F.col("day").isin(touched)))
            current = changed if previous is None else changed.unionByName(previous.filter(~F.col("day").isin(touched)))
        elif previous is not None:
            current = previous
        else:
            return
        days.write(current, batch_id)
        alerts.write(alerts_of(read_state(session, days.root)), batch_id)

    readings = clean.clean_availability(landed_stream(spark, landing_dir, "lot_readings", max_files_per_trigger))
    query = (readings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return current_alerts(spark, alerts_dir)


def current_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alerts as they stand, also while the stream runs."""
    state = read_state(spark, f"{alerts_dir}/alerts")
    return spark.createDataFrame([], "carparkNo string, datetime timestamp_ntz, kind string") if state is None else state
