"""Prices in force at the time of a reading: an as-of join of readings and price polls.

The join is cut by day.  Every car park and day gets the polls of that day and
the last one before it, so a reading meets its price through an equi-join on
(car park, day) and a time check, and no task holds all readings of a car park.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import clock_seconds, seconds_of_day
from .features import band_covers, hourly_rate


def with_price_in_force(readings: DataFrame, prices: DataFrame, name: str) -> DataFrame:
    """Readings with the price of the latest poll up to their time in column ``name``, null before the first.

    ``prices`` has one row (carparkNo, fetched_at, price) per car park and poll.
    """
    polled = (prices.filter(F.col("carparkNo").isNotNull())
              .groupBy("carparkNo", F.to_date("fetched_at").alias("_day"))
              .agg(F.array_sort(F.collect_list(F.struct("fetched_at", "price"))).alias("_polls")))
    read_days = (readings.filter(F.col("carparkNo").isNotNull())
                 .select("carparkNo", F.to_date("datetime").alias("_day")).distinct())
    earlier = Window.partitionBy("carparkNo").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (polled.join(read_days, ["carparkNo", "_day"], "full")
            .withColumn("_before", F.last(F.element_at("_polls", -1), ignorenulls=True).over(earlier))
            .withColumn("_polls", F.array_compact(F.flatten(F.array_compact(F.array(F.array("_before"), "_polls"))))))
    spans = (days.select("carparkNo", "_day", "_polls", F.posexplode("_polls").alias("_at", "_poll"))
             .select("carparkNo", "_day", F.col("_poll.fetched_at").alias("_from"),
                     F.get("_polls", F.col("_at") + 1)["fetched_at"].alias("_until"), F.col("_poll.price").alias(name))
             .withColumnsRenamed({"carparkNo": "_code"}))
    in_force = ((F.col("carparkNo") == F.col("_code")) & (F.to_date("datetime") == F.col("_day"))
                & (F.col("datetime") >= F.col("_from"))
                & (F.col("_until").isNull() | (F.col("datetime") < F.col("_until"))))
    return readings.join(spans, in_force, "left").drop("_code", "_day", "_from", "_until")


def rate_of_poll(bands: F.Column, at: F.Column) -> F.Column:
    """Hourly rate at a local time: that of the first listed band that covers it and has a rate."""
    def rate(band):
        return F.when(F.weekday(at) >= 5, band["saturday"]).otherwise(band["weekday"])

    usable = F.filter(bands, lambda b: band_covers(b["start"], b["end"], seconds_of_day(at)) & rate(b).isNotNull())
    ranked = F.transform(usable, lambda b: F.struct(b["src_pos"].alias("src_pos"), (-rate(b)).alias("less")))
    return F.lit(0.0) - F.array_min(ranked)["less"]


def price_at_reading_time(readings: DataFrame, tariffs: DataFrame, season_rates: DataFrame) -> DataFrame:
    """Each usable reading with the hourly and the monthly price in force at that moment.

    The latest price list up to the reading counts alone, so later lists never
    change a row.  Of bands that share a place in the list, the dearest counts,
    and so does the dearest of several monthly offers.
    """
    bands = F.struct("src_pos", clock_seconds(F.col("startTime")).alias("start"), clock_seconds(F.col("endTime")).alias("end"),
                     hourly_rate("weekdayRate", "weekdayMin").alias("weekday"),
                     hourly_rate("satdayRate", "satdayMin").alias("saturday"))
    lists = tariffs.groupBy("carparkNo", "fetched_at").agg(F.array_sort(F.collect_set(bands)).alias("price"))
    offers = season_rates.groupBy("carparkNo", "fetched_at").agg(F.max("monthlyRate").alias("price"))
    own = readings.select("poll_id", "src_pos", "carparkNo", "datetime")
    priced = with_price_in_force(with_price_in_force(own, lists, "bands"), offers, "monthly_rate")
    return priced.select("poll_id", "src_pos", "carparkNo", "datetime",
                         rate_of_poll(F.col("bands"), F.col("datetime")).alias("parking_rate"), "monthly_rate")
