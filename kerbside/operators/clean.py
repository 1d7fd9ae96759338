"""Cleaning of landed feeds into the seven typed tables.

All cleaners are narrow transformations (no shuffle): each landed row is
cleaned on its own, so they scale with the number of input files and also run
unchanged on a stream.  Presentation sorts are applied separately
(``sorted_holidays``), never inside the cleaners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import with_grid_latlon
from ..functions.parse import (first_coordinates, with_grid_xy, local_from_iso, money, to_whole,
                               whole_second)
from ..functions.regions import region
from ..schemas import RAIN_BODY
from ..sources.feeds import read_attraction_feed, read_holiday_feeds, read_incident_feed


def with_point(df: DataFrame, geometries: str = "geometries") -> DataFrame:
    """Add latitude and longitude from the first geometry's SVY21 'x,y' text."""
    staged = with_grid_xy(df, first_coordinates(F.col(geometries)))
    return with_grid_latlon(staged, "_gx", "_gy").drop("_gx", "_gy")


def project_coordinates(coordinates: DataFrame, column: str = "coordinates") -> DataFrame:
    """Grid coordinates text to latitude and longitude (null unless two numbers)."""
    staged = with_grid_xy(coordinates, F.col(column))
    return with_grid_latlon(staged, "_gx", "_gy").drop("_gx", "_gy")


def clean_availability(lot_readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Car-lot readings: typed lots, point, local time, date, clock text, region, and the columns to keep as they are."""
    cars = lot_readings.filter(F.col("lotType") == F.lit("C"))
    located = with_point(cars)
    stamped = located.withColumn("datetime", whole_second(F.col("fetched_at")))
    return stamped.select(
        "poll_id", "src_pos", "carparkNo", "lotType",
        to_whole(F.col("lotsAvailable")).alias("lotsAvailable"),
        "latitude", "longitude", "datetime",
        F.to_date("datetime").alias("date"),
        F.date_format("datetime", "HH:mm:ss").alias("time"),
        region(F.col("latitude"), F.col("longitude")).alias("region"), *keep)


def clean_tariffs(tariff_rows: DataFrame) -> DataFrame:
    """Car tariff bands: money rates, whole capacity, point and region."""
    cars = tariff_rows.filter(F.col("vehCat") == F.lit("Car"))
    located = with_point(cars)
    return located.select(
        "fetched_at", "src_pos",
        F.col("ppCode").alias("carparkNo"), F.col("ppName").alias("carparkName"),
        "vehCat", "startTime", "endTime",
        money(F.col("weekdayRate")).alias("weekdayRate"), "weekdayMin",
        money(F.col("satdayRate")).alias("satdayRate"), "satdayMin",
        money(F.col("sunPHRate")).alias("sunPHRate"),
        F.coalesce(to_whole(F.col("parkCapacity")), F.lit(0).cast("bigint")).alias("parkCapacity"),
        "latitude", "longitude",
        region(F.col("latitude"), F.col("longitude")).alias("region"))


def clean_season_rates(season_rows: DataFrame) -> DataFrame:
    """Car season offers: whole monthly rate (0 when not a plain number) and point."""
    cars = season_rows.filter(F.col("vehCat") == F.lit("Car"))
    located = with_point(cars)
    return located.select(
        "fetched_at", "src_pos",
        F.col("ppCode").alias("carparkNo"), F.col("ppName").alias("carparkName"), "vehCat",
        F.coalesce(to_whole(F.col("monthlyRate")), F.lit(0).cast("bigint")).alias("monthlyRate"),
        "latitude", "longitude")


def clean_rainfall(rain_polls: DataFrame) -> DataFrame:
    """Readings of each poll joined to the same poll's station list.

    The match happens inside each payload (an array filter), so it needs no
    shuffle and works on a stream.  Readings of unlisted stations and listed
    stations without readings give no row.
    """
    doc = rain_polls.select("poll_id", F.from_json("body", RAIN_BODY).alias("doc"))
    item = F.get(F.col("doc.items"), 0)
    per_reading = doc.select(
        "poll_id",
        F.col("doc.metadata.stations").alias("stations"),
        F.col("doc.metadata.reading_unit").alias("unit"),
        item.getField("timestamp").alias("ts"),
        F.explode(item.getField("readings")).alias("r"))
    matched = per_reading.select(
        "poll_id", "unit", "ts", "r",
        F.explode(F.filter("stations", lambda s: s.getField("id") == F.col("r.station_id"))).alias("s"))
    return matched.select(
        "poll_id",
        F.col("r.station_id").alias("station_id"),
        F.col("s.name").alias("name"),
        F.col("s.location.latitude").alias("latitude"),
        F.col("s.location.longitude").alias("longitude"),
        local_from_iso(F.col("ts")).alias("datetime"),
        "unit",
        F.col("r.value").alias("rainfall_amount"))


def _nullif_empty(c):
    return F.when(c != F.lit(""), c)


def _nullif_zero(c):
    return F.when(c != F.lit(0.0), c)


def clean_attractions(attraction_polls: DataFrame) -> DataFrame:
    """Flattened attractions; empty text, zero numbers and false become null."""
    raw = read_attraction_feed(attraction_polls)
    return raw.select(
        "poll_id",
        _nullif_empty(F.col("name")).alias("name"),
        _nullif_empty(F.col("type")).alias("type"),
        _nullif_empty(F.col("description")).alias("description"),
        _nullif_zero(F.col("latitude")).alias("latitude"),
        _nullif_zero(F.col("longitude")).alias("longitude"),
        _nullif_empty(F.col("street_name")).alias("street"),
        _nullif_empty(F.col("postal_code")).alias("postalCode"),
        _nullif_zero(F.col("rating")).alias("rating"),
        _nullif_empty(F.col("nearest_mrt")).alias("nearestMRT"),
        _nullif_empty(F.col("admission_info")).alias("admissionInfo"),
        F.when(~F.col("ticketed").isin("", "false"), F.col("ticketed")).alias("ticketed"),
        _nullif_empty(F.col("official_website")).alias("officialWebsite"),
        whole_second(F.col("fetched_at")).alias("datetime"))


# Message prefix '(d/m)HH:MM text': day and month of the start, then the clock.
INCIDENT_MESSAGE = r"^\((\d+)/(\d+)\)(\d{2}):(\d{2}) ((?s).+)$"


def clean_incidents(incident_polls: DataFrame, keep_fetch: bool = False) -> DataFrame:
    """Incidents with their start time parsed from the message prefix.

    The message carries day and month but no year; the year of the poll's
    fetch time is used.  Impossible dates or times give a null time.
    """
    raw = read_incident_feed(incident_polls)
    msg = F.col("message")
    matches = msg.rlike(INCIDENT_MESSAGE)

    def part(i):
        return F.regexp_extract(msg, INCIDENT_MESSAGE, i).try_cast("int")

    start = F.try_make_timestamp_ntz(F.year("fetched_at"), part(2), part(1), part(3), part(4),
                                     F.lit(0))
    return raw.select(
        "poll_id", *(["fetched_at"] if keep_fetch else []), "type", "latitude", "longitude",
        F.when(matches, start).alias("incident_time"),
        F.when(matches, F.regexp_extract(msg, INCIDENT_MESSAGE, 5)).otherwise(msg)
        .alias("incident_description"))


ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def clean_holidays(holiday_files: DataFrame) -> DataFrame:
    """All holiday records of all files, dated; bad dates become null."""
    raw = read_holiday_feeds(holiday_files)
    text = F.col("date_text")
    return raw.select(
        "dataset_id",
        F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")).alias("date"),
        "holiday")


def sorted_holidays(holidays: DataFrame) -> DataFrame:
    """Newest holiday first, undated last (the list's presentation order)."""
    return holidays.orderBy(F.col("date").desc_nulls_last(), F.col("dataset_id"), F.col("holiday"))
