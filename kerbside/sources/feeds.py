"""Parsers of the landed feeds into raw record rows (no cleaning yet).

Every parser works on many payloads at once: it decodes the JSON document in
each row with a declared schema and unnests its record array with
``posexplode``, keeping the poll id, fetch time and array position.  Nothing
is collected; each payload is handled inside the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import first_coordinates
from ..schemas import ATTRACTION_BODY, HOLIDAY_BODY, INCIDENT_BODY, RAIN_BODY


def read_carpark_feeds(lot_readings: DataFrame, tariff_rows: DataFrame,
                       season_rows: DataFrame) -> DataFrame:
    """The three car park feeds as one typed record stream.

    Columns: feed, poll_id, fetched_at, src_pos, code, category,
    first_coordinates.  Values are passed through untouched.
    """
    def part(df: DataFrame, feed: str, code: str, category: str) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), "poll_id", "fetched_at", "src_pos",
                         F.col(code).alias("code"), F.col(category).alias("category"),
                         first_coordinates(F.col("geometries")).alias("first_coordinates"))
    return (part(lot_readings, "availability", "carparkNo", "lotType")
            .unionByName(part(tariff_rows, "tariffs", "ppCode", "vehCat"))
            .unionByName(part(season_rows, "season", "ppCode", "vehCat")))


def read_rainfall_feed(rain_polls: DataFrame) -> DataFrame:
    """One row per reading of the first reporting interval of each poll."""
    doc = rain_polls.select("poll_id", "fetched_at",
                            F.from_json("body", RAIN_BODY).alias("doc"))
    first = doc.select("poll_id", "fetched_at",
                       F.get(F.col("doc.items"), 0).alias("item"))
    return (first.select("poll_id", "fetched_at",
                         F.col("item.timestamp").alias("item_timestamp"),
                         F.posexplode(F.col("item.readings")).alias("src_pos", "r"))
            .select("poll_id", "fetched_at", "item_timestamp",
                    F.col("r.station_id").alias("station_id"),
                    F.col("r.value").alias("value"), "src_pos"))


def read_attraction_feed(attraction_polls: DataFrame) -> DataFrame:
    """One raw row per listed attraction; a body without ``data`` gives none."""
    doc = attraction_polls.select("poll_id", "fetched_at",
                                  F.from_json("body", ATTRACTION_BODY).alias("doc"))
    rec = doc.select("poll_id", "fetched_at",
                     F.posexplode(F.col("doc.data")).alias("src_pos", "a"))
    return rec.select(
        "poll_id", "fetched_at", "src_pos",
        F.col("a.name").alias("name"), F.col("a.type").alias("type"),
        F.col("a.description").alias("description"),
        F.col("a.location.latitude").alias("latitude"),
        F.col("a.location.longitude").alias("longitude"),
        F.col("a.address.streetName").alias("street_name"),
        F.col("a.address.postalCode").alias("postal_code"),
        F.col("a.rating").alias("rating"),
        F.col("a.nearestMrtStation").alias("nearest_mrt"),
        F.col("a.admissionInfo").alias("admission_info"),
        F.col("a.ticketed").alias("ticketed"),
        F.col("a.officialWebsite").alias("official_website"))


def read_incident_feed(incident_polls: DataFrame) -> DataFrame:
    """One raw row per listed incident; a body without ``value`` gives none."""
    doc = incident_polls.select("poll_id", "fetched_at",
                                F.from_json("body", INCIDENT_BODY).alias("doc"))
    rec = doc.select("poll_id", "fetched_at",
                     F.posexplode(F.col("doc.value")).alias("src_pos", "i"))
    return rec.select("poll_id", "fetched_at", "src_pos",
                      F.col("i.Type").alias("type"), F.col("i.Latitude").alias("latitude"),
                      F.col("i.Longitude").alias("longitude"),
                      F.col("i.Message").alias("message"))


def read_holiday_feeds(holiday_files: DataFrame) -> DataFrame:
    """One raw row per holiday record across all dataset files.

    The date field is found by name in any letter case ('date', 'Date').
    """
    doc = holiday_files.select("poll_id", "dataset_id",
                               F.from_json("body", HOLIDAY_BODY).alias("doc"))
    rec = doc.select("poll_id", "dataset_id",
                     F.posexplode(F.col("doc.result.records")).alias("src_pos", "r"))
    date_entry = F.get(F.map_values(F.map_filter(
        "r", lambda k, v: F.lower(k) == F.lit("date"))), 0)
    return rec.select("poll_id", "dataset_id", "src_pos",
                      F.col("r").getItem("_id").try_cast("bigint").alias("record_id"),
                      date_entry.alias("date_text"),
                      F.col("r").getItem("holiday").alias("holiday"))
