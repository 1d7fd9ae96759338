"""Declared schemas of the landed feeds, the JSON documents and cleaned tables."""

from __future__ import annotations

from pyspark.sql import types as T

GEOMETRIES = T.ArrayType(T.StructType([T.StructField("coordinates", T.StringType())]))


def _landing(*fields: T.StructField, record: bool = True) -> T.StructType:
    head = [T.StructField("poll_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampNTZType())]
    if record:
        head.append(T.StructField("src_pos", T.IntegerType()))
    return T.StructType(head + list(fields))


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


# Landed tables: one row per record (car park feeds) or per payload (the rest).
LANDED = {
    "lot_readings": _landing(_s("carparkNo"), _s("lotType"), _s("lotsAvailable"),
                             T.StructField("geometries", GEOMETRIES)),
    "tariff_rows": _landing(_s("ppCode"), _s("ppName"), _s("vehCat"), _s("startTime"),
                            _s("endTime"), _s("weekdayRate"), _s("weekdayMin"),
                            _s("satdayRate"), _s("satdayMin"), _s("sunPHRate"),
                            _s("parkCapacity"), T.StructField("geometries", GEOMETRIES)),
    "season_rows": _landing(_s("ppCode"), _s("ppName"), _s("vehCat"), _s("monthlyRate"),
                            T.StructField("geometries", GEOMETRIES)),
    "rain_polls": _landing(_s("body"), record=False),
    "incident_polls": _landing(_s("body"), record=False),
    "attraction_polls": _landing(_s("body"), record=False),
    "holiday_files": _landing(_s("dataset_id"), _s("body"), record=False),
}

# JSON documents carried in the ``body`` column of the polled feeds.
RAIN_BODY = T.StructType([
    T.StructField("metadata", T.StructType([
        T.StructField("stations", T.ArrayType(T.StructType([
            _s("id"), _s("name"),
            T.StructField("location", T.StructType([
                T.StructField("latitude", T.DoubleType()),
                T.StructField("longitude", T.DoubleType())]))]))),
        _s("reading_unit")])),
    T.StructField("items", T.ArrayType(T.StructType([
        _s("timestamp"),
        T.StructField("readings", T.ArrayType(T.StructType([
            _s("station_id"), T.StructField("value", T.DoubleType())])))]))),
])

INCIDENT_BODY = T.StructType([
    T.StructField("value", T.ArrayType(T.StructType([
        _s("Type"), T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()), _s("Message")])))])

ATTRACTION_BODY = T.StructType([
    T.StructField("data", T.ArrayType(T.StructType([
        _s("name"), _s("type"), _s("description"),
        T.StructField("location", T.StructType([
            T.StructField("latitude", T.DoubleType()),
            T.StructField("longitude", T.DoubleType())])),
        T.StructField("address", T.StructType([_s("streetName"), _s("postalCode")])),
        T.StructField("rating", T.DoubleType()), _s("nearestMrtStation"),
        _s("admissionInfo"), _s("ticketed"), _s("officialWebsite")])))])

# Holiday records keep every field as text so that a field named ``Date`` (or
# any other letter case) can be found by name.
HOLIDAY_BODY = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("records", T.ArrayType(T.MapType(T.StringType(), T.StringType())))]))])

FEATURES = ["hour_of_day", "day_of_week", "is_weekend", "is_holiday", "rainfall",
            "is_traffic", "has_nearby_event", "total_lots", "parking_rate"]
TARGET = "utilisation_rate"
