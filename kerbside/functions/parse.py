"""Lenient parsing of the feeds' text values into typed Columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """Null for NaN and infinities, so later comparisons behave."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def to_number(text: Column) -> Column:
    """Text as a finite double, or null when it is not a number.

    A cast alone would also take a suffix ('12d') and hexadecimal ('0x1p3').
    """
    return F.when(~text.rlike("[A-DF-Za-df-z]"), finite(text.try_cast("double")))


def to_whole(text: Column) -> Column:
    """Text as a number truncated toward zero to a BIGINT ('12.0' is 12)."""
    return to_number(text).try_cast("bigint")


def money(text: Column) -> Column:
    """Rate text such as '$1.20': every '$' removed, blanks trimmed.

    Empty text is 0, null stays null, anything else that is not a number is
    null.
    """
    stripped = F.trim(F.replace(text, F.lit("$"), F.lit("")))
    return (F.when(text.isNull(), F.lit(None).cast("double"))
            .when(stripped == F.lit(""), F.lit(0.0))
            .otherwise(to_number(stripped)))


def first_coordinates(geometries: Column) -> Column:
    """The coordinates text of the first geometry, null for a null or empty list."""
    return F.get(geometries, 0).getField("coordinates")


def with_grid_xy(df: DataFrame, coordinates: Column, x: str = "_gx", y: str = "_gy") -> DataFrame:
    """Add doubles ``x``, ``y`` from an 'x,y' text; both null unless exactly two numbers.

    Staged as successive projections so the split and the casts are computed
    once per row rather than inlined into every later use.
    """
    parts = df.withColumn("_xy_parts", F.split(coordinates, ",", -1))
    two = F.size(F.col("_xy_parts")) == 2
    raw = parts.withColumns({
        "_xy_x": F.when(two, F.get(F.col("_xy_parts"), 0)), "_xy_y": F.when(two, F.get(F.col("_xy_parts"), 1))})
    fin = raw.withColumns({"_xy_fx": to_number(F.col("_xy_x")), "_xy_fy": to_number(F.col("_xy_y"))})
    both = F.col("_xy_fx").isNotNull() & F.col("_xy_fy").isNotNull()
    return (fin.withColumns({x: F.when(both, F.col("_xy_fx")), y: F.when(both, F.col("_xy_fy"))})
            .drop("_xy_parts", "_xy_x", "_xy_y", "_xy_fx", "_xy_fy"))


CLOCK_PATTERN = r"^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$"


def clock_seconds(text: Column) -> Column:
    """'07.00 AM' or '07:00 PM' as seconds after midnight; null when invalid.

    12-hour clock: 12 AM is hour 0 and 12 PM hour 12; an hour outside 1-12 or
    minutes outside 0-59 give null ('13.00 PM').
    """
    hour = F.regexp_extract(text, CLOCK_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(text, CLOCK_PATTERN, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(text, CLOCK_PATTERN, 3)) == F.lit("PM")
    valid = text.rlike(CLOCK_PATTERN) & hour.between(1, 12) & minute.between(0, 59)
    hour24 = (hour % 12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(valid, hour24 * 3600 + minute * 60)


def duration_minutes(text: Column) -> Column:
    """First blank-separated token as whole minutes ('30 mins' is 30, '30mins' null)."""
    token = F.get(F.split(F.trim(text), r"\s+", -1), 0)
    return F.when(token.rlike(r"^[0-9]+$"), token.try_cast("int"))


def seconds_of_day(ts: Column) -> Column:
    """Seconds after local midnight of a TIMESTAMP_NTZ."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def whole_second(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the whole second, staying time-zone free."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds of a local TIMESTAMP_NTZ since 1970-01-01 00:00 local.

    Independent of the session time zone, so bucketing by it is stable.
    """
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), ts)


def time_of(seconds: Column) -> Column:
    """The local TIMESTAMP_NTZ at a whole number of seconds since 1970-01-01 00:00 local."""
    day = F.timestamp_add("DAY", F.floor(seconds / 86400).cast("int"), F.expr(EPOCH_NTZ))
    return F.timestamp_add("SECOND", F.pmod(seconds, F.lit(86400)).cast("int"), day)


def seconds_interval(seconds: float) -> Column:
    """A day-time interval literal of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(float(seconds)))


ISO_INSTANT = (r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?"
               r"(Z|([+-])(\d{2}):?(\d{2}))?$")


def local_from_iso(text: Column, local_offset_minutes: int = 8 * 60) -> Column:
    """An ISO-8601 time ('2025-03-02T14:05:00+08:00') as local wall clock.

    The wall-clock fields and the offset are read from the text itself and
    shifted to the local fixed offset (UTC+8 by default, no daylight saving),
    so the result never depends on the session time zone.  A time without an
    offset is taken as local; anything else is null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i).try_cast("int")

    wall = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    zone = F.regexp_extract(text, ISO_INSTANT, 7)
    sign = F.when(F.regexp_extract(text, ISO_INSTANT, 8) == F.lit("-"), F.lit(-1)).otherwise(F.lit(1))
    offset = (F.when(zone == F.lit(""), F.lit(local_offset_minutes))
              .when(zone == F.lit("Z"), F.lit(0))
              .otherwise(sign * (part(9) * 60 + part(10))))
    shifted = F.timestamp_add("MINUTE", F.lit(local_offset_minutes) - offset, wall)
    return F.when(text.rlike(ISO_INSTANT), shifted)
