"""What happens near a reading: incidents, attractions and rainfall.

What is known of a place is gathered in one row for each grid cell and hour, or
span of hours, that it can matter to.  A reading meets the one row of its own
cell and hour, and picks from it what is close enough in space and time.  The gathered rows thus
grow with the context alone, however many sites report from a cell.  A single
partitioning of the readings serves all three features, and the day in its key
spreads a site that reports very often.

Readings are the bulk of what is shuffled.  Partitioned by cell and day, not by
hour, the readings of a site follow each other closely in the shuffle files,
which then compress to about two thirds.  Cells are two radii wide: what is
known reaches four of them, not nine as with cells of one radius.

The gathered rows of a partition are hashed and the readings stream past them,
so readings are never sorted or spilled.  Cell, day and window are hashed to one
key.  As separate columns, a window that is the same for all rows would drop
out of the grouping, and the gathered rows would be shuffled again for the join.
Should two places share a key, their rows merge, and distance and time still
tell apart what is in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import geodesic_m
from ..functions.parse import EPOCH_NTZ, epoch_seconds, seconds_interval
from ..operators.spatial import row_height_deg, with_cell, with_cells_around

#: The column that ``with_place`` adds: grid cell, day and window.
PLACE = "_place"
HOUR = 3600
#: Width of the cells in radii.
CELL = 2


def hours_reached(time: Column, before_s: float, after_s: float, step: int = 1) -> Column:
    """The hours that hold a moment from ``before_s`` before a time to ``after_s`` after it.

    With a ``step``, spans of that many hours are counted, each by its first hour.
    """
    seconds, span = epoch_seconds(time), step * HOUR
    return F.sequence(F.floor((seconds - before_s) / span) * step, F.floor((seconds + after_s) / span) * step,
                      F.lit(step).cast("long"))


def place(hour: Column) -> Column:
    """The key of a grid cell on the day of an hour since 1970, within a window."""
    return F.xxhash64("_cy", "_cx", F.floor(hour / 24), F.col("win").cast("long")).alias(PLACE)


def with_place(readings: DataFrame, radius_m: float) -> DataFrame:
    """Readings with the key of their grid cell and day."""
    return (with_cell(readings, CELL * radius_m, "latitude", "longitude")
            .withColumn(PLACE, place(F.floor(epoch_seconds(F.col("datetime")) / HOUR))).drop("_cy", "_cx"))


def hour_start(hour: Column) -> Column:
    """The time at which an hour since 1970 begins."""
    return F.timestamp_add("HOUR", hour.cast("int"), F.expr(EPOCH_NTZ))


def meet(readings: DataFrame, gathered: DataFrame, step: int = 1) -> DataFrame:
    """Readings, each with what was gathered for its place and hour, or span of ``step`` hours, if anything."""
    start = hour_start(F.col("_hour"))
    known = (gathered.withColumns({"_from": start, "_to": start + seconds_interval(step * HOUR)})
             .withColumnRenamed(PLACE, "_known").drop("_hour").hint("shuffle_hash"))
    in_hour = (F.col("datetime") >= F.col("_from")) & (F.col("datetime") < F.col("_to"))
    return readings.join(known, (F.col(PLACE) == F.col("_known")) & in_hour, "left").drop("_known", "_from", "_to")


def is_near(spot: Column, radius_m: float) -> Column:
    """Whether a spot (``lat``, ``lon``) lies within the radius of the reading; most that do not are told by latitude."""
    in_reach = F.abs(F.col("latitude") - spot["lat"]) <= F.lit(row_height_deg(radius_m))
    return in_reach & (geodesic_m(F.col("latitude"), F.col("longitude"), spot["lat"], spot["lon"]) <= F.lit(float(radius_m)))


def widest_step(window_h: float) -> int:
    """The longest span of hours that divides a day and is no longer than the window."""
    return max(hours for hours in (1, 2, 3, 4, 6, 8, 12, 24) if hours <= window_h)


def events_by_cell(context: DataFrame, time: str, radius_m: float, window_h: float, cell_m: float | None = None,
                   step: int = 1) -> DataFrame:
    """Located context rows with the times at which they count, gathered by cell and span of ``step`` hours.

    For each spot and span it keeps ``since``, the first context time of that
    span, and ``until``, the end of the last window that began in an earlier one.
    Spans as long as the window hold each event twice at most.
    """
    began = F.floor(epoch_seconds(F.col(time)) / (step * HOUR)) * step
    seen = (context.where(F.col(time).isNotNull())
            .groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("c_lon"), "win", began.alias("began"))
            .agg(F.min(time).alias("first"), F.max(time).alias("last")))
    now = F.col("_hour") == F.col("began")
    counts = seen.select("lat", "c_lon", "win", "began", "first", "last",
                         F.explode(hours_reached(F.col("last"), 0, window_h * HOUR, step)).alias("_hour"))
    spots = (with_cells_around(counts, radius_m, "lat", "c_lon", cell_m)
             .select("_hour", "lat", F.col("_lon").alias("lon"), F.when(now, F.col("first")).alias("since"),
                     F.when(~now, F.col("last") + seconds_interval(window_h * HOUR)).alias("until"), place(F.col("_hour")))
             .repartition(PLACE).groupBy(PLACE, "_hour", "lat", "lon")
             .agg(F.min("since").alias("since"), F.max("until").alias("until")))
    return spots.groupBy(PLACE, "_hour").agg(F.collect_list(F.struct("lat", "lon", "since", "until")).alias("events"))


def mark_recent(readings: DataFrame, context: DataFrame, time: str, flag: str, radius_m: float,
                window_h: float) -> DataFrame:
    """Add ``flag``: some context row lies within the radius and in [t - window, t].

    ``readings`` come from ``with_place``.  Time is cut into spans no longer than
    the window, so two times decide for a spot and span: a reading must not be
    before the first context time of its span, or else not past the windows that
    began earlier.
    """
    if window_h < 1:
        raise ValueError("the window must be an hour or longer")
    t, step = F.col("datetime"), widest_step(window_h)
    recent = F.exists("events", lambda e: ((t >= e["since"]) | (t <= e["until"])) & is_near(e, radius_m))
    return (meet(readings, events_by_cell(context, time, radius_m, window_h, CELL * radius_m, step), step)
            .withColumn(flag, F.coalesce(recent, F.lit(False))).drop("events"))


def gauges_by_cell(rainfall: DataFrame, radius_m: float, before_h: float, after_h: float,
                   cell_m: float | None = None) -> DataFrame:
    """Rain stations with their positions and amounts, gathered by cell and hour.

    Amounts are summed per station and time first, so an hour holds one entry
    per reporting time, however often a row is repeated.  A station's amounts
    travel to a cell once per day, and are told apart by hour there.  Cells
    without a drop in reach of an hour are left out, as their mean is 0.
    """
    known = rainfall.where("station_id is not null")
    positions = known.select("station_id", "win", F.col("latitude").alias("lat"), F.col("longitude").alias("c_lon")).distinct()
    stations = (with_cells_around(positions, radius_m, "lat", "c_lon", cell_m)
                .groupBy("station_id", "win", "_cy", "_cx")
                .agg(F.collect_list(F.struct("lat", F.col("_lon").alias("lon"))).alias("spots")))
    sums = (known.where("datetime is not null and rainfall_amount is not null")
            .select("station_id", "win", F.col("datetime").alias("at"), "rainfall_amount").repartition("station_id")
            .groupBy("station_id", "win", "at").agg(F.sum("rainfall_amount").alias("amount"), F.count("*").alias("n")))
    by_day = (sums.select("*", F.explode(hours_reached(F.col("at"), after_h * HOUR, before_h * HOUR, 24)).alias("midnight"))
              .groupBy("station_id", "win", "midnight").agg(F.collect_list(F.struct("at", "amount", "n")).alias("day")))
    near = (stations.join(by_day, ["station_id", "win"])
            .select("midnight", "spots", "day", place(F.col("midnight"))).repartition(PLACE))
    hours = near.select(PLACE, "spots", "day", F.explode(F.sequence(F.col("midnight"), F.col("midnight") + 23)).alias("_hour"))
    start, end = (hour_start(F.col("_hour")) - seconds_interval(before_h * HOUR),
                  hour_start(F.col("_hour")) + seconds_interval((1 + after_h) * HOUR))
    return (hours.withColumns({"_start": start, "_end": end})
            .select(PLACE, "_hour", "spots", F.filter("day", lambda s: (s["at"] >= F.col("_start")) & (s["at"] < F.col("_end"))).alias("sums"))
            .where(F.size("sums") > 0).groupBy(PLACE, "_hour")
            .agg(F.collect_list(F.struct("spots", "sums")).alias("gauges"),
                 F.max(F.exists("sums", lambda s: s["amount"] != 0)).alias("wet"))
            .where("wet").drop("wet"))


def add_rainfall(readings: DataFrame, rainfall: DataFrame, radius_m: float,
                 before_h: float = 1.0, after_h: float = 1.0) -> DataFrame:
    """Add ``rainfall``: the mean amount of near stations in [t - before, t + after], 0 without any.

    ``readings`` come from ``with_place``.  A station is near if any of its
    positions recorded in the window ``win`` is within the radius.
    """
    start = F.col("datetime") - seconds_interval(before_h * HOUR)
    end = F.col("datetime") + seconds_interval(after_h * HOUR)
    near = F.filter("gauges", lambda g: F.exists(g["spots"], lambda spot: is_near(spot, radius_m)))
    in_time = F.filter(F.flatten(F.transform(near, lambda g: g["sums"])), lambda s: (s["at"] >= start) & (s["at"] <= end))
    mean = F.aggregate(in_time, F.struct(F.lit(0.0).alias("amount"), F.lit(0).cast("long").alias("n")),
                       lambda total, s: F.struct((total["amount"] + s["amount"]).alias("amount"), (total["n"] + s["n"]).alias("n")),
                       lambda total: F.try_divide(total["amount"], total["n"]))
    return (meet(readings, gauges_by_cell(rainfall, radius_m, before_h, after_h, CELL * radius_m))
            .withColumn("rainfall", F.coalesce(mean, F.lit(0.0))).drop("gauges"))
