"""Feature building: each usable reading enriched with calendar, holiday,
traffic, attraction, rainfall, capacity and tariff features.

Shape of the plan (per window ``win``):

* incidents, attractions and rain are gathered per grid cell and hour (see
  ``site_hours``), and the readings meet them there, partitioned by cell and
  day: the one time that the readings are shuffled;
* capacity and daily rates are one short row per car park, broadcast;
* holidays are a bounded list of dates, broadcast;
* the rate imputation mean is a per-window aggregate joined on ``win``.

No step compares a reading with every context row, and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import clock_seconds, duration_minutes, epoch_seconds, seconds_of_day, time_of
from ..schemas import FEATURES, TARGET
from .site_hours import PLACE, add_rainfall, mark_recent, with_place
from .tables import CleanTables

READING_KEYS = ["poll_id", "src_pos", "carparkNo", "datetime"]


def normalize_inputs(availability: DataFrame) -> DataFrame:
    """Cleaned car readings with a time, a point and a lot count."""
    cols = ["poll_id", "src_pos", "carparkNo", "datetime", "latitude", "longitude",
            "lotsAvailable"]
    if "win" in availability.columns:
        cols.append("win")
    return (availability
            .filter(F.col("datetime").isNotNull() & F.col("latitude").isNotNull()
                    & F.col("longitude").isNotNull() & F.col("lotsAvailable").isNotNull())
            .select(*cols))


def hourly_rate(rate: str, minutes_text: str) -> F.Column:
    """Money per hour from a rate and the text of the duration that it buys."""
    minutes = duration_minutes(F.col(minutes_text))
    return F.when(F.col(rate).isNotNull() & minutes.isNotNull() & (minutes != 0),
                  F.col(rate) * F.lit(60.0) / minutes)


def normalize_tariff_bands(tariffs: DataFrame) -> DataFrame:
    """Distinct tariff bands with parsed clock bounds and hourly rates.

    Rows equal in everything but fetch time and array position are one band,
    ranked by their earliest (fetched_at, src_pos).  The grouping pre-
    aggregates map-side, so daily re-sent lists collapse before the shuffle.
    """
    business = [c for c in tariffs.columns if c not in ("fetched_at", "src_pos")]
    bands = (tariffs.groupBy(*business)
             .agg(F.min(F.struct("fetched_at", "src_pos")).alias("_rank")))

    return bands.select(
        "carparkNo",
        F.col("_rank.fetched_at").alias("rank_fetched_at"),
        F.col("_rank.src_pos").alias("rank_src_pos"),
        clock_seconds(F.col("startTime")).alias("start_sec"),
        clock_seconds(F.col("endTime")).alias("end_sec"),
        hourly_rate("weekdayRate", "weekdayMin").alias("weekday_hourly"),
        hourly_rate("satdayRate", "satdayMin").alias("saturday_hourly"),
        "parkCapacity", "latitude", "longitude")


def first_located_capacity(tariffs: DataFrame) -> DataFrame:
    """Per car park, the capacity of its first located tariff row."""
    located = tariffs.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                             & F.col("carparkNo").isNotNull())
    return (located.groupBy("carparkNo")
            .agg(F.min_by("parkCapacity", F.struct("fetched_at", "src_pos")).alias("total_lots")))


def carpark_bands(tariffs: DataFrame) -> DataFrame:
    """One row per car park with its rate bands as an array sorted by rank.

    Bands with the same bounds and rates count once, whatever else differs
    between them, so the array holds only the rates a car park ever had.
    """
    rates = ["start_sec", "end_sec", "weekday_hourly", "saturday_hourly"]
    bands = (normalize_tariff_bands(tariffs).filter(F.col("carparkNo").isNotNull())
             .groupBy("carparkNo", *rates).agg(F.min(F.struct("rank_fetched_at", "rank_src_pos")).alias("rank")))
    return (bands.groupBy("carparkNo")
            .agg(F.array_sort(F.collect_list(F.struct("rank", *rates))).alias("bands")))


def band_covers(start: F.Column, end: F.Column, s: F.Column) -> F.Column:
    """Whether the band [start, end) of the day, which may wrap midnight, holds second ``s``."""
    return F.coalesce(((start < end) & (s >= start) & (s < end)) | ((start > end) & ((s >= start) | (s < end))),
                      F.lit(False))


def _rate_for(bands: F.Column, s: F.Column, weekend: F.Column) -> F.Column:
    """Hourly rate of the first band (by rank) matching seconds-of-day s with a usable rate.

    A band [start, end) matches s when start < end and start <= s < end, or,
    wrapping midnight, start > end and (s >= start or s < end).  Monday to
    Friday use the weekday rate, Saturday and Sunday the Saturday rate;
    holidays change nothing.
    """
    def rate(b):
        return F.when(weekend, b["saturday_hourly"]).otherwise(b["weekday_hourly"])

    def matches(b):
        return band_covers(b["start_sec"], b["end_sec"], s) & rate(b).isNotNull()

    hit = F.get(F.filter(bands, matches), 0)
    return F.when(hit.isNotNull(), rate(hit))


def rate_at(bands: F.Column, ts: F.Column) -> F.Column:
    """Rate of the sorted ``bands`` at local time ``ts`` (see ``_rate_for``)."""
    return _rate_for(bands, seconds_of_day(ts), F.weekday(ts) >= 5)


DAY_SECONDS = 86400


def day_rates(tariffs: DataFrame) -> DataFrame:
    """Each car park's day cut into segments of constant rate.

    A band's match changes only at its start or end, so between consecutive
    boundaries of a car park's bands the first usable band - and hence the
    rate - is constant.
    Columns: carparkNo, seg_start, seg_end, weekday_rate, weekend_rate.
    """
    profiles = carpark_bands(tariffs)
    inside = lambda x: x.isNotNull() & (x >= 0) & (x < DAY_SECONDS)
    bounds = F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0), F.lit(DAY_SECONDS)),
        F.filter(F.transform("bands", lambda b: b["start_sec"]), inside),
        F.filter(F.transform("bands", lambda b: b["end_sec"]), inside))))
    cuts = profiles.withColumn("_b", bounds)
    segs = (cuts.select("carparkNo", "bands", "_b",
                        F.explode(F.sequence(F.lit(0), F.size("_b") - 2)).alias("_i"))
            .select("carparkNo", "bands", F.get("_b", F.col("_i")).alias("seg_start"),
                    F.get("_b", F.col("_i") + 1).alias("seg_end")))
    return segs.select(
        "carparkNo", "seg_start", "seg_end",
        _rate_for(F.col("bands"), F.col("seg_start"), F.lit(False)).alias("weekday_rate"),
        _rate_for(F.col("bands"), F.col("seg_start"), F.lit(True)).alias("weekend_rate"))


def daily_rates(tariffs: DataFrame) -> DataFrame:
    """One row per car park with the segments of ``day_rates`` in order, as the array ``day``."""
    segment = F.struct("seg_end", "weekday_rate", "weekend_rate")
    return day_rates(tariffs).groupBy("carparkNo").agg(F.sort_array(F.collect_list(segment)).alias("day"))


def with_parking_rate(readings: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """Add ``parking_rate``, and other columns of the profiles, to readings from the car parks' ``daily_rates``.

    A profile takes some hundred bytes and there is one per car park, so they
    are broadcast, and the readings stay where they are.
    """
    now = F.get(F.filter("day", lambda segment: segment["seg_end"] > seconds_of_day(F.col("datetime"))), 0)
    rate = F.when(F.weekday("datetime") >= 5, now["weekend_rate"]).otherwise(now["weekday_rate"])
    return readings.join(F.broadcast(profiles), "carparkNo", how).withColumn("parking_rate", rate).drop("day")


def attach_capacity(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Readings with ``total_lots``; readings whose car park has none are dropped.

    The list of capacities, one number per car park, is broadcast.
    """
    return readings.join(F.broadcast(first_located_capacity(tariffs)), "carparkNo", "inner")


def attach_parking_rate(readings: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Readings with the hourly ``parking_rate`` of their band (null if none)."""
    return with_parking_rate(readings, daily_rates(tariffs))


def calendar_features(readings: DataFrame) -> DataFrame:
    """Hour of day, weekday (Monday 0) and weekend flag of each reading."""
    dow = F.weekday("datetime")
    return readings.withColumns({
        "hour_of_day": F.hour("datetime"),
        "day_of_week": dow,
        "is_weekend": dow.isin(5, 6)})


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct non-null holiday dates: at most one row per calendar day."""
    return holidays.filter(F.col("date").isNotNull()).select(F.col("date").alias("_hday")).distinct()


def flag_holidays(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """``is_holiday``: the reading's local date is a public holiday.

    The date list is bounded by the calendar, so it is broadcast.
    """
    joined = readings.join(F.broadcast(holiday_dates(holidays)),
                           F.to_date("datetime") == F.col("_hday"), "left")
    return joined.withColumn("is_holiday", F.col("_hday").isNotNull()).drop("_hday")


def with_incident_flag(readings: DataFrame, incidents: DataFrame, radius_m: float = 2000.0,
                       window_h: float = 3.0) -> DataFrame:
    """Readings with ``is_traffic``: an incident within the radius in [t - window, t]."""
    return mark_recent(with_place(readings, radius_m), incidents, "incident_time", "is_traffic",
                       radius_m, window_h).drop(PLACE)


def with_attraction_flag(readings: DataFrame, attractions: DataFrame, radius_m: float = 2000.0,
                         window_h: float = 8.0) -> DataFrame:
    """Readings with ``has_nearby_event``: an attraction listed within the radius in [t - window, t]."""
    return mark_recent(with_place(readings, radius_m), attractions, "datetime", "has_nearby_event",
                       radius_m, window_h).drop(PLACE)


def with_rainfall(readings: DataFrame, rainfall: DataFrame, radius_m: float = 2000.0) -> DataFrame:
    """Readings with ``rainfall``, the mean of near stations in the two hours around them."""
    return add_rainfall(with_place(readings, radius_m), rainfall, radius_m).drop(PLACE)


def distinct_stations(rainfall: DataFrame) -> DataFrame:
    """Distinct recorded station positions (a re-sited station has several)."""
    return rainfall.select("station_id", "latitude", "longitude").distinct()


def carpark_homes(tariffs: DataFrame) -> DataFrame:
    """One point for each car park that has a located tariff row, as ``home``; the same one whenever it is asked for."""
    located = tariffs.dropna(subset=["carparkNo", "latitude", "longitude"])
    return located.groupBy("carparkNo").agg(F.min(F.struct("latitude", "longitude")).alias("home"))


#: Lot counts of up to this many bits share a number with the time of their reading.
LOT_BITS = 16


def partition_by_place(readings: DataFrame, tariffs: DataFrame, radius_m: float = 2000.0) -> DataFrame:
    """Readings partitioned by their place; those of car parks without a located tariff row are dropped.

    Readings are shuffled in a form that compresses.  A car park hardly ever
    moves, so a reading takes its point along only if it is another than its car
    park's, whose point is broadcast.  The time and the lot count, which differ in
    every reading, travel as one number beside the place; a fraction of a second
    or an unusual count makes them travel as they are.
    """
    homes, point, state = F.broadcast(carpark_homes(tariffs)), ("latitude", "longitude"), ("datetime", "lotsAvailable")
    away = (F.col("latitude") != F.col("home.latitude")) | (F.col("longitude") != F.col("home.longitude"))
    seconds = epoch_seconds(F.col("datetime"))
    usual = F.coalesce(F.col("lotsAvailable").between(0, (1 << LOT_BITS) - 1) & (time_of(seconds) == F.col("datetime")), F.lit(False))
    others = [name for name in readings.columns if name not in (*point, *state)]
    moved = (with_place(readings.join(homes, "carparkNo"), radius_m)
             .select(*others, *[F.when(away, F.col(name)).alias(name) for name in point],
                     *[F.when(~usual, F.col(name)).alias(name) for name in state],
                     F.when(usual, F.shiftleft(seconds, LOT_BITS) + F.col("lotsAvailable")).alias("_state"), PLACE).repartition(PLACE))
    return (moved.join(homes, "carparkNo")
            .withColumns({name: F.coalesce(name, f"home.{name}") for name in point})
            .withColumns({"datetime": F.coalesce("datetime", time_of(F.shiftright("_state", LOT_BITS))),
                          "lotsAvailable": F.coalesce("lotsAvailable", F.pmod("_state", F.lit(1 << LOT_BITS)))})
            .drop("home", "_state"))


def with_site_context(placed: DataFrame, tables: CleanTables, radius_m: float = 2000.0) -> DataFrame:
    """Readings from ``partition_by_place`` with ``is_traffic``, ``has_nearby_event`` and ``rainfall``."""
    marked = mark_recent(placed, tables.incidents, "incident_time", "is_traffic", radius_m, 3.0)
    marked = mark_recent(marked, tables.attractions, "datetime", "has_nearby_event", radius_m, 8.0)
    return add_rainfall(marked, tables.rainfall, radius_m).drop(PLACE)


def carpark_profiles(tariffs: DataFrame) -> DataFrame:
    """Capacity and daily rates of each car park that has a located tariff row."""
    return daily_rates(tariffs).join(first_located_capacity(tariffs), "carparkNo")


def impute_parking_rate(rated: DataFrame, means_from: DataFrame | None = None) -> DataFrame:
    """Fill null rates with the mean non-null rate of the same window.

    The per-window mean is a tiny aggregate joined on ``win``; the rows keep
    an ``imputed`` flag.  ``means_from`` may name a cheaper frame holding the
    same rows and rates (the mean does not depend on the other features).
    """
    source = rated if means_from is None else means_from
    means = source.groupBy("win").agg(F.avg("parking_rate").alias("_mean_rate"))
    return (rated.join(F.broadcast(means), "win", "inner")
            .withColumn("imputed", F.col("parking_rate").isNull())
            .withColumn("parking_rate", F.coalesce("parking_rate", "_mean_rate"))
            .drop("_mean_rate"))


def utilisation(df: DataFrame) -> DataFrame:
    """Keep positive capacities; utilisation = 1 - free / capacity in [0, 1]."""
    kept = df.filter(F.col("total_lots") > 0)
    raw = F.lit(1.0) - F.col("lotsAvailable") / F.col("total_lots")
    return kept.withColumn(TARGET, F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))


def feature_rows(tables: CleanTables) -> DataFrame:
    """Feature rows with keys and window id, before the null-feature drop."""
    readings, profiles = normalize_inputs(tables.availability), carpark_profiles(tables.tariffs)
    context = with_parking_rate(with_site_context(partition_by_place(readings, tables.tariffs), tables), profiles, "inner")
    rows = flag_holidays(calendar_features(context), tables.holidays)
    return utilisation(impute_parking_rate(rows, means_from=with_parking_rate(readings, profiles, "inner")))


def feature_matrix(tables: CleanTables, keep_window: bool = False) -> DataFrame:
    """The model's nine features and target for every usable car reading.

    Rows with any null feature are dropped, so if every rate of a window is
    null that window yields no rows.
    """
    rows = feature_rows(tables).dropna(subset=[*FEATURES, TARGET])
    cols = [*READING_KEYS, *FEATURES, TARGET] + (["win"] if keep_window else [])
    return rows.select(*cols)


def feature_null_audit(tables: CleanTables) -> DataFrame:
    """One-row audit: candidates, missing rates, target rows, feature rows.

    Only the parking rate can still be null in a feature row, and only if no
    rate of its window is known, so the other features are not built.
    """
    rated = attach_parking_rate(attach_capacity(normalize_inputs(tables.availability), tables.tariffs), tables.tariffs)
    usable = F.count_if(F.col("total_lots") > 0)
    windows = rated.groupBy("win").agg(
        F.count("*").alias("candidate_rows"), F.count_if(F.col("parking_rate").isNull()).alias("rate_nulls"),
        usable.alias("target_rows"), F.when(F.count("parking_rate") > 0, usable).otherwise(0).alias("feature_rows"))
    counts = [F.coalesce(F.sum(name), F.lit(0).cast("long")).alias(name)
              for name in ("candidate_rows", "rate_nulls", "target_rows", "feature_rows")]
    return windows.agg(*counts).select(
        "candidate_rows", "rate_nulls",
        F.try_divide(F.col("rate_nulls").cast("double"), F.col("candidate_rows")).alias("rate_null_share"),
        "target_rows", "feature_rows", (F.col("target_rows") - F.col("feature_rows")).alias("dropped_rows"))
