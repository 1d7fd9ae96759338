"""Named jobs: each takes (spark, landing_dir) and returns a DataFrame.

``landing_dir`` is the folder holding the seven landed feed tables
(``lot_readings.parquet`` and so on).  Jobs that write (loads, model
versions, streams) work in a fresh folder below the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they read back.
Default dates, radii and limits are the production defaults; every job
function has a library counterpart that takes them as parameters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .operators import clean
from .plans import dashboard as dash
from .plans import features as fx
from .plans import forecast
from .plans import model as mdl
from .plans import occupancy
from .plans import operations as ops
from .plans import prices, profiles
from .plans import quality as qa
from .plans.tables import CleanTables, Window, cut_readings, slice_counts, slice_tables, tag_windows
from .schemas import FEATURES, TARGET
from .session import WorkTables, fresh_dir
from .sources import feeds, store
from .sources.landed import Landing
from .streaming import alerts, ingest

HISTORY_START = dt.datetime(2025, 1, 1)
HISTORY_END = dt.datetime(2025, 4, 15)
RUN_TIME = dt.datetime(2025, 4, 22)
WEEKLY_RUNS = (dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 8), HISTORY_END, RUN_TIME)
HOLDOUT_DAYS = 3
UPDATE_DAYS = 7


def _tables(spark: SparkSession, landing_dir: str) -> CleanTables:
    return CleanTables.from_landing(spark, landing_dir)


def _readings_before(tables: CleanTables, end: dt.datetime, start: dt.datetime | None = None) -> CleanTables:
    return cut_readings(tables, None if start is None else F.lit(start).cast("timestamp_ntz"),
                        F.lit(end).cast("timestamp_ntz"))


# ---- readers -------------------------------------------------------------

def read_carpark_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    land = Landing(spark, landing_dir)
    return feeds.read_carpark_feeds(land.lot_readings, land.tariff_rows, land.season_rows)


def read_rainfall_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.read_rainfall_feed(Landing(spark, landing_dir).rain_polls)


def read_attraction_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.read_attraction_feed(Landing(spark, landing_dir).attraction_polls)


def read_incident_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.read_incident_feed(Landing(spark, landing_dir).incident_polls)


def read_holiday_feeds(spark: SparkSession, landing_dir: str) -> DataFrame:
    return feeds.read_holiday_feeds(Landing(spark, landing_dir).holiday_files)


def project_coordinates(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distinct first-geometry coordinate texts of the car park feeds, projected."""
    texts = (read_carpark_feeds(spark, landing_dir)
             .filter(F.col("first_coordinates").isNotNull())
             .select(F.col("first_coordinates").alias("coordinates")).distinct())
    return clean.project_coordinates(texts).select("coordinates", "latitude", "longitude")


def _distinct_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return (t.availability.select("latitude", "longitude")
            .unionByName(t.tariffs.select("latitude", "longitude")).distinct())


def assign_region(spark: SparkSession, landing_dir: str) -> DataFrame:
    from .functions.regions import region
    return _distinct_points(spark, landing_dir).withColumn(
        "region", region(F.col("latitude"), F.col("longitude")))


def assign_region_central(spark: SparkSession, landing_dir: str) -> DataFrame:
    return dash.with_dashboard_region(_distinct_points(spark, landing_dir))


# ---- cleaners ------------------------------------------------------------

def clean_availability(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_availability(Landing(spark, landing_dir).lot_readings)


def clean_tariffs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_tariffs(Landing(spark, landing_dir).tariff_rows)


def clean_season_rates(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_season_rates(Landing(spark, landing_dir).season_rows)


def clean_rainfall(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_rainfall(Landing(spark, landing_dir).rain_polls)


def clean_attractions(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_attractions(Landing(spark, landing_dir).attraction_polls)


def clean_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.clean_incidents(Landing(spark, landing_dir).incident_polls)


def clean_holidays(spark: SparkSession, landing_dir: str) -> DataFrame:
    return clean.sorted_holidays(clean.clean_holidays(Landing(spark, landing_dir).holiday_files))


# ---- feature steps -------------------------------------------------------

def normalize_inputs(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.normalize_inputs(_tables(spark, landing_dir).availability).drop("win")


def normalize_tariff_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.normalize_tariff_bands(_tables(spark, landing_dir).tariffs)


def attach_capacity(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return (fx.attach_capacity(fx.normalize_inputs(t.availability), t.tariffs)
            .select("poll_id", "src_pos", "carparkNo", "datetime", "lotsAvailable", "total_lots"))


def calendar_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return (fx.calendar_features(fx.normalize_inputs(t.availability))
            .select(*fx.READING_KEYS, "hour_of_day", "day_of_week", "is_weekend"))


def flag_holidays(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return (fx.flag_holidays(fx.normalize_inputs(t.availability), t.holidays)
            .select(*fx.READING_KEYS, "is_holiday"))


def _with_point_feature(t: CleanTables, build, col: str) -> DataFrame:
    return build(fx.normalize_inputs(t.availability)).select(*fx.READING_KEYS, col)


def flag_nearby_incidents(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return _with_point_feature(t, lambda r: fx.with_incident_flag(r, t.incidents), "is_traffic")


def flag_nearby_attractions(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return _with_point_feature(t, lambda r: fx.with_attraction_flag(r, t.attractions), "has_nearby_event")


def nearby_rainfall(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return _with_point_feature(t, lambda r: fx.with_rainfall(r, t.rainfall), "rainfall")


def attach_parking_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    return (fx.attach_parking_rate(fx.normalize_inputs(t.availability), t.tariffs)
            .select(*fx.READING_KEYS, "parking_rate"))


def impute_parking_rate(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    with_cap = fx.attach_capacity(fx.normalize_inputs(t.availability), t.tariffs)
    rated = fx.attach_parking_rate(with_cap, t.tariffs)
    return fx.impute_parking_rate(rated).select(*fx.READING_KEYS, "parking_rate", "imputed")


def utilisation_target(spark: SparkSession, landing_dir: str) -> DataFrame:
    t = _tables(spark, landing_dir)
    with_cap = fx.attach_capacity(fx.normalize_inputs(t.availability), t.tariffs)
    return fx.utilisation(with_cap).select(*fx.READING_KEYS, "lotsAvailable", "total_lots", TARGET)


def feature_matrix(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.feature_matrix(_tables(spark, landing_dir))


def feature_null_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.feature_null_audit(_tables(spark, landing_dir))


def distinct_stations(spark: SparkSession, landing_dir: str) -> DataFrame:
    return fx.distinct_stations(_tables(spark, landing_dir).rainfall)


def standardize_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Population z-scores of the nine features (deviation 0 leaves value - mean)."""
    features = fx.feature_matrix(_tables(spark, landing_dir)).select("poll_id", "src_pos", *FEATURES, TARGET)
    rows = WorkTables(spark).save(features, "features")
    m = mdl.compute_moments(rows)
    cols = []
    for i, f in enumerate(FEATURES):
        sd = float(m.cov[i, i]) ** 0.5 if m.cov[i, i] > 0 else 0.0
        centred = F.col(f).cast("double") - F.lit(float(m.mean[i]))
        cols.append((centred / F.lit(sd) if sd > 0 else centred).alias(f))
    return rows.select("poll_id", "src_pos", *cols, TARGET)


def slice_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    return slice_counts(slice_tables(_tables(spark, landing_dir), HISTORY_START, HISTORY_END,
                                     context_before_h=8, context_after_h=-1))


def slice_window(spark: SparkSession, landing_dir: str) -> DataFrame:
    start = RUN_TIME - dt.timedelta(days=UPDATE_DAYS)
    return slice_counts(slice_tables(_tables(spark, landing_dir), start, RUN_TIME,
                                     context_before_h=8, context_after_h=1))


# ---- dashboard -----------------------------------------------------------

def regional_availability_trend(spark, landing_dir):
    return dash.regional_availability_trend(clean_availability(spark, landing_dir))


def region_share(spark, landing_dir):
    return dash.region_share(clean_availability(spark, landing_dir))


def snapshot_sizes(spark, landing_dir):
    return dash.snapshot_sizes(clean_availability(spark, landing_dir))


def availability_timeline(spark, landing_dir):
    return dash.availability_timeline(clean_availability(spark, landing_dir))


def top_carparks_by_availability(spark, landing_dir):
    return dash.top_carparks_by_availability(clean_availability(spark, landing_dir),
                                             clean_tariffs(spark, landing_dir))


def top_carparks_by_utilisation(spark, landing_dir):
    return dash.top_carparks_by_utilisation(clean_availability(spark, landing_dir),
                                            clean_tariffs(spark, landing_dir))


def carpark_map_points(spark, landing_dir):
    return dash.carpark_map_points(clean_availability(spark, landing_dir), clean_tariffs(spark, landing_dir))


def latest_rainfall(spark, landing_dir):
    return dash.latest_rainfall(clean_rainfall(spark, landing_dir))


def rainfall_by_station(spark, landing_dir):
    return dash.rainfall_by_station(clean_rainfall(spark, landing_dir))


def latest_incidents(spark, landing_dir):
    return dash.latest_incidents(clean_incidents(spark, landing_dir))


def incident_type_share(spark, landing_dir):
    return dash.incident_type_share(clean_incidents(spark, landing_dir))


def located_attractions(spark, landing_dir):
    return dash.located_attractions(clean_attractions(spark, landing_dir))


def attraction_type_counts(spark, landing_dir):
    return dash.attraction_type_counts(clean_attractions(spark, landing_dir))


def rate_capacity_points(spark, landing_dir):
    return dash.rate_capacity_points(clean_tariffs(spark, landing_dir))


def rate_histogram(spark, landing_dir):
    return dash.rate_histogram(spark, clean_tariffs(spark, landing_dir))


def rate_density(spark, landing_dir):
    return dash.rate_density(spark, clean_tariffs(spark, landing_dir))


def located_carparks(spark, landing_dir):
    return dash.located_carparks(clean_tariffs(spark, landing_dir))


def nearest_carpark(spark, landing_dir):
    return dash.nearest_carpark(clean_tariffs(spark, landing_dir))


def nearest_distance_histogram(spark, landing_dir):
    return dash.nearest_distance_histogram(spark, clean_tariffs(spark, landing_dir))


def tariff_correlation(spark, landing_dir):
    return dash.tariff_correlation(clean_tariffs(spark, landing_dir), clean_season_rates(spark, landing_dir),
                                   clean_availability(spark, landing_dir))


def feature_correlation(spark, landing_dir):
    return dash.feature_correlation(feature_matrix(spark, landing_dir))


def current_availability(spark, landing_dir):
    return dash.current_availability(clean_availability(spark, landing_dir))


def approx_daily_active_carparks(spark, landing_dir):
    return dash.approx_daily_active_carparks(clean_availability(spark, landing_dir))


def approx_lots_percentiles(spark, landing_dir):
    return dash.approx_lots_percentiles(clean_availability(spark, landing_dir))


def utilisation_hour_profile(spark, landing_dir):
    return dash.utilisation_hour_profile(utilisation_target(spark, landing_dir))


def context_effect_summary(spark, landing_dir):
    return dash.context_effect_summary(feature_matrix(spark, landing_dir))


def carparks_near_attractions(spark, landing_dir):
    return dash.carparks_near_attractions(clean_attractions(spark, landing_dir),
                                          clean_tariffs(spark, landing_dir))


#: Dashboard datasets as functions of (spark, cleaned tables).
DASHBOARD_DATASETS = {
    "top_carparks_by_availability": lambda s, t: dash.top_carparks_by_availability(t.availability, t.tariffs),
    "top_carparks_by_utilisation": lambda s, t: dash.top_carparks_by_utilisation(t.availability, t.tariffs),
    "carpark_map_points": lambda s, t: dash.carpark_map_points(t.availability, t.tariffs),
    "regional_availability_trend": lambda s, t: dash.regional_availability_trend(t.availability),
    "region_share": lambda s, t: dash.region_share(t.availability),
    "snapshot_sizes": lambda s, t: dash.snapshot_sizes(t.availability),
    "latest_rainfall": lambda s, t: dash.latest_rainfall(t.rainfall),
    "rainfall_by_station": lambda s, t: dash.rainfall_by_station(t.rainfall),
    "latest_incidents": lambda s, t: dash.latest_incidents(t.incidents),
    "incident_type_share": lambda s, t: dash.incident_type_share(t.incidents),
    "located_attractions": lambda s, t: dash.located_attractions(t.attractions),
    "attraction_type_counts": lambda s, t: dash.attraction_type_counts(t.attractions),
    "rate_capacity_points": lambda s, t: dash.rate_capacity_points(t.tariffs),
    "rate_histogram": lambda s, t: dash.rate_histogram(s, t.tariffs),
    "rate_density": lambda s, t: dash.rate_density(s, t.tariffs),
    "nearest_distance_histogram": lambda s, t: dash.nearest_distance_histogram(s, t.tariffs),
    "tariff_correlation": lambda s, t: dash.tariff_correlation(t.tariffs, t.season_rates, t.availability),
    "feature_correlation": lambda s, t: dash.feature_correlation(fx.feature_matrix(t)),
}


def dashboard_refresh(spark, landing_dir):
    """Write every dashboard dataset to a fresh folder; one status row each.

    Each feed is cleaned and written once, and all datasets read that.
    """
    out, work, rows = fresh_dir(spark, "dashboard"), WorkTables(spark), []
    tables = _tables(spark, landing_dir)
    tables = replace(tables, availability=tables.availability.drop("lotType", "date", "time"))
    feeds_read = ("availability", "tariffs", "season_rates", "rainfall", "incidents", "attractions")
    tables = replace(tables, **{name: work.save(getattr(tables, name), name) for name in feeds_read})
    for name, build in DASHBOARD_DATASETS.items():
        obs = Observation(f"dash_{name}")
        build(spark, tables).observe(obs, F.count(F.lit(1)).alias("rows")).write.parquet(f"{out}/{name}")
        rows.append((name, f"{out}/{name}", int(obs.get.get("rows", 0))))
    work.close()
    return spark.createDataFrame(rows, "dataset string, path string, rows bigint")


# ---- quality -------------------------------------------------------------

def quarantine_bad_readings(spark, landing_dir):
    return qa.quarantine_bad_readings(spark, Landing(spark, landing_dir).lot_readings, fresh_dir(spark, "store"))


def feed_health_by_day(spark, landing_dir):
    land = Landing(spark, landing_dir)
    return qa.feed_health_by_day(land.lot_readings, land.tariff_rows, land.season_rows)


def carpark_reporting_gaps(spark, landing_dir):
    return qa.carpark_reporting_gaps(clean_availability(spark, landing_dir))


def tariff_versions(spark, landing_dir):
    return qa.tariff_versions(clean_tariffs(spark, landing_dir))


def distinct_incidents(spark, landing_dir):
    polls = Landing(spark, landing_dir).incident_polls
    return qa.distinct_incidents(clean.clean_incidents(polls, keep_fetch=True))


def incident_active_periods(spark, landing_dir, gap_h: float = 3.0):
    polls = Landing(spark, landing_dir).incident_polls
    return qa.incident_active_periods(clean.clean_incidents(polls, keep_fetch=True), gap_h)


def hourly_rainfall_by_station(spark, landing_dir):
    return qa.hourly_rainfall_by_station(clean_rainfall(spark, landing_dir))


# ---- occupancy -----------------------------------------------------------

def full_carpark_spells(spark, landing_dir):
    return occupancy.full_carpark_spells(clean_availability(spark, landing_dir))


def alternatives_when_full(spark, landing_dir):
    return occupancy.alternatives_when_full(clean_availability(spark, landing_dir), clean_tariffs(spark, landing_dir))


def utilisation_anomalies(spark, landing_dir):
    return occupancy.utilisation_anomalies(utilisation_target(spark, landing_dir))


def rain_effect_by_region(spark, landing_dir):
    return occupancy.rain_effect_by_region(_tables(spark, landing_dir))


def rate_band_coverage(spark, landing_dir):
    return occupancy.rate_band_coverage(clean_tariffs(spark, landing_dir))


def tariff_change_effect(spark, landing_dir):
    return occupancy.tariff_change_effect(clean_tariffs(spark, landing_dir), utilisation_target(spark, landing_dir))


def price_at_reading_time(spark, landing_dir):
    t = _tables(spark, landing_dir)
    return prices.price_at_reading_time(fx.normalize_inputs(t.availability), t.tariffs, t.season_rates)


def carpark_profile_groups(spark, landing_dir):
    return profiles.carpark_profile_groups(utilisation_hour_profile(spark, landing_dir))


# ---- model ---------------------------------------------------------------

def train_model(spark, landing_dir):
    model, _ = mdl.train_model(fx.feature_matrix(_tables(spark, landing_dir)))
    return model.to_frame(spark)


def initial_model_training(spark, landing_dir):
    """Load the feeds into a store, then train on a range of its tables and save the model."""
    store_dir = fresh_dir(spark, "store")
    failed = [row for row in store.load_all_feeds(spark, landing_dir, store_dir).collect() if row["status"] == "error"]
    if failed:
        raise RuntimeError("; ".join(f"{row['table_name']}: {row['message']}" for row in failed))
    model, moments = ops.history_model(CleanTables.from_store(spark, store_dir), HISTORY_START, HISTORY_END)
    model_store = mdl.ModelStore(spark, fresh_dir(spark, "model"))
    version = model_store.save(model, moments, {"range": [HISTORY_START.isoformat(), HISTORY_END.isoformat()]})
    table, _, _ = model_store.load(version)
    return table.drop("version")


def weekly_model_update(spark, landing_dir):
    t = _tables(spark, landing_dir)
    model_store = mdl.ModelStore(spark, fresh_dir(spark, "model"))
    model, moments = ops.history_model(t, HISTORY_START, HISTORY_END)
    model_store.save(model, moments)
    return ops.weekly_update(t, model_store, RUN_TIME, UPDATE_DAYS).drop("version")


def weekly_operations(spark, landing_dir, runs: tuple[dt.datetime, ...] = WEEKLY_RUNS):
    """Run the service week after week on one store and one model; the model after each run."""
    work = fresh_dir(spark, "service")
    model_store, out = mdl.ModelStore(spark, f"{work}/model"), None
    for run_time in runs:
        table = ops.run_week(spark, landing_dir, f"{work}/store", model_store, run_time, HISTORY_START, UPDATE_DAYS)
        table = table.select(F.lit(run_time).cast("timestamp_ntz").alias("run"), *mdl.MODEL_SCHEMA.fieldNames())
        out = table if out is None else out.unionByName(table)
    return out


def update_model(spark, landing_dir):
    t = _tables(spark, landing_dir)
    a = mdl.compute_moments(fx.feature_matrix(_readings_before(t, HISTORY_END)))
    model_store = mdl.ModelStore(spark, fresh_dir(spark, "model"))
    model_store.save(mdl.solve(a), a)
    _, _, stored = model_store.load()
    b = mdl.compute_moments(fx.feature_matrix(_readings_before(t, RUN_TIME, HISTORY_END)))
    if b.n == 0:
        return model_store.load()[0].drop("version")
    merged = stored.merge(b)
    version = model_store.save(mdl.solve(merged), merged)
    return model_store.load(version)[0].drop("version")


def predict_utilisation(spark, landing_dir):
    t = _tables(spark, landing_dir)
    model, _ = mdl.train_model(fx.feature_matrix(_readings_before(t, RUN_TIME)))
    scored = fx.feature_matrix(_readings_before(t, RUN_TIME + dt.timedelta(days=HOLDOUT_DAYS), RUN_TIME))
    return model.predict(scored).select(*fx.READING_KEYS, TARGET, "prediction")


def utilisation_forecast(spark, landing_dir, start: dt.datetime = RUN_TIME):
    """Forecast the day from ``start`` with a model of everything before it."""
    t = _tables(spark, landing_dir)
    model, _ = ops.history_model(t, HISTORY_START, start)
    return forecast.utilisation_forecast(slice_tables(t, HISTORY_START, start), model, start)


def parking_for_visitors(spark, landing_dir, start: dt.datetime = RUN_TIME):
    """Where to park near each attraction listed before ``start``, for every hour of the day from then on."""
    t = _tables(spark, landing_dir)
    listed = t.attractions.filter(F.col("datetime") < F.lit(start).cast("timestamp_ntz"))
    return forecast.parking_for_visitors(listed, t.tariffs, utilisation_forecast(spark, landing_dir, start), start)


def evaluate_model(spark, landing_dir):
    return mdl.evaluate(predict_utilisation(spark, landing_dir))


def model_table(spark, landing_dir):
    model, moments = mdl.train_model(fx.feature_matrix(_tables(spark, landing_dir)))
    model_store = mdl.ModelStore(spark, fresh_dir(spark, "model"))
    version = model_store.save(model, moments)
    return model_store.load(version)[0]


def _holdout(spark, landing_dir, cutoff: dt.datetime):
    """Moments of the rows before the cutoff, and the feature rows of the days after it."""
    t = _tables(spark, landing_dir)
    _, moments = ops.history_model(t, HISTORY_START, cutoff)
    end = cutoff + dt.timedelta(days=HOLDOUT_DAYS)
    return moments, fx.feature_matrix(slice_tables(t, cutoff, end, context_before_h=8, context_after_h=1))


def temporal_holdout(spark, landing_dir, cutoff: dt.datetime = RUN_TIME):
    moments, test = _holdout(spark, landing_dir, cutoff)
    result = mdl.evaluate(mdl.solve(moments).predict(test))
    metrics = result.first()
    if metrics["sample_count"] == 0:
        raise mdl.EmptyTrainingSet("no test rows")
    return spark.createDataFrame([metrics], result.schema)


def feature_worth(spark, landing_dir, cutoff: dt.datetime = RUN_TIME):
    """Errors on unseen days of the whole model and of models that lack one feature each."""
    return mdl.errors_without_each(*_holdout(spark, landing_dir, cutoff))


def backtest_windows(first_week: dt.datetime = dt.datetime(2025, 1, 29),
                     last_end: dt.datetime = dt.datetime(2025, 4, 26),
                     start: dt.datetime = HISTORY_START) -> list[Window]:
    """Window 0 is the initial history; windows 1.. are the weeks replayed."""
    hour = dt.timedelta(hours=1)
    out = [Window(0, start, first_week, start - 8 * hour, first_week - hour)]
    ws, i = first_week, 1
    while ws + dt.timedelta(days=7) <= last_end:
        we = ws + dt.timedelta(days=7)
        out.append(Window(i, ws, we, ws - 8 * hour, we + hour))
        ws, i = we, i + 1
    return out


def rolling_weekly_backtest(spark, landing_dir):
    """Score each week with the model of all earlier weeks, then merge it.

    All windows' feature rows are built in one plan (rows tagged by window),
    moments per window come from one grouped aggregate, and the week-by-week
    models are then just merges of those moments.  Scoring joins each row to
    its window's coefficients, a table with one row per week.
    """
    t = _tables(spark, landing_dir)
    windows = backtest_windows()
    rows = fx.feature_matrix(tag_windows(spark, t, windows), keep_window=True).select("win", *FEATURES, TARGET)
    rows = WorkTables(spark).save(rows, "backtest-features")
    per = mdl.windowed_moments(rows)
    models, merged = [], per.get(0, mdl.Moments(0, None, None))
    for w in windows[1:]:
        if merged.n > 0:
            m = mdl.solve(merged)
            models.append((w.win, w.start, float(m.intercept), [float(x) for x in m.mean],
                           [float(x) for x in m.scale], [float(x) for x in m.weights]))
        else:
            models.append((w.win, w.start, None, None, None, None))
        nxt = per.get(w.win)
        if nxt is not None:
            merged = nxt if merged.n == 0 else merged.merge(nxt)
    coef = spark.createDataFrame(models, "win int, week_start timestamp_ntz, b double, mu array<double>, "
                                         "sc array<double>, w array<double>")
    scored = rows.filter(F.col("win") > 0).join(F.broadcast(coef), "win")
    pred = F.col("b")
    for i, f in enumerate(FEATURES):
        pred = pred + F.col("w")[i] * (F.col(f).cast("double") - F.col("mu")[i]) / F.col("sc")[i]
    err = pred - F.col(TARGET)
    metrics = (scored.groupBy("win").agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                                         F.var_pop(TARGET).alias("v"), F.count(F.lit(1)).alias("n")))
    return (coef.join(metrics, "win", "left")
            .select("week_start", F.col("mse").alias("mean_squared_error"),
                    F.col("mae").alias("mean_absolute_error"),
                    F.when(F.col("v") > 0, F.lit(1.0) - F.col("mse") / F.col("v")).alias("r_squared"),
                    F.coalesce("n", F.lit(0).cast("bigint")).alias("sample_count")))


# ---- store and streams ---------------------------------------------------

AVAILABILITY_COLUMNS = ["poll_id", "src_pos", "carparkNo", "lotType", "lotsAvailable", "latitude",
                        "longitude", "datetime", "date", "time", "region"]


def load_all_feeds(spark, landing_dir):
    return store.load_all_feeds(spark, landing_dir, fresh_dir(spark, "store"))


def preview_table(spark, landing_dir):
    path = store.table_path(fresh_dir(spark, "store"), "availability")
    store.append_table(spark, clean_availability(spark, landing_dir), path, partition_by=["date"])
    return store.preview_table(spark, path, 5).select(*AVAILABILITY_COLUMNS)


def run_sql(spark, landing_dir):
    store_dir = fresh_dir(spark, "store")
    store.load_all_feeds(spark, landing_dir, store_dir)
    return store.run_sql(spark, store_dir,
                         "SELECT region, date, COUNT(*) AS readings, AVG(lotsAvailable) AS mean_lots "
                         "FROM availability GROUP BY region, date")


def stream_ingest_feeds(spark, landing_dir):
    work = fresh_dir(spark, "ingest")
    ingest.run_ingest(spark, landing_dir, f"{work}/store", f"{work}/checkpoints")
    return ingest.run_ingest(spark, landing_dir, f"{work}/store", f"{work}/checkpoints")


def stream_current_availability(spark, landing_dir):
    work = fresh_dir(spark, "current")
    return ingest.run_current_availability(spark, landing_dir, f"{work}/state", f"{work}/checkpoint")


def stream_hourly_region_availability(spark, landing_dir):
    work = fresh_dir(spark, "hourly")
    return ingest.run_hourly_region_availability(spark, landing_dir, f"{work}/out", f"{work}/checkpoint")


def stream_full_alerts(spark, landing_dir):
    work = fresh_dir(spark, "alerts")
    return alerts.run_full_alerts(spark, landing_dir, f"{work}/alerts", f"{work}/checkpoint")
