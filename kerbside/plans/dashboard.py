"""Datasets behind the parking dashboard: rankings, trends, shares,
distributions, correlations and map points.

Aggregations pre-aggregate map-side (``groupBy`` partial aggregates), so a
car park with a large share of readings is reduced before any shuffle.  Top-k
reports break ties on their key columns and compile to a single
``TakeOrderedAndProject`` (per-partition top-k, then a merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.regions import region_with_central
from ..operators.spatial import near_join, nearest_neighbour
from ..operators.stats import correlation_matrix, equal_width_histogram, gaussian_density, pairs_from_sums
from ..session import WorkTables
from .features import first_located_capacity


def with_dashboard_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", region_with_central(F.col("latitude"), F.col("longitude")))


def regional_availability_trend(availability: DataFrame) -> DataFrame:
    """Mean free lots and reading count per poll time and dashboard region."""
    return (with_dashboard_region(availability).groupBy("datetime", "region")
            .agg(F.avg("lotsAvailable").alias("mean_lots"), F.count(F.lit(1)).alias("readings")))


def region_share(availability: DataFrame) -> DataFrame:
    """Readings and percentage of all readings per dashboard region.

    The total comes from the few aggregated region rows (a window over them),
    not from a second pass over the readings.
    """
    counts = with_dashboard_region(availability).groupBy("region").agg(F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy())
    return counts.select("region", "readings", (F.lit(100.0) * F.col("readings") / total).alias("pct"))


def snapshot_sizes(availability: DataFrame) -> DataFrame:
    """Readings per poll snapshot time."""
    return availability.groupBy("datetime").agg(F.count(F.lit(1)).alias("readings"))


def availability_timeline(availability: DataFrame) -> DataFrame:
    """All readings with time and point, oldest first."""
    return (availability.select("carparkNo", "lotsAvailable", "datetime", "latitude", "longitude")
            .orderBy("datetime"))


def top_carparks_by_availability(availability: DataFrame, tariffs: DataFrame, k: int = 10) -> DataFrame:
    """The k car parks with the most free lots ever reported, with name and point.

    Both sides are aggregated per car park before the join, so repeated
    polls never multiply rows.
    """
    lots = (availability.groupBy("carparkNo")
            .agg(F.max("lotsAvailable").alias("available_lots"),
                 F.max("latitude").alias("latitude"), F.max("longitude").alias("longitude")))
    names = (tariffs.filter(F.col("carparkNo").isNotNull()).groupBy("carparkNo")
             .agg(F.max("carparkName").alias("carpark_name")))
    return (lots.join(names, "carparkNo", "left")
            .orderBy(F.col("available_lots").desc_nulls_last(), F.col("carparkNo").asc_nulls_last())
            .limit(k)
            .select("carparkNo", "available_lots", "carpark_name", "latitude", "longitude"))


def carpark_map_points(availability: DataFrame, tariffs: DataFrame, k: int = 10) -> DataFrame:
    """Map markers: the top-k car parks by free lots that have a point."""
    top = top_carparks_by_availability(availability, tariffs, k)
    return (top.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("carparkNo", "carpark_name", "available_lots", "latitude", "longitude"))


def top_carparks_by_utilisation(availability: DataFrame, tariffs: DataFrame, k: int = 10) -> DataFrame:
    """The k car parks with the highest dashboard utilisation.

    utilisation_pct = (max capacity - max free lots) / max capacity x 100,
    rounded half away from zero (``round``) to two decimals, not clipped.
    """
    capacity = (tariffs.filter(F.col("parkCapacity") > 0).groupBy("carparkNo")
                .agg(F.max("parkCapacity").alias("total_capacity"),
                     F.max("carparkName").alias("carpark_name")))
    lots = (availability.filter(F.col("carparkNo").isNotNull()).groupBy("carparkNo")
            .agg(F.max("lotsAvailable").alias("max_available")))
    # Whole numbers divide exactly in decimals, so a half stays a half until it is rounded.
    total, free = (F.col(name).cast("decimal(19,0)") for name in ("total_capacity", "max_available"))
    rounded = F.round((total - free) * F.lit(100).cast("decimal(3,0)") / total, 2).cast("double")
    return (capacity.join(lots, "carparkNo", "inner")
            .withColumn("utilisation_pct", rounded)
            .orderBy(F.col("utilisation_pct").desc_nulls_last(), F.col("carparkNo"))
            .limit(k)
            .select("carparkNo", "carpark_name", "total_capacity", "max_available", "utilisation_pct"))


def latest_rainfall(rainfall: DataFrame, k: int = 30) -> DataFrame:
    """The k newest rainfall readings overall."""
    return (rainfall.orderBy(F.col("datetime").desc_nulls_last(), F.col("station_id").asc_nulls_last(),
                             F.col("poll_id"))
            .limit(k)
            .select("poll_id", "station_id", "name", "latitude", "longitude", "datetime",
                    "rainfall_amount"))


def rainfall_by_station(rainfall: DataFrame, k: int = 30) -> DataFrame:
    """Mean rainfall per station name among the latest k readings, highest first."""
    return (latest_rainfall(rainfall, k).groupBy("name")
            .agg(F.avg("rainfall_amount").alias("mean_rainfall"), F.count(F.lit(1)).alias("readings"))
            .orderBy(F.col("mean_rainfall").desc_nulls_last(), F.col("name").asc_nulls_last()))


def latest_incidents(incidents: DataFrame, k: int = 50) -> DataFrame:
    """The k most recent incidents, unknown times last."""
    return (incidents.orderBy(F.col("incident_time").desc_nulls_last(), F.col("poll_id").desc(),
                              F.col("incident_description").asc_nulls_last())
            .limit(k)
            .select("poll_id", "type", "latitude", "longitude", "incident_time",
                    "incident_description"))


def _share(df: DataFrame, key: str, count_name: str) -> DataFrame:
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return counts.select(key, count_name, (F.lit(100.0) * F.col(count_name) / total).alias("pct"))


def incident_type_share(incidents: DataFrame, k: int = 50) -> DataFrame:
    """Count and percentage per type among the latest k incidents."""
    return _share(latest_incidents(incidents, k), "type", "incidents")


def located_attractions(attractions: DataFrame, k: int = 20) -> DataFrame:
    """Up to k attractions with both coordinates, newest listing first."""
    return (attractions.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .orderBy(F.col("datetime").desc_nulls_last(), F.col("name").asc_nulls_last(), F.col("poll_id"))
            .limit(k)
            .select("name", "type", "description", "latitude", "longitude", "rating", "nearestMRT",
                    "officialWebsite", "datetime"))


def attraction_type_counts(attractions: DataFrame, k: int = 20) -> DataFrame:
    """Count per type among the k listed attractions, largest first."""
    return (located_attractions(attractions, k).filter(F.col("type").isNotNull())
            .groupBy("type").agg(F.count(F.lit(1)).alias("attractions"))
            .orderBy(F.col("attractions").desc(), F.col("type")))


def rate_capacity_points(tariffs: DataFrame) -> DataFrame:
    """One point per tariff row: weekday rate against capacity."""
    return tariffs.select("carparkNo", F.col("weekdayRate").cast("double").alias("weekdayRate"),
                          F.col("parkCapacity").cast("double").alias("parkCapacity"), "vehCat")


def rate_histogram(spark: SparkSession, tariffs: DataFrame, bins: int = 30) -> DataFrame:
    """30-bin histogram of weekday rates over all tariff rows."""
    return equal_width_histogram(spark, rate_capacity_points(tariffs), "weekdayRate", bins)


def rate_density(spark: SparkSession, tariffs: DataFrame, points: int = 200, bins: int = 30) -> DataFrame:
    """Kernel density of weekday rates, scaled to the histogram's counts."""
    return gaussian_density(spark, rate_capacity_points(tariffs), "weekdayRate", points, bins)


def located_carparks(tariffs: DataFrame) -> DataFrame:
    """Tariff rows that have a point (one per band and poll)."""
    return (tariffs.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("carparkNo", "latitude", "longitude", "parkCapacity", "fetched_at", "src_pos"))


def carpark_points(tariffs: DataFrame) -> DataFrame:
    """One point per located car park: that of its first located row."""
    first = F.min_by(F.struct("latitude", "longitude"), F.struct("fetched_at", "src_pos"))
    return (located_carparks(tariffs).filter(F.col("carparkNo").isNotNull())
            .groupBy("carparkNo").agg(first.alias("p"))
            .select("carparkNo", F.col("p.latitude").alias("latitude"),
                    F.col("p.longitude").alias("longitude")))


def nearest_carpark(tariffs: DataFrame) -> DataFrame:
    """Haversine metres from each located car park to the closest other one."""
    points = carpark_points(tariffs)
    nearest = nearest_neighbour(points)
    return (points.join(nearest.select(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
                                       "nearest_m"), ["latitude", "longitude"], "left")
            .select("carparkNo", "latitude", "longitude", "nearest_m"))


def nearest_distance_histogram(spark: SparkSession, tariffs: DataFrame, bins: int = 30) -> DataFrame:
    """Histogram of nearest-neighbour distances, one value per located tariff row."""
    rows = located_carparks(tariffs).select("carparkNo")
    values = rows.join(nearest_carpark(tariffs).select("carparkNo", "nearest_m"), "carparkNo", "left")
    return equal_width_histogram(spark, values, "nearest_m", bins)


TARIFF_VARIABLES = ["weekdayRate", "monthlyRate", "parkCapacity", "lotsAvailable"]


def tariff_correlation(tariffs: DataFrame, season: DataFrame, availability: DataFrame) -> DataFrame:
    """Correlation matrix over the three-way car park join, without building it.

    The joined rows of a car park are all combinations of its tariff, season
    and availability rows, so every pairwise sum over them factorises into
    per-car-park sums of each side weighted by the other sides' row counts.
    Each side is reduced to one row per car park first; the join then has
    one row per car park, however many rows the full product would have.
    The sums are of distances from each variable's least car park mean, and
    those within a car park come from its centred moments, so that values far
    from zero with a small spread keep their correlation.
    """
    side_vars = {"t": ["weekdayRate", "parkCapacity"], "s": ["monthlyRate"], "a": ["lotsAvailable"]}
    owner = {v: side for side, vs in side_vars.items() for v in vs}

    def side_sums(df: DataFrame, side: str) -> DataFrame:
        vs = side_vars[side]
        aggs = [F.count(F.lit(1)).cast("double").alias(f"{side}_rows")]
        for v in vs:
            x = F.col(v).cast("double")
            aggs += [F.count(x).cast("double").alias(f"{side}_n_{v}"), F.avg(x).alias(f"{side}_m_{v}"),
                     F.var_pop(x).alias(f"{side}_v_{v}")]
        for i, a in enumerate(vs):
            for b in vs[i + 1:]:
                both = F.col(a).isNotNull() & F.col(b).isNotNull()
                xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
                aggs += [F.count(xa).cast("double").alias(f"{side}_n_{a}_{b}"),
                         F.avg(xa).alias(f"{side}_ma_{a}_{b}"), F.avg(xb).alias(f"{side}_mb_{a}_{b}"),
                         F.var_pop(xa).alias(f"{side}_va_{a}_{b}"), F.var_pop(xb).alias(f"{side}_vb_{a}_{b}"),
                         F.covar_pop(xa, xb).alias(f"{side}_c_{a}_{b}")]
        return df.filter(F.col("carparkNo").isNotNull()).groupBy("carparkNo").agg(*aggs)

    per = (side_sums(tariffs, "t").join(side_sums(season, "s"), "carparkNo")
           .join(side_sums(availability, "a"), "carparkNo"))
    per = WorkTables(per.sparkSession).save(per, "carpark-moments")
    least = per.agg(*[F.min(f"{side}_m_{v}").alias(v) for v, side in owner.items()]).first()

    def sums(n: str, mean: str, variance: str, variable: str) -> tuple[Column, Column]:
        away = F.col(mean) - F.lit(least[variable])
        return F.col(n) * away, F.col(n) * (F.col(variance) + away * away)

    derived = {}
    for side, vs in side_vars.items():
        for v in vs:
            derived[f"{side}_s_{v}"], derived[f"{side}_q_{v}"] = sums(f"{side}_n_{v}", f"{side}_m_{v}", f"{side}_v_{v}", v)
        for i, a in enumerate(vs):
            for b in vs[i + 1:]:
                n, both = f"{side}_n_{a}_{b}", f"_{a}_{b}"
                for own, v in (("a", a), ("b", b)):
                    derived[f"{side}_s{own}{both}"], derived[f"{side}_q{own}{both}"] = sums(
                        n, f"{side}_m{own}{both}", f"{side}_v{own}{both}", v)
                derived[f"{side}_p{both}"] = F.col(n) * (F.col(f"{side}_c{both}") + (
                    F.col(f"{side}_ma{both}") - F.lit(least[a])) * (F.col(f"{side}_mb{both}") - F.lit(least[b])))
    per = per.withColumns(derived)
    z = F.lit(0.0)

    def c(name):
        return F.coalesce(F.col(name), z)

    names = TARIFF_VARIABLES
    aggs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            b = names[j]
            sa_, sb_ = owner[a], owner[b]
            others = [s for s in ("t", "s", "a") if s not in (sa_, sb_)]
            weight = F.lit(1.0)
            for o in others:
                weight = weight * F.col(f"{o}_rows")
            if a == b:
                n = c(f"{sa_}_n_{a}") * weight
                s1 = c(f"{sa_}_s_{a}") * weight
                q = c(f"{sa_}_q_{a}") * weight
                parts = (n, s1, s1, q, q, q)
            elif sa_ == sb_:
                x, y = (a, b) if side_vars[sa_].index(a) < side_vars[sa_].index(b) else (b, a)
                flip = x != a
                n = c(f"{sa_}_n_{x}_{y}") * weight
                sx, sy = c(f"{sa_}_sa_{x}_{y}") * weight, c(f"{sa_}_sb_{x}_{y}") * weight
                qx, qy = c(f"{sa_}_qa_{x}_{y}") * weight, c(f"{sa_}_qb_{x}_{y}") * weight
                p = c(f"{sa_}_p_{x}_{y}") * weight
                parts = (n, sy, sx, qy, qx, p) if flip else (n, sx, sy, qx, qy, p)
            else:
                na, nb = c(f"{sa_}_n_{a}"), c(f"{sb_}_n_{b}")
                n = na * nb * weight
                s_a = c(f"{sa_}_s_{a}") * nb * weight
                s_b = c(f"{sb_}_s_{b}") * na * weight
                q_a = c(f"{sa_}_q_{a}") * nb * weight
                q_b = c(f"{sb_}_q_{b}") * na * weight
                p = c(f"{sa_}_s_{a}") * c(f"{sb_}_s_{b}") * weight
                parts = (n, s_a, s_b, q_a, q_b, p)
            key = f"{i}_{j}"
            for tag, expr in zip(("n", "sa", "sb", "saa", "sbb", "sab"), parts):
                aggs.append(F.coalesce(F.sum(expr), z).alias(f"{tag}_{key}"))
    return pairs_from_sums(per.agg(*aggs), names)


FEATURE_CORRELATION_VARIABLES = ["is_traffic", "total_lots", "parking_rate", "utilisation_rate"]


def feature_correlation(features: DataFrame) -> DataFrame:
    """Correlation matrix of traffic flag (0/1), capacity, rate and utilisation."""
    df = features.withColumn("is_traffic", F.col("is_traffic").cast("double"))
    return correlation_matrix(df, FEATURE_CORRELATION_VARIABLES)


def carparks_near_attractions(attractions: DataFrame, tariffs: DataFrame,
                              radius_m: float = 2000.0) -> DataFrame:
    """Per distinct located attraction: car parks within the radius, their
    summed capacity (first located tariff row) and the nearest distance."""
    sights = (attractions.filter(F.col("name").isNotNull() & F.col("latitude").isNotNull()
                                 & F.col("longitude").isNotNull())
              .select("name", "latitude", "longitude").distinct())
    parks = (carpark_points(tariffs)
             .join(first_located_capacity(tariffs), "carparkNo", "left")
             .select("carparkNo", F.col("latitude").alias("_p_lat"), F.col("longitude").alias("_p_lon"),
                     "total_lots"))
    pairs = near_join(sights, parks, radius_m, point_lat="latitude", point_lon="longitude",
                      ctx_lat="_p_lat", ctx_lon="_p_lon", how="left", distance_col="_d")
    return (pairs.groupBy("name", "latitude", "longitude")
            .agg(F.count("carparkNo").alias("carparks"), F.sum("total_lots").alias("capacity"),
                 F.min("_d").alias("nearest_m")))


def current_availability(availability: DataFrame) -> DataFrame:
    """Latest reading per car park by (datetime, poll_id, src_pos).

    ``max_by`` aggregates partially on each executor, so a car park with a
    huge share of readings is reduced before the shuffle.
    """
    latest = F.max_by(F.struct("datetime", "lotsAvailable", "latitude", "longitude", "region"),
                      F.struct("datetime", "poll_id", "src_pos"))
    return (availability.filter(F.col("carparkNo").isNotNull()).groupBy("carparkNo")
            .agg(latest.alias("r"))
            .select("carparkNo", "r.datetime", "r.lotsAvailable", "r.latitude", "r.longitude", "r.region"))


def approx_daily_active_carparks(availability: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting car parks per day (HyperLogLog++)."""
    return (availability.filter(F.col("carparkNo").isNotNull()).groupBy("date")
            .agg(F.approx_count_distinct("carparkNo", rsd).alias("active_carparks")))


def approx_lots_percentiles(availability: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of free lots per dashboard region."""
    pct = F.percentile_approx("lotsAvailable", [0.5, 0.9], accuracy)
    return (with_dashboard_region(availability.filter(F.col("lotsAvailable").isNotNull()))
            .groupBy("region").agg(pct.alias("p"), F.count(F.lit(1)).alias("readings"))
            .select("region", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), "readings"))


def utilisation_hour_profile(targets: DataFrame) -> DataFrame:
    """Mean utilisation per car park, weekday and hour."""
    return (targets.groupBy("carparkNo", F.weekday("datetime").alias("day_of_week"),
                            F.hour("datetime").alias("hour_of_day"))
            .agg(F.avg("utilisation_rate").alias("mean_utilisation"),
                 F.count(F.lit(1)).alias("readings")))


def context_effect_summary(features: DataFrame) -> DataFrame:
    """Mean utilisation and rate under each holiday/traffic/event/rain combination."""
    return (features.groupBy("is_holiday", "is_traffic", "has_nearby_event",
                             (F.col("rainfall") > 0).alias("raining"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("utilisation_rate").alias("mean_utilisation"),
                 F.avg("parking_rate").alias("mean_rate")))
