"""Groups of car parks whose utilisation follows a similar week.

Profiles are clustered by k-means.  They are kept as whole billionths, so sums
don't depend on the order of rows and a rerun gives the same groups.  Only the
centres, k times 168 numbers, are on the driver and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import WorkTables

HOURS, UNIT = 7 * 24, 1_000_000_000


def weekly_profiles(hour_profile: DataFrame) -> DataFrame:
    """carparkNo and its 168 mean utilisations in billionths; an hour without readings takes the mean of the others."""
    hour = F.col("day_of_week") * 24 + F.col("hour_of_day")
    known = hour_profile.groupBy("carparkNo").agg(
        F.map_from_entries(F.collect_list(F.struct(hour.cast("int"), "mean_utilisation"))).alias("known"),
        F.avg("mean_utilisation").alias("mean"))
    value = lambda h: F.round(F.coalesce(F.try_element_at("known", h), "mean") * UNIT).cast("long")
    return known.select("carparkNo", F.transform(F.sequence(F.lit(0), F.lit(HOURS - 1)), value).alias("profile"))


def placed_rows(rows: pd.DataFrame, centres: np.ndarray) -> pd.DataFrame:
    """Rows with the number of the nearest centre of their profile and the distance to it, in utilisation."""
    own = np.stack(rows["profile"].to_numpy()) / UNIT
    apart = np.stack([np.sqrt(((own - centre) ** 2).sum(1)) for centre in centres], axis=1)
    return rows.assign(centre=apart.argmin(1).astype(np.int32), distance=apart.min(1))


def with_nearest(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    """Profiles with the number of their nearest centre and the distance to it, in utilisation."""
    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield placed_rows(rows, centres)

    return profiles.mapInPandas(nearest, "carparkNo string, profile array<long>, centre int, distance double")


def farthest(placed: DataFrame) -> tuple[float, np.ndarray] | None:
    """Distance and profile of the car park farthest from its centre, ties by code."""
    row = placed.orderBy(F.desc("distance"), "carparkNo").select("distance", "profile").first()
    return row and (row["distance"], np.array(row["profile"]) / UNIT)


def first_centres(profiles: DataFrame, k: int) -> np.ndarray:
    """Up to k different profiles, each the farthest from those before it."""
    start = profiles.orderBy("carparkNo").select("profile").first()
    centres = [] if start is None else [np.array(start["profile"]) / UNIT]
    while centres and len(centres) < k:
        distance, profile = farthest(with_nearest(profiles, np.array(centres)))
        if distance <= 2 * np.sqrt(HOURS) / UNIT:
            break
        centres.append(profile)
    return np.array(centres)


def group_means(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """The mean of the profiles nearest to each centre, NaN if there are none.

    Each batch of profiles is added up where it is placed, so one row per batch
    and centre is left to sum.
    """
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                groups = placed_rows(rows, centres).groupby("centre")["profile"]
                yield pd.DataFrame([(centre, len(own), np.stack(own.to_numpy()).sum(0)) for centre, own in groups],
                                   columns=["centre", "n", "total"])

    sums = (profiles.mapInPandas(add_up, "centre int, n long, total array<long>")
            .select("centre", "n", F.posexplode("total").alias("hour", "value"))
            .groupBy("centre", "hour").agg(F.sum("value").alias("total"), F.sum("n").alias("n")).collect())
    means = np.full(centres.shape, np.nan)
    for row in sums:
        means[row["centre"], row["hour"]] = row["total"] / row["n"] / UNIT
    return means


def carpark_profile_groups(hour_profile: DataFrame, k: int = 8, most_rounds: int = 100) -> DataFrame:
    """The group of every car park and its distance to the group's mean profile.

    Groups are numbered from 0 by falling size, ties by their smallest code.
    There are k of them, or one per different profile if those are fewer.
    """
    work = WorkTables(hour_profile.sparkSession)
    # Every round reads the profiles, so they are written in a part for each core.
    cores = hour_profile.sparkSession.sparkContext.defaultParallelism
    profiles = work.save(weekly_profiles(hour_profile).repartition(cores, "carparkNo"), "profiles")
    centres = first_centres(profiles, k)
    if not len(centres):
        return profiles.select("carparkNo", F.lit(0).alias("group_no"), F.lit(0.0).alias("distance"))
    for _ in range(most_rounds):
        means = group_means(profiles, centres)
        empty = np.isnan(means[:, 0])
        if empty.any():
            means[empty] = centres[empty]
            means[empty.argmax()] = farthest(with_nearest(profiles, centres))[1]
        if (means == centres).all():
            break
        centres = means
    placed = work.save(with_nearest(profiles, centres).drop("profile"), "placed")
    work.drop("profiles")
    sizes = placed.groupBy("centre").agg(F.count("*").alias("n"), F.min("carparkNo").alias("least"))
    numbers = sizes.select("centre", (F.row_number().over(Window.orderBy(F.desc("n"), "least")) - 1).alias("group_no"))
    return placed.join(F.broadcast(numbers), "centre").select("carparkNo", "group_no", "distance")
