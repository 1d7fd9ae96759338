"""Prices in force and weekly profile groups against plain Python; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbside import jobs
from kerbside.plans.prices import price_at_reading_time
from kerbside.plans.profiles import HOURS, UNIT, carpark_profile_groups, group_means

START = dt.datetime(2025, 3, 6)  # a Thursday
BANDS = {"07.00 AM": 7, "05.00 PM": 17, "10.00 PM": 22, "13.00 PM": None}
READINGS = "poll_id long, src_pos int, carparkNo string, datetime timestamp_ntz"
TARIFFS = ("fetched_at timestamp_ntz, src_pos int, carparkNo string, startTime string, endTime string, "
           "weekdayRate double, weekdayMin string, satdayRate double, satdayMin string")
SEASON = "fetched_at timestamp_ntz, src_pos int, carparkNo string, monthlyRate long"


def made_rows(seed: int = 1):
    """Price lists at irregular times, some days without any, and readings before, between and at them."""
    rng, codes = random.Random(seed), ["P1", "P2", "p2", None]
    polls = [START + dt.timedelta(hours=h, microseconds=rng.choice((0, 400_000))) for h in (9, 15, 40, 41, 130)]
    tariffs, season = [], []
    for at in polls:
        for code in codes[:rng.randint(1, 4)]:
            for pos in range(4):
                start, end = rng.choices(list(BANDS), k=2)
                tariffs.append((at, pos // 2, code, start, end, rng.choice((0.0, 1.2, 2.5, None)), rng.choice(("30 mins", "0 mins")),
                                rng.choice((1.0, 3.0, None)), "60 mins"))
            season += [(at, 0, code, rng.choice((0, 90, 105))) for _ in range(2)]
    readings = [(i, 0, rng.choice([*codes, "unpriced"]), START + dt.timedelta(minutes=37 * i)) for i in range(300)]
    readings += [(900 + i, 0, "P1", at.replace(microsecond=0)) for i, at in enumerate(polls)]
    return readings + readings[:9], tariffs + tariffs[:9], season


def latest(rows, code, at):
    own = [row for row in rows if code is not None and row[2] == code and row[0] <= at]
    newest = max((row[0] for row in own), default=None)
    return [row for row in own if row[0] == newest]


def expected_price(reading, tariffs, season):
    at, usable = reading[3], []
    hour = at.hour + at.minute / 60
    for _, pos, _, start, end, weekday, minutes, saturday, _ in latest(tariffs, reading[2], at):
        start, end = BANDS[start], BANDS[end]
        rate = saturday if at.weekday() >= 5 else weekday and weekday * 2
        if at.weekday() < 5 and minutes == "0 mins" or rate is None or start is None or end is None:
            continue
        if start <= hour < end or start > end and (hour >= start or hour < end):
            usable.append((pos, -rate))
    monthly = [row[3] for row in latest(season, reading[2], at)]
    return -min(usable)[1] if usable else None, max(monthly, default=None)


def test_prices_in_force_match_a_search_of_all_lists(spark):
    readings, tariffs, season = made_rows()
    found = price_at_reading_time(spark.createDataFrame(readings, READINGS), spark.createDataFrame(tariffs, TARIFFS),
                                  spark.createDataFrame(season, SEASON)).collect()
    expected = Counter((*row, *expected_price(row, tariffs, season)) for row in readings)
    assert Counter(map(tuple, found)) == expected
    assert len({row.parking_rate for row in found}) > 3 and len({row.monthly_rate for row in found}) == 4


def test_readings_without_any_price_list(spark):
    readings = spark.createDataFrame(made_rows()[0], READINGS)
    found = price_at_reading_time(readings, spark.createDataFrame([], TARIFFS), spark.createDataFrame([], SEASON))
    assert {(row.parking_rate, row.monthly_rate) for row in found.collect()} == {(None, None)}
    assert found.count() == readings.count()


def hour_profile(spark, weeks: dict):
    rows = [(code, hour // 24, hour % 24, float(value)) for code, week in weeks.items()
            for hour, value in enumerate(week) if value is not None]
    return spark.createDataFrame(rows, "carparkNo string, day_of_week int, hour_of_day int, mean_utilisation double")


def planted_weeks(noise: float = 0.05):
    """Office, shopping and residential weeks with some noise, 20, 12 and 7 car parks."""
    rng, hours = np.random.default_rng(4), np.arange(168)
    day, hour = hours // 24, hours % 24
    kinds = [(day < 5) & (hour > 8) & (hour < 18), (day > 3) & (hour > 11), (hour < 7) | (hour > 20)]
    return {f"{kind}-{i:02}": 0.2 + 0.6 * kinds[kind] + noise * rng.random(168)
            for kind, n in enumerate((20, 12, 7)) for i in range(n)}


def test_planted_groups_are_recovered(spark):
    weeks = planted_weeks()
    found = {row.carparkNo: row for row in carpark_profile_groups(hour_profile(spark, weeks), k=3).collect()}
    assert {code: row.group_no for code, row in found.items()} == {code: int(code[0]) for code in weeks}
    for kind in "012":
        own = {code: week for code, week in weeks.items() if code[0] == kind}
        centre = np.mean(list(own.values()), axis=0)
        for code, week in own.items():
            assert found[code].distance == pytest.approx(np.linalg.norm(week - centre), abs=1e-6)


def test_fewer_profiles_than_groups_and_missing_hours(spark):
    flat, gap = [0.5] * 168, [None] * 100 + [0.5] * 68
    weeks = {"a": flat, "b": [0.1] * 168, "c": gap, "d": [0.5 + 1e-12] * 168}
    found = {row.carparkNo: (row.group_no, round(row.distance, 6)) for row in
             carpark_profile_groups(hour_profile(spark, weeks)).collect()}
    assert found == {"a": (0, 0), "c": (0, 0), "d": (0, 0), "b": (1, 0)}
    empty = carpark_profile_groups(hour_profile(spark, {}))
    assert empty.collect() == [] and empty.columns == ["carparkNo", "group_no", "distance"]


def test_groups_of_landed_readings_are_stable(spark, small_dir):
    profile = jobs.utilisation_hour_profile(spark, small_dir)
    once = sorted(map(tuple, carpark_profile_groups(profile).collect()))
    assert once == sorted(map(tuple, carpark_profile_groups(profile.repartition(5)).collect()))
    groups = defaultdict(list)
    for code, group, _ in once:
        groups[group].append(code)
    sizes = [(-len(groups[group]), min(groups[group])) for group in range(len(groups))]
    assert len(groups) == 8 and sizes == sorted(sizes)


def test_profiles_are_added_up_per_batch_and_centre(spark):
    # Made-up profiles: 30 near zero, 10 near one, none near the third centre.
    values = [(f"P{at}", [at if at < 30 else UNIT - at] * HOURS) for at in range(40)]
    profiles = spark.createDataFrame(values, "carparkNo string, profile array<long>").repartition(3)
    means = group_means(profiles, np.array([[0.0] * HOURS, [1.0] * HOURS, [5.0] * HOURS]))
    assert means[0].tolist() == [sum(range(30)) / 30 / UNIT] * HOURS
    assert means[1].tolist() == [(10 * UNIT - sum(range(30, 40))) / 10 / UNIT] * HOURS
    assert np.isnan(means[2]).all()
