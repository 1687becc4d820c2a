"""Cabs in use, cabs wanted and the hourly demand model against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripweather.operators import demand, fleet
from tripweather.plans import trip_analytics, trip_weather_jobs

_DAY = dt.timedelta(days=1)


def driven(folder):
    trips = pd.read_parquet(f"{folder}/trip_records.parquet")
    start, end = trips.tpep_pickup_datetime, trips.tpep_dropoff_datetime
    own = start.dt.strftime("%Y-%m") == trips.source_file.str.extract(r"(\d{4}-\d{2})")[0]
    t = trips[own & (end > start)]
    return list(zip(t.tpep_pickup_datetime.dt.to_pydatetime(), t.tpep_dropoff_datetime.dt.to_pydatetime(), t.PULocationID, t.DOLocationID))


def midnight(t):
    return dt.datetime(t.year, t.month, t.day)


def plain_use(trips):
    changes, hours = defaultdict(int), defaultdict(float)
    for start, end, *_ in trips:
        changes[start] += 1
        changes[end] -= 1
        day = midnight(start)
        while day < end:
            changes[day] += 0
            hours[day.date()] += (min(end, day + _DAY) - max(start, day)).total_seconds() / 3600
            day += _DAY
    peaks, now = {}, 0
    for at in sorted(changes):
        now += changes[at]
        if now > peaks.get(at.date(), (0,))[0]:
            peaks[at.date()] = (now, at)
    return {d: (*peaks[d], pytest.approx(h)) for d, h in hours.items()}


def plain_shortfall(trips):
    changes, counts = defaultdict(lambda: defaultdict(int)), defaultdict(lambda: [0, 0])
    for start, end, a, b in trips:
        for at, zone, by in ((start, a, -1), (end, b, 1)):
            changes[at.date(), zone][at] += by
            counts[at.date(), zone][by > 0] += 1
    found = {}
    for key, own in changes.items():
        now, low, low_at = 0, 0, None
        for at in sorted(own):
            now += own[at]
            if now < low:
                low, low_at = now, at
        found[key] = (*counts[key], -low, low_at)
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_days_and_zones_match_a_sweep_in_order(spark, request, folder):
    folder = request.getfixturevalue(folder)
    trips = driven(folder)
    assert {r.date: tuple(r)[1:] for r in trip_analytics.fleet_in_use(spark, folder).collect()} == plain_use(trips)
    assert {(r.date, r.zone): tuple(r)[2:] for r in trip_analytics.zone_cab_shortfall(spark, folder).collect()} == plain_shortfall(trips)


def test_trips_past_midnight_and_ties(spark):
    at = lambda day, hour, minute=0: dt.datetime(2024, 1, day, hour, minute)
    rows = [(at(1, 23), at(4, 0), 1, 2), (at(1, 23), at(1, 23, 30), 2, 1), (at(1, 23, 30), at(1, 23, 40), 1, 1), (at(2, 5), at(2, 6), 2, 2)]
    trips = spark.createDataFrame(rows, "start timestamp_ntz, end timestamp_ntz, PULocationID int, DOLocationID int")
    assert {r.date: tuple(r)[1:] for r in fleet.fleet_in_use(trips).collect()} == plain_use(rows)
    assert {(r.date, r.zone): tuple(r)[2:] for r in fleet.zone_cab_shortfall(trips).collect()} == plain_shortfall(rows)
    assert fleet.fleet_in_use(trips.limit(0)).count() == fleet.zone_cab_shortfall(trips.limit(0)).count() == 0


def test_expected_trips_add_up_within_hours_and_weekdays(spark, sf001):
    rows = trip_weather_jobs.hourly_demand_model(spark, sf001)
    groups = rows.withColumn("wall", F.col("observed_at") - F.expr("interval 4 hours"))
    assert rows.count() > 4000 and rows.count() == rows.select("observed_at").distinct().count()
    total = rows.agg(F.sum("trip_count").alias("n"), F.sum("expected_trips").alias("e")).first()
    assert total.e == pytest.approx(total.n, rel=1e-8)
    summer = groups.where("observed_at >= '2024-03-11'")  # the offset is the same from here on
    assert 0.9 < summer.agg(F.sum("expected_trips") / F.sum("trip_count")).first()[0] < 1.1


def test_a_known_effect_of_rain_is_found(spark):
    hours = spark.range(24 * 70).select(
        F.timestamp_seconds(F.col("id") * 3600).alias("observed_at"), F.date_from_unix_date(F.floor(F.col("id") / 24).cast("int")).alias("day"),
        (F.col("id") % 24).cast("int").alias("hour"), (F.col("id") % 37).cast("float").alias("temperature_2m"),
        (F.col("id") % 5).cast("float").alias("precipitation"))
    hours = hours.withColumn("trip_count", F.round(F.exp(5 + F.col("hour") / 12 - 0.1 * F.col("precipitation"))).cast("long"))
    got = demand.expected_trips(hours).join(hours.select("observed_at", "day", "hour", "precipitation"), "observed_at")
    row = got.where("precipitation = 4").first()
    assert row.expected_trips / row.expected_if_dry == pytest.approx(0.67, abs=0.01)
    for group in ("hour", F.dayofweek("day")):
        for r in got.groupBy(group).agg(F.sum("trip_count").alias("n"), F.sum("expected_trips").alias("e")).collect():
            assert r.e == pytest.approx(r.n, rel=1e-7)
    assert demand.expected_trips(hours.limit(0)).count() == 0
