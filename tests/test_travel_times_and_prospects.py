"""Travel times in the rain and the prospects of free cabs against plain linear algebra."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from tripweather.operators import prospects, travel_times
from tripweather.plans import trip_weather_jobs, zone_jobs

_TRIP = "start timestamp_ntz, end timestamp_ntz, PULocationID int, DOLocationID int, total_amount double"
_READING = "observed_at timestamp, precipitation float, day date, hour int"


def driven(folder):
    trips = pd.read_parquet(f"{folder}/trip_records.parquet")
    start, end = trips.tpep_pickup_datetime, trips.tpep_dropoff_datetime
    t = trips[(start.dt.strftime("%Y-%m") == trips.source_file.str.extract(r"(\d{4}-\d{2})")[0]) & (end > start)]
    return t.assign(start=t.tpep_pickup_datetime, end=t.tpep_dropoff_datetime)


def plain_travel_times(trips, readings):
    """All terms of routes, hours and rain in one least-squares problem: trips, rain factor and delay by reading."""
    found = [(at, rain, a, b, day.weekday() * 24 + hour, np.log((end - start).total_seconds()))
             for at, rain, day, hour in readings for start, end, a, b, *_ in trips if (start.date(), start.hour) == (day, hour)]
    terms = {t: i for i, t in enumerate(sorted({(a, b) for _, _, a, b, *_ in found}) + sorted({f[4] for f in found}))}
    x = np.zeros((len(found), len(terms) + 1))
    for i, (_, rain, a, b, hour, _) in enumerate(found):
        x[i, terms[a, b]] = x[i, terms[hour]] = 1
        x[i, -1] = rain
    y = np.array([f[-1] for f in found])
    open_ = np.linalg.matrix_rank(x) == np.linalg.matrix_rank(x[:, :-1])
    if open_:
        x[:, -1] = 0
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    rows = pd.DataFrame({"at": [f[0] for f in found], "rain": [f[1] for f in found], "rest": y - x @ fit})
    return {at: (len(g), pytest.approx(np.exp(fit[-1] * g.rain.iloc[0])), pytest.approx(np.exp(g.rest.mean()))) for at, g in rows.groupby("at")}


def made_up_trips(seed, zones=4, n=400):
    draw = random.Random(seed)
    day = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(n):
        start = day + dt.timedelta(minutes=draw.randrange(14 * 24 * 60))
        rows.append((start, start + dt.timedelta(seconds=draw.randrange(1, 9000)), draw.randrange(zones), draw.randrange(zones + 1), draw.gauss(20, 15)))
    return rows


@pytest.mark.parametrize("rain", ["varied", "never", "always the same"])
def test_travel_times_match_one_large_fit(spark, rain):
    trips, draw = made_up_trips(1), random.Random(2)
    first = dt.datetime(2024, 1, 1)
    millimetres = {"varied": lambda: draw.choice([0.0, 0.0, 0.5, 4.0]), "never": lambda: 0.0, "always the same": lambda: 2.5}[rain]
    hours = [first + dt.timedelta(hours=h) for h in range(14 * 24) if h % 11]
    readings = [(at, millimetres(), at.date(), at.hour) for at in hours]
    readings.append((hours[-1] + dt.timedelta(hours=1), 1.0 if rain == "varied" else readings[-1][1], hours[-1].date(), hours[-1].hour))  # clocks set back
    got = travel_times.rain_travel_times(spark.createDataFrame(trips, _TRIP), spark.createDataFrame(
        [(at.replace(tzinfo=dt.timezone.utc), *r) for at, *r in readings], _READING))
    rows = {pd.Timestamp(at).to_pydatetime(): (n, f, d) for at, n, f, d in got.selectExpr(
        "cast(observed_at as timestamp_ntz)", "trips", "rain_factor", "delay").collect()}
    assert rows == plain_travel_times(trips, readings)
    if rain != "varied":
        assert {f for _, f, _ in rows.values()} == {1.0}


def test_travel_times_leave_nothing_to_explain(spark, sf001):
    rows = trip_weather_jobs.rain_travel_times(spark, sf001).toPandas()
    hourly = pd.read_parquet(f"{sf001}/weather_hourly.parquet").query("location_id == 'L000-00000'").drop_duplicates()
    hourly["observed_at"] = hourly.observed_at.dt.tz_localize(None)
    rows = rows.merge(hourly, on="observed_at", validate="one_to_one")
    assert len(rows) > 4000 and rows.trips.sum() > 0.9 * len(driven(sf001))
    wall = rows.observed_at + pd.to_timedelta(rows.utc_offset_seconds, unit="s")
    rest = rows.trips * np.log(rows.delay)
    assert abs(rest.groupby([wall.dt.weekday, wall.dt.hour]).sum()).max() < 1e-6
    assert abs((rest * rows.precipitation).sum()) < 1e-6
    assert np.polyfit(rows.precipitation, np.log(rows.rain_factor), 1)[1] == pytest.approx(0, abs=1e-9)


def plain_prospects(trips, go_on=0.9):
    """The expectations as the solution of one system of equations."""
    places = {p: i for i, p in enumerate(sorted({(a, start.hour) for start, _, a, *_ in trips}))}
    n, later, own = np.zeros(len(places)), np.zeros((len(places),) * 2), np.zeros((len(places), 2))
    for start, end, a, b, amount in trips:
        i = places[a, start.hour]
        n[i] += 1
        own[i] += amount, (end - start).total_seconds() / 3600
        if (b, end.hour) in places:
            later[i, places[b, end.hour]] += 1
    values = np.linalg.solve(np.eye(len(places)) - go_on * later / n[:, None], own / n[:, None])
    return {p: (n[i], pytest.approx(values[i, 0], rel=1e-6, abs=1e-5), pytest.approx(values[i, 1], rel=1e-6)) for p, i in places.items()}


def test_prospects_solve_their_equations(spark, sf001):
    t = driven(sf001)
    t = t[np.isfinite(t.total_amount)]
    trips = list(zip(t.start, t.end, t.PULocationID, t.DOLocationID, t.total_amount))
    assert {(r.zone, r.hour): tuple(r)[2:] for r in zone_jobs.free_cab_prospects(spark, sf001).collect()} == plain_prospects(trips)


def test_prospects_of_a_round_trip_and_of_no_trips(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    loop = [(at(8), at(9), 1, 2, 10.0), (at(9), at(9) + dt.timedelta(hours=23), 2, 1, 30.0), (at(5), at(6), 7, 7, -4.0)]
    odd = [(at(8), at(9), 1, 2, a) for a in (None, float("nan"), float("inf"))]
    got = prospects.free_cab_prospects(spark.createDataFrame(loop + odd, _TRIP))
    assert {(r.zone, r.hour): tuple(r)[2:] for r in got.collect()} == plain_prospects(loop)
    joined = prospects.free_cab_prospects(spark.createDataFrame(loop, _TRIP), go_on=0.1, max_sent_places=0)
    assert {(r.zone, r.hour): tuple(r)[2:] for r in joined.collect()} == plain_prospects(loop, 0.1)
    assert prospects.free_cab_prospects(spark.createDataFrame(odd, _TRIP)).count() == 0
