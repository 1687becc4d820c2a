"""Stores that outlast a process, and what their loads and merges leave behind."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import same_rows
from tripweather.operators.month_table import MonthTable
from tripweather.operators.weather_history import as_of, versions
from tripweather.plans import trip_analytics, trip_weather_jobs, weather_jobs
from tripweather.schemas import MEASURES, TRIP_WEATHER_SCHEMA, WEATHER_STORE_SCHEMA
from tripweather.sources.tables import read_table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_emptied_months_leave_the_table(spark, tmp_path):
    day = lambda month, n: (dt.date(2024, month, 1), n, *[1.0] * 9)
    frame = lambda *days: spark.createDataFrame(list(days), ", ".join(["date date", "trip_count long", *[f"{m} float" for m in MEASURES]]))
    target = str(tmp_path / "trip_weather")
    trip_weather_jobs.write_trip_weather(frame(day(1, 5), day(2, 6)), target, ["2024-01", "2024-02"])
    before = MonthTable(spark, target, TRIP_WEATHER_SCHEMA, "month").folders()
    table = trip_weather_jobs.write_trip_weather(frame(day(3, 7)), target, ["2024-02", "2024-03"])
    assert [(r.month, r.trip_count) for r in table.read().orderBy("month").collect()] == [("2024-01", 5), ("2024-03", 7)]
    assert table.folders()["2024-01"] == before["2024-01"] and table.unlisted() == [before["2024-02"]]


# --- versions of the weather

def plain_versions(spark, folder):
    known = {}
    clean = lambda r: tuple(None if r[m] is None or r[m] != r[m] else r[m] for m in MEASURES)
    for r in read_table(spark, folder, "weather_store").collect():
        one = known.setdefault((r.location_id, r.date), {}).setdefault(r.loaded_at, {})
        one.setdefault("stored", []).append(clean(r))
    for r in weather_jobs.decode_weather_payloads(spark, folder).collect():
        known.setdefault((r.location_id, r.date), {}).setdefault(r.fetched_at, {})[r.payload_id] = clean(r)
    found = []
    for (place, day), times in known.items():
        last = []
        for t in sorted(times):
            stored = times[t].pop("stored", [])
            row = times[t][max(times[t])] if times[t] else tuple(max((v for v in c if v is not None), default=None) for c in zip(*stored))
            if not last or last[-1][1] != row:
                last.append((t, row))
        found += [(place, day, k + 1, t, last[k + 1][0] if k + 1 < len(last) else None, *row) for k, (t, row) in enumerate(last)]
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_follow_the_reports(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = weather_jobs.weather_revision_history(spark, folder)
    assert same_rows(rows(got), plain_versions(spark, folder)) is None
    last = got.where("valid_to is null").select("location_id", "date", *MEASURES)
    assert same_rows(rows(last), rows(weather_jobs.weather_upsert_latest(spark, folder).select("location_id", "date", *MEASURES))) is None


def test_a_value_that_returns_is_a_new_version(spark):
    at = lambda n: dt.datetime(2024, 5, n)
    stored = spark.createDataFrame([("a", dt.date(2024, 1, 1), at(n), *[v] * 9) for n, v in ((1, 1.0), (2, 1.0), (3, None), (4, float("nan")), (5, 1.0))],
                                   WEATHER_STORE_SCHEMA)
    none = stored.limit(0).withColumns({"fetched_at": F.col("loaded_at"), "payload_id": F.lit(1).cast("long")})
    history = versions(none, stored)
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.orderBy("version").collect()] == [(1, 1, 3), (2, 3, 5), (3, 5, None)]
    times = spark.createDataFrame([(at(3),), (at(9),), (dt.datetime(2024, 4, 1),)], "as_of timestamp")
    assert sorted((r.as_of.day, r.version) for r in as_of(history, times).collect()) == [(3, 2), (9, 3)]


def test_earlier_reports_come_out_again(spark, odd):
    got = trip_weather_jobs.trip_weather_as_of(spark, odd).collect()
    history = {}
    for place, day, version, start, end, *values in plain_versions(spark, odd):
        if place == "L000-00000" and dt.date(2024, 1, 1) <= day < dt.date(2024, 7, 1):
            for month in range(2, 9):
                t = dt.datetime(2024, month, 1, 3)
                if start <= t and (end is None or t < end):
                    history[t, day] = (version, start, *values)
    counts = {r.pickup_date: r.trip_count for r in trip_analytics.daily_trip_counts(spark, odd).collect()}
    assert {(r.as_of, r.date): tuple(r)[2:] for r in got} == {k: (counts.get(k[1]), *v) for k, v in history.items()}


# --- restatement

@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restated_days_count_every_trip_once(spark, request, folder):
    folder = request.getfixturevalue(folder)
    trips = pd.read_parquet(f"{folder}/trip_records.parquet")
    trips["file"] = trips.source_file.str.extract(r"(\d{4}-\d{2})")[0]
    months = set(trips.file)
    trips = trips[trips.tpep_pickup_datetime.notna()]
    trips["own"] = trips.tpep_pickup_datetime.dt.strftime("%Y-%m") == trips.file
    once = trips.groupby([c for c in trips.columns if c not in ("source_file", "file", "own")], dropna=False).own.any().reset_index()
    once["date"] = once.tpep_pickup_datetime.dt.date
    counted = once.groupby("date").own.agg(["size", "sum"])
    expected = {d: (int(n), int(n - own)) for d, n, own in counted.itertuples() if d.strftime("%Y-%m") in months}
    got = {r.date: r for r in trip_weather_jobs.trip_weather_restatement(spark, folder).collect()}
    assert len(got) == 182 and {d: (r.trip_count, r.recovered_trips) for d, r in got.items() if r.trip_count} == expected
    former = {r.pickup_date: r.trip_count for r in trip_analytics.daily_trip_counts(spark, folder).collect()}
    assert {d: r.previous_count for d, r in got.items() if r.previous_count} == former


# --- landed CSV files
