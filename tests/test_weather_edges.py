"""Weather jobs on dry months, long series, impossible times and known future days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripweather.operators import graph
from tripweather.operators import trip_weather as tw
from tripweather.operators import weather as wx
from tripweather.plans import model_jobs, weather_jobs
from tripweather.schemas import MEASURES


def test_a_month_without_rain_has_no_rain_correlation(spark):
    days = spark.createDataFrame([(dt.date(2024, 1, d), 10 + d, float(d), 0.0) for d in range(1, 9)],
                                 "date date, trip_count long, temperature_2m_mean float, precipitation_sum float")
    row = tw.monthly_correlation(days).first()
    assert row.corr_temperature == pytest.approx(1.0) and row.corr_precipitation is None


def test_long_series_are_interpolated(spark):
    days = spark.range(20_000).select(
        F.lit("a").alias("location_id"), F.date_add(F.lit("1970-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        *[F.when(F.col("id") % 10 == 0, F.col("id")).cast("float").alias(m) for m in MEASURES])
    got = wx.interpolate_gaps(days).agg(
        F.sum(F.abs(F.col(MEASURES[0]) - F.unix_date("date"))).alias("off"), F.count(MEASURES[0]).alias("n")).first()
    assert got.off == pytest.approx(0, abs=1) and got.n == 19_991


def test_impossible_times_of_day_give_no_date(spark):
    texts = ["2024-01-05 23:59:59.5", "2024-01-05 7:00", "2024-01-05 24:00", "2024-01-05 10:60", "2024-01-05 99:99"]
    lines = spark.createDataFrame([("f", i, "a", t) for i, t in enumerate(texts)],
                                  "file_name string, line_no long, location_id string, date string")
    got = wx.cast_text(lines.select("*", *[F.lit("1").alias(m) for m in MEASURES])).orderBy("line_no").collect()
    assert [r.date is not None for r in got] == [True, True, False, False, False]


def test_forecast_uses_weather_stored_after_the_last_day(spark, odd):
    got = model_jobs.hourly_demand_forecast(spark, odd, last_day="2024-04-10").collect()
    assert got and "weather" in {r.level_source for r in got}


def test_unfinished_ranks_are_an_error(spark):
    trips = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "pickup_zone int, dropoff_zone int")
    with pytest.raises(RuntimeError):
        graph.flow_rank(trips, max_rounds=1)


def test_the_weather_store_keeps_loaded_days_through_dedupe_and_merge(spark, odd):
    store = weather_jobs.weather_store(spark, odd)
    weather_jobs.weather_backfill(spark, odd)
    weather_jobs.weather_daily_load(spark, odd)
    held = store.read().select("location_id", "date").distinct().collect()
    weather_jobs.weather_store_dedupe(spark, odd)
    kept = store.read().select("location_id", "date").collect()
    assert sorted(kept) == sorted(held)
    weather_jobs.weather_upsert_latest(spark, odd)
    assert set(held) <= set(store.read().select("location_id", "date").collect())
