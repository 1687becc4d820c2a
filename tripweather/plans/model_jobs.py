"""Model jobs: fare prediction, hourly demand forecast, zone clusters, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.operators import models as md
from tripweather.operators import trip_weather as tw
from tripweather.operators import trips as tr
from tripweather.operators import weather as wx
from tripweather.schemas import CITY_LOCATION
from tripweather.sources.tables import read_table

# Trips before this day train the fare model; the rest are predicted.
FARE_CUTOFF = "2024-05-01"
# The forecast starts the day after this one.
FORECAST_FROM = "2024-06-23"


def _own(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.own_month_trips(read_table(spark, data_dir, "trip_records"))


def fare_prediction(spark: SparkSession, data_dir: str, cutoff: str = FARE_CUTOFF) -> DataFrame:
    """Predicted amount for every trip from ``cutoff`` on, by a model fit on earlier trips."""
    trips = _own(spark, data_dir)
    fitted = md.fare_model(trips, cutoff)
    later = trips.where(F.col("pickup_date") >= F.lit(tr.as_date(cutoff)))
    return md.predict_fares(later, fitted)


def hourly_demand_forecast(spark: SparkSession, data_dir: str,
                           last_day: str = FORECAST_FROM, horizon: int = 7) -> DataFrame:
    trips = _own(spark, data_dir).where(F.col("pickup_date") <= F.lit(tr.as_date(last_day)))
    hourly = tr.hourly_counts_all_days(trips)
    weather = wx.dedupe_store(read_table(spark, data_dir, "weather_store")
                              .where(F.col("location_id") == CITY_LOCATION))
    days = tw.daily_with_weather(tr.daily_counts(trips), weather)
    # The weather of the forecast days themselves, when stored.
    known = weather.select("date", "temperature_2m_mean", "precipitation_sum")
    fit = days.select("date", "trip_count", "temperature_2m_mean", "precipitation_sum")
    future_weather = known.join(fit.select("date"), "date", "left_anti").withColumn(
        "trip_count", F.lit(None).cast("long"))
    return md.demand_forecast(hourly, fit.unionByName(future_weather), last_day, horizon)


def zone_demand_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return md.zone_clusters(_own(spark, data_dir), k)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.anomaly_scores(_own(spark, data_dir))
