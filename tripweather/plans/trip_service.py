"""Jobs of the trip service: hourly counts, route fares, request answering.

The single-day jobs read through the month-partitioned trip store: the
month of the day is loaded once when missing, and the day's query then
reads one partition and the row groups of one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweather.operators import requests as rq
from tripweather.operators import trips as tr
from tripweather.operators.store import default_store
from tripweather.sources.tables import read_table

DEFAULT_DAY = "2024-03-15"
DEFAULT_PICKUP = 161
DEFAULT_DROPOFF = 264


def day_trips(spark: SparkSession, data_dir: str, day) -> DataFrame:
    """Trips of one day, read through the trip store."""
    store = default_store(spark, data_dir)
    month = tr.month_of(day)
    store.ensure(read_table(spark, data_dir, "trip_records"), [month])
    return tr.trips_on_day(store.read([month]), day)


def hourly_trip_counts(spark: SparkSession, data_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Trips per pickup hour on one day: ``hour`` ('HH:00'), ``count``."""
    return tr.count_by_hour(day_trips(spark, data_dir, day))


def route_hourly_fares(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                       pickup: int = DEFAULT_PICKUP, dropoff: int = DEFAULT_DROPOFF,
                       max_distance: float | None = None) -> DataFrame:
    """Mean amount paid per hour on one directed route and day."""
    trips = tr.route_filter(day_trips(spark, data_dir, day), pickup, dropoff, max_distance)
    return tr.fares_by_hour(trips)


def route_cheapest_hour(spark: SparkSession, data_dir: str, day=DEFAULT_DAY,
                        pickup: int = DEFAULT_PICKUP, dropoff: int = DEFAULT_DROPOFF,
                        max_distance: float | None = None) -> DataFrame:
    """The cheapest hour of ``route_hourly_fares``, ranked on the number."""
    return tr.cheapest_hour(route_hourly_fares(spark, data_dir, day, pickup, dropoff,
                                               max_distance))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.validate_requests(read_table(spark, data_dir, "trip_requests"))


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.status_summary(read_table(spark, data_dir, "trip_requests"))


def request_retries(spark: SparkSession, data_dir: str, window_seconds: int = 60) -> DataFrame:
    return rq.request_retries(read_table(spark, data_dir, "trip_requests"), window_seconds)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the whole request table in one job.

    Requests are validated first; the months the valid ones ask for are
    loaded into the trip store (no eviction, since the batch needs them
    all), and the trips of those months are read from the store.
    """
    requests = read_table(spark, data_dir, "trip_requests")
    months = rq.valid_months(requests)
    store = default_store(spark, data_dir, limit=None)
    store.ensure(read_table(spark, data_dir, "trip_records"), months, evict=False)
    trips = store.read(months)
    return rq.answer_requests(requests, trips)
