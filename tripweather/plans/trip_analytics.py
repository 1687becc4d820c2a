"""Whole-table trip jobs: every day, route and hour in one pass.

These read the trip records directly with a declared schema; only the
columns a job uses are read (column pruning reaches the Parquet scan),
and every aggregate groups on integer or date keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweather.operators import fleet as fl
from tripweather.operators import quality as qa
from tripweather.operators import trips as tr
from tripweather.operators.store import TripStore
from tripweather.session import data_key, work_dir
from tripweather.sources.tables import read_table

PERIOD_START = "2024-01-01"
PERIOD_END = "2024-06-30"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_records")


def _own(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.own_month_trips(_records(spark, data_dir))


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.daily_counts(_own(spark, data_dir))


def hourly_counts_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.hourly_counts_all_days(_own(spark, data_dir))


def route_hourly_fares_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.route_hourly_fares_all(_own(spark, data_dir))


def cheapest_hour_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.cheapest_hour_all_routes(tr.route_hourly_fares_all(_own(spark, data_dir)))


def daily_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.daily_route_counts(_own(spark, data_dir))


def top_routes_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tr.top_routes_per_day(tr.daily_route_counts(_own(spark, data_dir)), k)


def zone_daily_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.zone_daily_pickups(_own(spark, data_dir))


def monthly_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.monthly_route_matrix(_own(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str, start=PERIOD_START,
                         end=PERIOD_END) -> DataFrame:
    return tr.hour_of_week_profile(spark, _own(spark, data_dir), start, end)


def daily_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.daily_fare_summary(_own(spark, data_dir))


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fare_per_mile_by_hour(_own(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.busiest_hour_per_day(tr.hourly_counts_all_days(_own(spark, data_dir)))


def daily_counts_rolling_7d(spark: SparkSession, data_dir: str, start=PERIOD_START,
                            end=PERIOD_END) -> DataFrame:
    return tr.daily_counts_rolling_7d(spark, tr.daily_counts(_own(spark, data_dir)), start, end)


def month_over_month_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.month_over_month(_own(spark, data_dir))


def trip_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.quality_profile(_records(spark, data_dir))


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.duplicate_rows(_records(spark, data_dir))


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_rows(_records(spark, data_dir), tr.daily_counts(_own(spark, data_dir)))


def stray_trip_rows(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows the month-based jobs never count, also written to a quarantine table.

    Without a ``quarantine`` folder each call writes a fresh folder of its
    own; a given folder must not exist yet.
    """
    rows = qa.stray_rows(_records(spark, data_dir))
    target = quarantine or _fresh(spark, data_dir, "stray_trip_rows")
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def _fresh(spark: SparkSession, data_dir: str, name: str) -> str:
    import uuid
    return work_dir(spark, "quarantine", data_key(data_dir), f"{name}-{uuid.uuid4().hex[:8]}")


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each date's most cabs with passengers at once, and the hours that they drove."""
    return fl.fleet_in_use(fl.driven_trips(read_table(spark, data_dir, "trip_records")))


def zone_cab_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs that each zone must hold at midnight so that every pickup of the day finds one."""
    return fl.zone_cab_shortfall(fl.driven_trips(read_table(spark, data_dir, "trip_records")))


def trip_store_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every trip file into a month-partitioned store and return its rows."""
    store = TripStore(spark, root or work_dir(spark, "trip_store_full", data_key(data_dir)),
                      limit=None)
    store.load_records(_records(spark, data_dir))
    return store.read()


def route_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of the mean amount per route and hour, to spot tariff changes."""
    return tr.route_fare_drift(_own(spark, data_dir))
