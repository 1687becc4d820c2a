"""Trip-weather jobs: the monthly table, its backfill and weather analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweather.functions.expressions import last_complete_month, month_text, months_between
from tripweather.operators import demand, fleet, travel_times
from tripweather.operators import restatement as rs
from tripweather.operators import trip_weather as tw
from tripweather.operators import trips as tr
from tripweather.operators import weather as wx
from tripweather.operators.month_table import MonthTable
from tripweather.operators.store import default_store
from tripweather.operators.weather_history import as_of, versions
from tripweather.schemas import CITY_LOCATION, MEASURES, TRIP_WEATHER_SCHEMA
from tripweather.session import data_key, work_dir
from tripweather.sources.tables import read_table

DEFAULT_MONTH = "2024-03"
BACKFILL_FIRST = "2024-01"
BACKFILL_LAST = "2024-05"


def trip_weather_table(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "trip_weather", data_key(data_dir))


def write_trip_weather(rows: DataFrame, target: str, months: list[str],
                       schema: T.StructType = TRIP_WEATHER_SCHEMA) -> MonthTable:
    """Replace the given months of the table; one without rows becomes empty."""
    table = MonthTable(rows.sparkSession, target, schema, "month")
    table.replace(rows.withColumn("month", month_text("date")), months, "date")
    return table


def _inputs(spark: SparkSession, data_dir: str):
    own = tr.own_month_trips(read_table(spark, data_dir, "trip_records"))
    weather = read_table(spark, data_dir, "weather_store")
    return own, weather


def _stored_months(spark: SparkSession, data_dir: str, first_month: str, last_month: str):
    """Own-month trips of a month range, read through the trip store.

    The months are loaded once when missing; afterwards the job reads only
    their partitions instead of every trip file.
    """
    months = months_between(first_month, last_month)
    store = default_store(spark, data_dir, limit=None)
    store.ensure(read_table(spark, data_dir, "trip_records"), months, evict=False)
    own = store.read(months).where(tr.is_own_month())
    return own, read_table(spark, data_dir, "weather_store")


def monthly_trip_weather(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                         location: str = CITY_LOCATION, run_date=None) -> DataFrame:
    """One month of daily trip counts beside the stored weather of ``location``.

    A scheduled run passes ``run_date`` instead of a month: it then loads
    the last complete month before that day.
    """
    if run_date is not None:
        month = last_complete_month(run_date)
    own, weather = _stored_months(spark, data_dir, month, month)
    rows = tw.trip_weather(own, weather, month, month, location)
    write_trip_weather(rows, trip_weather_table(spark, data_dir), [month])
    return rows


def trip_weather_backfill(spark: SparkSession, data_dir: str, first_month: str = BACKFILL_FIRST,
                          last_month: str = BACKFILL_LAST,
                          location: str = CITY_LOCATION, run_date=None) -> DataFrame:
    """All months of the range in one plan; each month's partition is replaced.

    With ``run_date`` the range is January of that year up to the last
    complete month before it.
    """
    if run_date is not None:
        last_month = last_complete_month(run_date)
        first_month = last_month[:4] + "-01"
    own, weather = _stored_months(spark, data_dir, first_month, last_month)
    rows = tw.trip_weather(own, weather, first_month, last_month, location)
    write_trip_weather(rows, trip_weather_table(spark, data_dir), months_between(first_month, last_month))
    return rows


def weather_gaps(spark: SparkSession, data_dir: str, location: str = CITY_LOCATION) -> DataFrame:
    own, weather = _inputs(spark, data_dir)
    daily = tr.daily_counts(own)
    held = weather.where(F.col("location_id") == location).select(
        F.col("date").alias("pickup_date"))
    return (daily.join(held, "pickup_date", "left_anti")
            .select(F.col("pickup_date").alias("date"), "trip_count"))


def _days(spark: SparkSession, data_dir: str, location: str = CITY_LOCATION) -> DataFrame:
    own, weather = _inputs(spark, data_dir)
    deduped = wx.dedupe_store(weather.where(F.col("location_id") == location))
    return tw.daily_with_weather(tr.daily_counts(own), deduped, location)


def weather_trip_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.monthly_correlation(_days(spark, data_dir))


def rainy_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.rainy_day_effect(_days(spark, data_dir))


def temperature_band_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.temperature_bands(_days(spark, data_dir))


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return tw.solve_regression(tw.demand_regression(_days(spark, data_dir)))


#: When the monthly report was given out: 03:00 UTC on the first of each month.
REPORT_TIMES = tuple(f"2024-{m:02d}-01 03:00:00 UTC" for m in range(2, 9))


def trip_weather_as_of(spark: SparkSession, data_dir: str, instants=REPORT_TIMES, location: str = CITY_LOCATION) -> DataFrame:
    """The trip-weather report as it stood at earlier instants, with the weather known then."""
    records = read_table(spark, data_dir, "trip_records")
    here = lambda table: read_table(spark, data_dir, table).where(F.col("location_id") == location)
    history = versions(wx.decode_payloads(here("weather_payloads")), here("weather_store"))
    times = spark.createDataFrame([(t,) for t in instants], "as_of string").select(F.col("as_of").cast("timestamp"))
    counts = tr.daily_counts(tr.own_month_trips(records)).withColumnRenamed("pickup_date", "date")
    known = as_of(history, times).join(rs.file_months(records), month_text("date") == F.col("file_month"), "left_semi")
    return known.join(counts, "date", "left").select(
        "as_of", "date", "trip_count", "version", F.col("valid_from").alias("known_since"), *MEASURES)


def trip_weather_restatement(spark: SparkSession, data_dir: str, target: str | None = None, location: str = CITY_LOCATION) -> DataFrame:
    """Every date of the months that have a trip file, with each trip once and the best-known weather.

    The restated months replace those of the table at ``target``.  Trips without a
    pickup time or outside those months are set aside.
    """
    records, payloads = read_table(spark, data_dir, "trip_records"), read_table(spark, data_dir, "weather_payloads")
    folder = work_dir(spark, "restatement", data_key(data_dir))
    months = rs.file_months(records)
    rs.unplaced_trips(records, months).write.mode("overwrite").parquet(f"{folder}/unplaced_trips")
    wx.reject_payloads(payloads).write.mode("overwrite").parquet(f"{folder}/unusable_payloads")
    here = F.col("location_id") == location
    weather = wx.upsert_latest(wx.dedupe_store(read_table(spark, data_dir, "weather_store").where(here)), wx.decode_payloads(payloads.where(here)))
    rows = rs.restated_days(records, months, weather)
    schema = T.StructType([*rows.schema.fields, T.StructField("month", T.StringType())])
    names = [r.file_month for r in months.collect()]  # one for each file
    table = write_trip_weather(rows, target or f"{folder}/trip_weather", names, schema)
    return table.read(names).drop("month")


def hourly_demand_model(spark: SparkSession, data_dir: str, location: str = CITY_LOCATION) -> DataFrame:
    """Trips of every hour beside what hour, weekday, temperature and rain lead one to expect."""
    records = read_table(spark, data_dir, "trip_records")
    readings = demand.usable_readings(read_table(spark, data_dir, "weather_hourly").where(F.col("location_id") == location), rs.file_months(records))
    return demand.expected_trips(demand.counted_hours(readings, tr.own_month_trips(records)))


def rain_travel_times(spark: SparkSession, data_dir: str, location: str = CITY_LOCATION) -> DataFrame:
    """How much rain lengthens trips, and how much longer than that each hour's trips took."""
    records = read_table(spark, data_dir, "trip_records")
    readings = demand.usable_readings(read_table(spark, data_dir, "weather_hourly").where(F.col("location_id") == location), rs.file_months(records))
    return travel_times.rain_travel_times(fleet.driven_trips(records), readings)
