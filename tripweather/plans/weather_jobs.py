"""Weather jobs: decoding responses, loads into the store, dedupe and merges.

Loads compute their rows against the stored table as given and then
write them to this process's copy of the store, so a job returns the same
rows however often it is called while the store itself only ever gains
days it lacked.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.functions.expressions import month_text, utc_date
from tripweather.operators import weather as wx
from tripweather.operators.trips import as_date
from tripweather.operators.weather_history import versions
from tripweather.operators.weather_store import WeatherStore
from tripweather.schemas import CITY_LOCATION, MEASURES
from tripweather.session import data_key, work_dir
from tripweather.sources.sinks import write_csv
from tripweather.sources.tables import read_table
from tripweather.sources.weather_csv import scan_weather_csv

BACKFILL_START = "2024-01-01"
BACKFILL_END = "2024-08-07"
DAILY_RUN_DATE = "2024-06-15"

_STORES: dict[tuple, WeatherStore] = {}


def weather_store(spark: SparkSession, data_dir: str) -> WeatherStore:
    """This process's writable copy of the stored weather table."""
    key = (id(spark), data_key(data_dir))
    store = _STORES.get(key)
    if store is None:
        store = WeatherStore(spark, work_dir(spark, "weather_store", data_key(data_dir)))
        store.replace(read_table(spark, data_dir, "weather_store"))
        _STORES[key] = store
    return store


def quarantine_payloads(spark: SparkSession, data_dir: str, payloads: DataFrame) -> None:
    rejected = wx.reject_payloads(payloads)
    rejected.write.mode("overwrite").parquet(
        work_dir(spark, "quarantine", data_key(data_dir), "weather_payloads"))


def decode_weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.decode_payloads(read_table(spark, data_dir, "weather_payloads"))


def reject_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.reject_payloads(read_table(spark, data_dir, "weather_payloads"))


def payload_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    from tripweather.operators.payload_identity import duplicate_payloads
    return duplicate_payloads(read_table(spark, data_dir, "weather_payloads"))


def weather_backfill(spark: SparkSession, data_dir: str, location: str = CITY_LOCATION,
                     start=BACKFILL_START, end=BACKFILL_END) -> DataFrame:
    """Days of [start, end] the store lacks, from the newest response per day."""
    s, e = as_date(start), as_date(end)
    payloads = read_table(spark, data_dir, "weather_payloads")
    decoded = wx.decode_payloads(payloads.where(F.col("location_id") == location))
    decoded = decoded.where((F.col("date") >= F.lit(s)) & (F.col("date") <= F.lit(e)))
    rows = wx.new_days(wx.latest_per_day(decoded), read_table(spark, data_dir, "weather_store"))
    rows = rows.select("location_id", "date", *MEASURES)
    quarantine_payloads(spark, data_dir, payloads)
    weather_store(spark, data_dir).append_new_days(rows)
    return rows


def weather_daily_load(spark: SparkSession, data_dir: str, run_date=DAILY_RUN_DATE,
                       location: str = CITY_LOCATION) -> DataFrame:
    """Yesterday's weather for the city point, gaps stored as -1."""
    day = as_date(run_date) - _dt.timedelta(days=1)
    payloads = read_table(spark, data_dir, "weather_payloads").where(
        F.col("location_id") == location)
    decoded = wx.decode_payloads(payloads).where(F.col("date") == F.lit(day))
    rows = wx.new_days(wx.latest_per_day(decoded), read_table(spark, data_dir, "weather_store"))
    rows = wx.fill_missing(rows.select("location_id", "date", *MEASURES))
    weather_store(spark, data_dir).append_new_days(rows)
    return rows


def cast_weather_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.cast_text(read_table(spark, data_dir, "weather_text"))


def _landed_lines(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    """Typed lines of landed CSV files; those without a valid date are reported in a folder."""
    typed = wx.cast_text(scan_weather_csv(spark, files), "bad_values")
    typed.where(F.col("date").isNull()).write.mode("overwrite").parquet(
        work_dir(spark, "quarantine", data_key(data_dir), "weather_text_bad_dates"))
    return typed


def weather_csv_load(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    """The days of the CSV files in folder ``files`` that the store lacks, one line each."""
    typed = _landed_lines(spark, data_dir, files)
    rows = wx.new_days(wx.first_line_per_day(typed), read_table(spark, data_dir, "weather_store"))
    weather_store(spark, data_dir).append_new_days(rows)
    return rows


def weather_csv_intake(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    """Load CSV files like ``weather_csv_load`` and account for the lines and days of each."""
    typed, stored = _landed_lines(spark, data_dir, files), read_table(spark, data_dir, "weather_store")
    weather_store(spark, data_dir).append_new_days(wx.new_days(wx.first_line_per_day(typed), stored))
    return wx.file_accounts(typed, stored)


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each day's weather, with the time from which it was known."""
    payloads = read_table(spark, data_dir, "weather_payloads")
    quarantine_payloads(spark, data_dir, payloads)
    return versions(wx.decode_payloads(payloads), read_table(spark, data_dir, "weather_store"))


def weather_store_merges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the responses of each month of fetching into a lasting store; what each merge did to which month.

    A new store at ``root`` starts from the stored weather, one row for each
    location and day.  An existing one is merged into as it is.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    quarantine_payloads(spark, data_dir, payloads)
    store = WeatherStore(spark, root or work_dir(spark, "weather_merges", data_key(data_dir), uuid.uuid4().hex[:8]))
    if store.is_empty():
        store.replace(wx.dedupe_store(read_table(spark, data_dir, "weather_store")))
    decoded = wx.decode_payloads(payloads).withColumn("run_month", month_text(utc_date("fetched_at")))
    reports = spark.createDataFrame([], "run_month string, store_month string, inserted long, replaced long, refused long, changed long")
    for run in sorted(r.run_month for r in decoded.select("run_month").distinct().collect()):  # calendar months
        report = store.merge(wx.latest_per_day(decoded.where(F.col("run_month") == run)))
        reports = reports.unionByName(report.withColumn("run_month", F.lit(run)))
    return reports


def fill_missing_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.fill_missing(read_table(spark, data_dir, "weather_store"))


def weather_store_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location and day, the latest loaded.

    The writable store is deduplicated too, with the days that loads added to it.
    """
    weather_store(spark, data_dir).dedupe()
    return wx.dedupe_store(read_table(spark, data_dir, "weather_store"))


def weather_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows merged with the newest response rows; newer wins, payload on ties.

    The writable store gets the same days in place; months without a newer day keep their files.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    decoded = wx.decode_payloads(payloads)
    quarantine_payloads(spark, data_dir, payloads)
    weather_store(spark, data_dir).merge(wx.latest_per_day(decoded))
    return wx.upsert_latest(wx.dedupe_store(read_table(spark, data_dir, "weather_store")), decoded)


def weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.conflicts(read_table(spark, data_dir, "weather_store"))


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.coverage(read_table(spark, data_dir, "weather_store"))


def weather_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.monthly_summary(wx.dedupe_store(read_table(spark, data_dir, "weather_store")))


def interpolate_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return wx.interpolate_gaps(wx.dedupe_store(read_table(spark, data_dir, "weather_store")))


def export_weather_csv(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write decoded daily weather as CSV with a header, gaps as empty fields.

    One row per location and day (the newest response), files split by
    location and sorted by date.  Returns the rows read back from the
    written files, every field as text.  A given ``target`` must not exist.
    """
    decoded = wx.latest_per_day(decode_weather_payloads(spark, data_dir))
    out = target or work_dir(spark, "export", data_key(data_dir),
                             f"weather_csv-{uuid.uuid4().hex[:8]}")
    write_csv(decoded.select("location_id", "date", *MEASURES)
              .repartition("location_id").sortWithinPartitions("location_id", "date"), out)
    return spark.read.option("header", True).csv(out)
