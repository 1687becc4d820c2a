"""Daily trip counts over all files together: each trip once, on its own day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.functions.expressions import file_month, month_start, month_text
from tripweather.operators.trips import daily_counts, is_own_month, own_month_trips
from tripweather.schemas import MEASURES


def file_months(records: DataFrame) -> DataFrame:
    """The months, as ``file_month``, that some trip file names."""
    month = file_month("source_file").alias("file_month")
    return records.select("source_file").distinct().select(month).where(month_start(F.col("file_month")).isNotNull()).distinct()


def unplaced_trips(records: DataFrame, months: DataFrame) -> DataFrame:
    """Trips without a pickup time or outside the months of the files."""
    return records.join(F.broadcast(months), month_text("tpep_pickup_datetime") == F.col("file_month"), "left_anti")


def distinct_trips(records: DataFrame) -> DataFrame:
    """Each trip once, whatever files hold it: its pickup ``date`` and whether its own month's file is among them (``own``)."""
    pickup = F.col("tpep_pickup_datetime")
    columns = [c for c in records.columns if c != "source_file"]
    own = F.max(F.coalesce(is_own_month(pickup, file_month("source_file")), F.lit(False))).alias("own")
    return records.where(pickup.isNotNull()).groupBy(*columns).agg(own).select(F.to_date(pickup).alias("date"), "own")


def restated_days(records: DataFrame, months: DataFrame, weather: DataFrame) -> DataFrame:
    """Every date of ``months`` with its trips, those that only another month's file holds, the former count and the weather."""
    first = month_start(F.col("file_month"))
    days = months.select(F.explode(F.sequence(first, F.last_day(first))).alias("date"))
    trips = distinct_trips(records).groupBy("date").agg(
        F.count("*").alias("trip_count"), F.count(F.when(~F.col("own"), 1)).alias("recovered_trips"))
    former = daily_counts(own_month_trips(records)).select(F.col("pickup_date").alias("date"), F.col("trip_count").alias("previous_count"))
    return (days.join(trips, "date", "left").join(former, "date", "left").join(weather, "date", "left")
            .select("date", "trip_count", F.coalesce("recovered_trips", F.lit(0)).cast("long").alias("recovered_trips"),
                    "previous_count", F.col("source").alias("weather_source"), *MEASURES))
