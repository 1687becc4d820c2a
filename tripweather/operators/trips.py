"""Trip operators: typing trip records, own-month filtering and hourly answers.

A trip belongs to the month of the file it came from.  Per-day answers
read only that month's rows, so a late row filed with the following month
never reaches the day it was picked up on, and rows with no pickup time are
never counted.  Aggregates group on integer keys and label afterwards, so
partial aggregation happens map-side before every shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweather.functions.expressions import (
    exact_mean,
    file_month,
    file_month_number,
    hour_label,
    money_text,
    month_number,
    ts_month_number,
)


def as_date(day) -> _dt.date:
    if isinstance(day, _dt.date):
        return day
    text = str(day)
    if len(text) == 8 and text.isdigit():
        return _dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return _dt.date.fromisoformat(text)


def month_of(day) -> str:
    d = as_date(day)
    return f"{d.year:04d}-{d.month:02d}"


def trips_from_records(records: DataFrame) -> DataFrame:
    """Type raw trip records into the trip store's columns.

    Keeps every row, repeats and rows outside their file's month included;
    ``source_month`` is the month the file name carries.
    """
    ts = F.col("tpep_pickup_datetime")
    return records.select(
        file_month("source_file").alias("source_month"),
        ts.alias("pickup_ts"),
        F.to_date(ts).alias("pickup_date"),
        F.col("PULocationID").cast("int").alias("pickup_zone"),
        F.col("DOLocationID").cast("int").alias("dropoff_zone"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )


def is_own_month(ts: Column | str = "pickup_ts",
                 month: Column | str = "source_month") -> Column:
    """True when the pickup falls in the month its file names."""
    m = F.col(month) if isinstance(month, str) else month
    return ts_month_number(ts) == month_number(m)


def own_month_trips(records: DataFrame) -> DataFrame:
    """Trips counted by the month-based jobs: pickup inside the file's month."""
    picked_up = ts_month_number("tpep_pickup_datetime")
    return trips_from_records(records.where(picked_up == file_month_number("source_file")))


def trips_on_day(trips: DataFrame, day) -> DataFrame:
    """Trips of day D: rows of D's month file picked up on D.

    Both predicates are on bare columns, so the month prunes partitions of
    the trip store and the day is pushed to the Parquet scan.
    """
    d = as_date(day)
    return trips.where((F.col("source_month") == month_of(d))
                       & (F.col("pickup_date") == F.lit(d)))


def route_filter(trips: DataFrame, pickup: int, dropoff: int,
                 max_distance: float | None = None) -> DataFrame:
    """One directed route, optionally only trips up to an inclusive distance cap."""
    out = trips.where((F.col("pickup_zone") == F.lit(int(pickup)))
                      & (F.col("dropoff_zone") == F.lit(int(dropoff))))
    if max_distance is not None:
        out = out.where(F.col("trip_distance") <= F.lit(float(max_distance)))
    return out


def count_by_hour(trips: DataFrame) -> DataFrame:
    """Rows per pickup hour, labelled 'HH:00' and ordered; empty hours absent."""
    return (trips.groupBy(F.hour("pickup_ts").alias("h"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(hour_label("h").alias("hour"), "count")
            .orderBy("hour"))


def fares_by_hour(trips: DataFrame) -> DataFrame:
    """Mean amount paid per pickup hour, numeric and as money text."""
    return (trips.groupBy(F.hour("pickup_ts").alias("h"))
            .agg(exact_mean("total_amount").alias("avg_amount"))
            .select(hour_label("h").alias("hour"), "avg_amount",
                    money_text("avg_amount").alias("average_fare"))
            .orderBy("hour"))


def cheapest_hour(fares: DataFrame) -> DataFrame:
    """Hour with the smallest non-NULL mean; the earliest hour wins ties."""
    return (fares.where(F.col("avg_amount").isNotNull())
            .orderBy(F.col("avg_amount").asc(), F.col("hour").asc())
            .limit(1))


def hourly_counts_all_days(trips: DataFrame) -> DataFrame:
    """Own-month trips per pickup date and hour over all files."""
    return (trips.groupBy("pickup_date", F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def daily_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trip_count"))


def route_hourly_fares_all(trips: DataFrame) -> DataFrame:
    """Trips and mean amount per day, directed route and hour."""
    return (trips.groupBy("pickup_date", "pickup_zone", "dropoff_zone",
                          F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 exact_mean("total_amount").alias("avg_amount")))


def cheapest_hour_all_routes(route_hours: DataFrame) -> DataFrame:
    """Cheapest hour of every route and day, the earliest on ties.

    ``min_by`` over a (mean, hour) struct is an ordinary aggregate: it is
    combined map-side, so a hot route costs no more than a cold one.
    """
    best = F.min_by(F.struct("hour", "avg_amount", "trips"),
                    F.struct("avg_amount", "hour"))
    return (route_hours.where(F.col("avg_amount").isNotNull())
            .groupBy("pickup_date", "pickup_zone", "dropoff_zone")
            .agg(best.alias("b"))
            .select("pickup_date", "pickup_zone", "dropoff_zone",
                    "b.hour", "b.avg_amount", "b.trips"))


def daily_route_counts(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("pickup_date", "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count("total_amount").alias("trips_with_amount")))


def top_routes_per_day(route_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest routes of each day, ties to the smaller zones.

    The rank filter sits directly on the window, so Spark plans a
    per-partition group limit before the shuffle and each day sends at
    most k rows per map task.
    """
    w = Window.partitionBy("pickup_date").orderBy(
        F.col("trips").desc(), F.col("pickup_zone").asc(), F.col("dropoff_zone").asc())
    return (route_counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("pickup_date", F.col("rank").cast("int").alias("rank"),
                    "pickup_zone", "dropoff_zone", "trips"))


def zone_daily_pickups(trips: DataFrame) -> DataFrame:
    per_zone = trips.groupBy("pickup_date", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"))
    day_total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return per_zone.withColumn("share", F.col("trips") / day_total)


def monthly_route_matrix(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("source_month", "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("total_amount").alias("amount_total"),
                 F.avg("trip_distance").alias("mean_distance")))


def daily_fare_summary(trips: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return (trips.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count(amount).alias("paid_trips"),
                 F.sum(amount).alias("amount_total"),
                 F.avg(amount).alias("amount_mean"),
                 F.min(amount).alias("amount_min"),
                 F.max(amount).alias("amount_max"),
                 F.count(F.when(amount < 0, 1)).alias("refunds")))


def fare_per_mile_by_hour(trips: DataFrame) -> DataFrame:
    return (trips.where((F.col("trip_distance") > 0) & F.col("total_amount").isNotNull())
            .groupBy(F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("trip_distance").alias("miles"),
                 F.sum("total_amount").alias("amount"))
            .withColumn("per_mile", F.col("amount") / F.col("miles")))


def busiest_hour_per_day(hourly: DataFrame) -> DataFrame:
    """Hour with the most trips per day, earliest on ties, with the day total."""
    best = F.max_by(F.struct("hour", "trip_count"),
                    F.struct(F.col("trip_count"), -F.col("hour")))
    return (hourly.groupBy("pickup_date")
            .agg(best.alias("b"), F.sum("trip_count").alias("day_total"))
            .select("pickup_date", "b.hour", "b.trip_count", "day_total"))


def day_calendar(spark, start, end) -> DataFrame:
    """One row per calendar date from start to end, both included."""
    s, e = as_date(start), as_date(end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))


def daily_counts_rolling_7d(spark, daily: DataFrame, start, end) -> DataFrame:
    """Every date in [start, end] with its count and trailing seven-day mean.

    The calendar is generated, joined to the per-day counts and windowed
    by date order; it holds one row per day of the range, so the
    single-partition window is bounded by the length of the range.
    """
    cal = day_calendar(spark, start, end)
    joined = (cal.join(daily.withColumnRenamed("pickup_date", "date"), "date", "left")
              .select("date", F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count")))
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return joined.withColumn("mean_7d", F.avg("trip_count").over(w))


def month_over_month(trips: DataFrame) -> DataFrame:
    per = trips.groupBy("source_month").agg(F.count(F.lit(1)).alias("trips"))
    prev = per.select(
        F.date_format(F.add_months(F.to_date(F.concat("source_month", F.lit("-01"))), 1),
                      "yyyy-MM").alias("source_month"),
        F.col("trips").alias("previous_trips"))
    return (per.join(prev, "source_month", "left")
            .withColumn("change", F.col("trips") / F.col("previous_trips") - 1))


def hour_of_week_profile(spark, trips: DataFrame, start, end) -> DataFrame:
    """Mean trips per ISO weekday and hour over [start, end]; zero days count."""
    s, e = as_date(start), as_date(end)
    dow = (F.dayofweek("pickup_date") + 5) % 7 + 1
    counts = (trips.where((F.col("pickup_date") >= F.lit(s)) & (F.col("pickup_date") <= F.lit(e)))
              .groupBy(dow.alias("day_of_week"), F.hour("pickup_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n")))
    cal = day_calendar(spark, s, e)
    days = (cal.groupBy(((F.dayofweek("date") + 5) % 7 + 1).alias("day_of_week"))
            .agg(F.count(F.lit(1)).alias("days")))
    grid = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (grid.join(counts, ["day_of_week", "hour"], "left")
            .select(F.col("day_of_week").cast("int"), F.col("hour").cast("int"), "days",
                    (F.coalesce("n", F.lit(0)) / F.col("days")).alias("mean_trips")))


def route_fare_drift(trips: DataFrame) -> DataFrame:
    """Mean amount per file month, route and hour, with the change from the month before.

    The previous month's row is found with an equi-join on the shifted
    month key, so no window has to hold a route's whole history.
    """
    per = (trips.groupBy("source_month", "pickup_zone", "dropoff_zone",
                         F.hour("pickup_ts").alias("hour"))
           .agg(F.count(F.lit(1)).alias("trips"), exact_mean("total_amount").alias("avg_amount")))
    prev = per.select(
        F.date_format(F.add_months(F.to_date(F.concat("source_month", F.lit("-01"))), 1),
                      "yyyy-MM").alias("source_month"),
        "pickup_zone", "dropoff_zone", "hour", F.col("avg_amount").alias("previous_avg"))
    return (per.join(prev, ["source_month", "pickup_zone", "dropoff_zone", "hour"], "left")
            .select("source_month", "pickup_zone", "dropoff_zone",
                    F.col("hour").cast("int").alias("hour"), "trips", "avg_amount",
                    "previous_avg",
                    (F.col("avg_amount") - F.col("previous_avg")).alias("change")))
