"""Daily trip counts beside daily weather, and the analyses built on them.

Weather is the left side of the join: every stored weather row of the
month appears, a day without trips gets a NULL count (never 0), and a day
with trips but no weather is absent.  Counts are aggregated before the
join, so the join input from the trip side is one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.functions.expressions import month_text
from tripweather.operators.trips import as_date
from tripweather.schemas import CITY_LOCATION, MEASURES

TRIP_WEATHER_COLUMNS = ["date", "trip_count", *MEASURES]


def month_bounds(first_month: str, last_month: str):
    """[first day of first_month, first day after last_month)."""
    start = as_date(first_month + "-01")
    end = as_date(last_month + "-01")
    end = end.replace(year=end.year + (end.month // 12), month=end.month % 12 + 1)
    return start, end


def trip_weather(own_trips: DataFrame, weather: DataFrame, first_month: str,
                 last_month: str | None = None, location: str = CITY_LOCATION) -> DataFrame:
    """Daily own-month trip counts joined to stored weather for a month range.

    ``own_trips`` are trips whose pickup lies in their file's month, so a
    day's count always comes from its own month's file.  Both sides are
    restricted to the range with bare-column predicates that reach the
    scans.  The per-day counts are at most one row per day of the range,
    which bounds the broadcast side by the calendar, not by the data.
    """
    last_month = last_month or first_month
    start, end = month_bounds(first_month, last_month)
    counts = (own_trips
              .where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(end)))
              .groupBy(F.col("pickup_date").alias("date"))
              .agg(F.count(F.lit(1)).alias("trip_count")))
    w = weather.where((F.col("location_id") == location)
                      & (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    return (w.join(F.broadcast(counts), "date", "left")
            .select(*TRIP_WEATHER_COLUMNS)
            .orderBy("date"))


def daily_with_weather(daily: DataFrame, deduped: DataFrame,
                       location: str = CITY_LOCATION) -> DataFrame:
    """Days with both a trip count and a deduplicated weather row of ``location``."""
    w = deduped.where(F.col("location_id") == location).select("date", *MEASURES)
    return daily.select(F.col("pickup_date").alias("date"), "trip_count").join(w, "date")


def _corr(x: str, y: str):
    # Pearson correlation over rows where the measure is known; NULL below
    # three days or with zero variance on either side.
    known = F.col(x).isNotNull()
    n = F.count(F.when(known, 1))
    xv = F.when(known, F.col(x).cast("double"))
    yv = F.when(known, F.col(y).cast("double"))
    c = F.try_divide(F.covar_pop(xv, yv), F.stddev_pop(xv) * F.stddev_pop(yv))
    return F.when(n >= 3, c)


def monthly_correlation(days: DataFrame) -> DataFrame:
    return (days.groupBy(month_text("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 _corr("temperature_2m_mean", "trip_count").alias("corr_temperature"),
                 _corr("precipitation_sum", "trip_count").alias("corr_precipitation")))


def rainy_day_effect(days: DataFrame) -> DataFrame:
    dow = ((F.dayofweek("date") + 5) % 7 + 1).cast("int")
    d = days.where(F.col("precipitation_sum").isNotNull())
    wet = F.col("precipitation_sum") > 0
    return (d.groupBy(dow.alias("day_of_week"))
            .agg(F.count(F.when(wet, 1)).alias("wet_days"),
                 F.count(F.when(~wet, 1)).alias("dry_days"),
                 F.avg(F.when(wet, F.col("trip_count"))).alias("mean_trips_wet"),
                 F.avg(F.when(~wet, F.col("trip_count"))).alias("mean_trips_dry")))


def temperature_bands(days: DataFrame, width: int = 5) -> DataFrame:
    d = days.where(F.col("temperature_2m_mean").isNotNull())
    band = (F.floor(F.col("temperature_2m_mean").cast("double") / width) * width).cast("int")
    return (d.groupBy(band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("days"), F.avg("trip_count").alias("mean_trips"),
                 F.min("trip_count").alias("min_trips"), F.max("trip_count").alias("max_trips")))


def demand_regression(days: DataFrame) -> DataFrame:
    """Least-squares fit of trip_count on temperature, rain and weekend.

    The normal equations need only the 4x4 cross-product matrix, summed
    in one aggregate over the days; the 4x4 solve happens on that single
    row.
    """
    d = days.where(F.col("temperature_2m_mean").isNotNull()
                   & F.col("precipitation_sum").isNotNull())
    x = [F.lit(1.0), F.col("temperature_2m_mean").cast("double"),
         F.col("precipitation_sum").cast("double"),
         F.when(F.dayofweek("date").isin(1, 7), 1.0).otherwise(0.0)]
    y = F.col("trip_count").cast("double")
    sums = [F.sum(x[i] * x[j]).alias(f"xx{i}{j}") for i in range(4) for j in range(i, 4)]
    sums += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(4)]
    return d.agg(F.count(F.lit(1)).alias("days"), *sums)


def solve_regression(moments: DataFrame) -> DataFrame:
    """Coefficients from the one-row cross-product aggregate of ``demand_regression``.

    Runs as a ``mapInPandas`` over that single row, so the plan stays
    lazy and nothing but the 4x4 system is handled in Python.
    """
    import numpy as np
    import pandas as pd

    terms = ["intercept", "temperature", "precipitation", "weekend"]

    def solve(batches):
        for pdf in batches:
            for _, r in pdf.iterrows():
                a = np.zeros((4, 4))
                b = np.zeros(4)
                for i in range(4):
                    b[i] = r[f"xy{i}"] if r[f"xy{i}"] is not None else 0.0
                    for j in range(i, 4):
                        v = r[f"xx{i}{j}"]
                        a[i, j] = a[j, i] = 0.0 if v is None or pd.isna(v) else v
                days = int(r["days"])
                if days == 0:
                    continue
                coef, *_ = np.linalg.lstsq(a, b, rcond=None)
                yield pd.DataFrame({"term": terms, "coefficient": coef.astype(float),
                                    "days": [days] * 4})

    return moments.mapInPandas(solve, "term string, coefficient double, days long")
