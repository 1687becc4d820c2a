"""Cabs in use and cabs wanted, from running sums over the starts and ends of trips.

Changes are first added up for each instant.  An hour's changes are then summed
in order and reduced to their total and their lowest point, and hours are put
together from those.  So neither a busy day nor a busy zone is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweather.functions.expressions import file_month, wall_micros
from tripweather.operators.trips import is_own_month

_DAY_MICROS = 86_400_000_000


def driven_trips(records: DataFrame) -> DataFrame:
    """Trips of their own month's file that end after they start."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return records.where(is_own_month(start, file_month("source_file")) & (end > start)).withColumns({"start": start, "end": end})


def hourly_lows(changes: DataFrame, *keys: str) -> DataFrame:
    """Running sums of ``change`` over the instants ``at``, one row for each hour and key.

    Returns ``hour``, the sum of all earlier hours of the key in ``before``, the
    lowest sum within the hour in ``low`` and its earliest instant in ``low_at``.
    Changes at one instant take effect together.
    """
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    instants = changes.groupBy(*keys, "at").agg(F.sum("change").alias("change")).withColumn("hour", hour)
    running = instants.withColumn("sum", F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("at")))
    hours = running.groupBy(*keys, "hour").agg(F.sum("change").alias("total"), F.min(F.struct("sum", "at")).alias("low"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    return hours.select(*keys, "hour", before.alias("before"), (before + F.col("low.sum")).alias("low"), F.col("low.at").alias("low_at"))


def _lowest() -> Column:
    return F.min(F.struct("low", "low_at")).alias("lowest")


def fleet_in_use(trips: DataFrame) -> DataFrame:
    """For each date the most trips under way at once, when that is first so, and the hours driven.

    A trip is under way from its start to just before its end.  Only the totals
    of the hours, one row for each, are summed in one place.
    """
    changes = trips.select(F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(-1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(1).alias("change")))).alias("c")).select("c.*")
    # Trips may be under way on dates on which none starts or ends, and from midnight on.
    spans = trips.select(F.to_date("start").alias("a"), F.to_date("end").alias("b")).distinct()
    midnights = spans.select(F.explode(F.sequence("a", "b")).alias("date")).distinct().select(F.col("date").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    busy = hourly_lows(changes.unionByName(midnights)).groupBy(F.to_date("hour").alias("date")).agg(_lowest())
    part = trips.select(wall_micros("start").alias("a"), wall_micros("end").alias("b"))
    days = part.withColumn("day", F.explode(F.expr(f"sequence(a div {_DAY_MICROS}, (b - 1) div {_DAY_MICROS})")))
    driven = F.least("b", (F.col("day") + 1) * _DAY_MICROS) - F.greatest("a", F.col("day") * _DAY_MICROS)
    hours = days.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("date")).agg(
        (F.sum(driven.cast("decimal(20,0)")).cast("double") / 3.6e9).alias("trip_hours"))
    return busy.join(hours, "date").select("date", (-F.col("lowest.low")).cast("long").alias("peak_trips"), F.col("lowest.low_at").alias("peak_at"), "trip_hours")


def zone_cab_shortfall(trips: DataFrame) -> DataFrame:
    """For each date and zone the cabs that must stand there at midnight so that no pickup waits.

    ``short_at`` is the earliest instant at which all of them have left.  Cabs
    that arrive at an instant can leave at it.
    """
    change = lambda at, zone, by: F.struct(F.to_date(at).alias("date"), F.col(zone).alias("zone"), F.col(at).alias("at"), F.lit(by).alias("change"))
    changes = trips.select(F.explode(F.array(change("start", "PULocationID", -1), change("end", "DOLocationID", 1))).alias("c")).select("c.*")
    counts = changes.groupBy("date", "zone").agg(
        F.count(F.when(F.col("change") < 0, 1)).alias("pickups"), F.count(F.when(F.col("change") > 0, 1)).alias("dropoffs"))
    lows = hourly_lows(changes, "date", "zone").groupBy("date", "zone").agg(_lowest())
    needed = F.greatest(-F.col("lowest.low"), F.lit(0))
    return counts.join(lows, ["date", "zone"]).select(
        "date", "zone", "pickups", "dropoffs", needed.cast("long").alias("cabs_needed"), F.when(needed > 0, F.col("lowest.low_at")).alias("short_at"))
