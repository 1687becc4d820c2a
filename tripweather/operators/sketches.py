"""Approximate aggregates with stated error bounds.

All of these are mergeable aggregates, so Spark computes partial states
map-side and only merges small sketches in the shuffle; a hot day or
route costs the same as a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_median_by_hour(trips: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Lower median per day and hour within a rank error of n / accuracy.

    ``percentile_approx`` keeps a Greenwald-Khanna summary; with an
    accuracy of 1000 the rank error is at most 0.1% of the group, and a
    group smaller than the summary is answered exactly.
    """
    paid = trips.where(F.col("total_amount").isNotNull())
    return (paid.groupBy("pickup_date", F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("paid_trips"),
                 F.percentile_approx("total_amount", 0.5, accuracy).alias("median_amount")))


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct directed routes per day (1% std error)."""
    route = F.struct("pickup_zone", "dropoff_zone")
    return (trips.groupBy("pickup_date")
            .agg(F.approx_count_distinct(route, rsd).alias("routes"),
                 F.count(F.lit(1)).alias("trips")))


def heavy_routes(trips: DataFrame, share: float = 0.00375) -> DataFrame:
    """Routes carrying more than ``share`` of all trips, with their trip counts.

    Routes form a key space bounded by the zone pairs, so counting every
    route exactly (partially aggregated per task) is cheaper than a
    sketch and the counts carry no error at all.
    """
    counts = trips.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("est_trips"))
    # The total is a one-row aggregate, attached by a key every row shares.
    total = trips.agg(F.count(F.lit(1)).alias("total")).withColumn("one", F.lit(1))
    return (counts.withColumn("one", F.lit(1)).join(F.broadcast(total), "one")
            .where(F.col("est_trips") >= F.col("total") * share)
            .select("pickup_zone", "dropoff_zone", "est_trips"))
