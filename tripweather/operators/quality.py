"""Data quality of trip files: repeats, strays, late rows and per-file counts.

Row identity is the whole row with NULL equal to NULL, which is exactly
Spark's grouping semantics.  Nearly all rows differ, so grouping them
would hold each one in a hash map: rows are dealt out by value and sorted,
which can spill, and only those that repeat are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweather.functions.expressions import file_month, month_number, ts_month_number
from tripweather.schemas import TRIP_RECORD_COLUMNS


def _file_month_number() -> F.Column:
    return month_number(file_month("source_file"))


def duplicate_rows(records: DataFrame, crowd: int = 1_000_000) -> DataFrame:
    """Row values that occur more than once, with their number of copies.

    Copies share their pickup time.  Where more than ``crowd`` rows fall into
    one of 65,536 groups of pickup times, a single value may have as many
    copies, so these rows are dealt out one by one and their counts are added
    up.
    """
    times = F.pmod(F.xxhash64("tpep_pickup_datetime"), F.lit(65_536))
    crowded = (records.groupBy(times.alias("crowded")).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > crowd).select("crowded"))
    dealt = (records.join(F.broadcast(crowded), times == F.col("crowded"), "left")
             .select(*TRIP_RECORD_COLUMNS,
                     F.when(F.col("crowded").isNotNull(), F.monotonically_increasing_id()).alias("single")))
    # Pickup times differ most, so they come first in the sort.
    value = sorted(TRIP_RECORD_COLUMNS, key=lambda c: c != "tpep_pickup_datetime")
    copy = F.row_number().over(Window.partitionBy(*value, "single").orderBy("single"))
    # A second copy also stands for the first, which is not kept.
    return (dealt.withColumn("copy", copy).where((F.col("copy") >= 2) | F.col("single").isNotNull())
            .groupBy(*TRIP_RECORD_COLUMNS).agg(F.sum(F.when(F.col("copy") == 2, 2).otherwise(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def quality_profile(records: DataFrame) -> DataFrame:
    """Per trip file: rows, repeats and counts of each kind of dirty row.

    The flag counts are one partial aggregate per file; repeats come from
    ``duplicate_rows`` (copies beyond the first of each repeated value).
    """
    ts = F.col("tpep_pickup_datetime")
    flags = {
        "no_pickup": ts.isNull(),
        "outside_month": ts.isNotNull() & (ts_month_number(ts) != _file_month_number()),
        "zero_distance": F.col("trip_distance") == 0,
        "negative_total": F.col("total_amount") < 0,
        "null_total": F.col("total_amount").isNull(),
        "dropoff_before_pickup": F.col("tpep_dropoff_datetime") < ts,
        "missing_passengers": F.col("passenger_count").isNull(),
    }
    counts = records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])
    repeats = (duplicate_rows(records).groupBy(F.col("source_file").alias("file"))
               .agg(F.sum(F.col("copies") - 1).alias("repeat_rows")))
    return (counts.join(repeats, counts.source_file.eqNullSafe(repeats.file), "left")
            .select("source_file", "rows",
                    F.coalesce("repeat_rows", F.lit(0)).cast("long").alias("repeat_rows"),
                    *flags))


def stray_rows(records: DataFrame) -> DataFrame:
    ts = F.col("tpep_pickup_datetime")
    pickup_month = ts_month_number(ts)
    own = _file_month_number()
    reason = (F.when(ts.isNull(), "no_pickup")
              .when(pickup_month < own, "before_month")
              .when(pickup_month > own, "after_month"))
    return (records.select("source_file", "tpep_pickup_datetime", "PULocationID",
                           "DOLocationID", "total_amount", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def late_rows(records: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows picked up before their file's month, per pickup date and file.

    ``daily`` holds the own-month per-day counts; ``counted_days`` tells
    whether the pickup date has a count at all.
    """
    ts = F.col("tpep_pickup_datetime")
    late = (records.where(ts.isNotNull() & (ts_month_number(ts) < _file_month_number()))
            .groupBy(F.to_date(ts).alias("pickup_date"), "source_file")
            .agg(F.count(F.lit(1)).alias("rows")))
    days = daily.select("pickup_date", F.lit(1).alias("counted_days"))
    return (late.join(days, "pickup_date", "left")
            .select("pickup_date", "source_file", "rows",
                    F.coalesce("counted_days", F.lit(0)).cast("int").alias("counted_days")))
