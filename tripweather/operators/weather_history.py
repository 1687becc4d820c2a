"""Versions of each day's weather by the time they became known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweather.functions.expressions import nan_to_null
from tripweather.schemas import MEASURES

_DAY = ["location_id", "date"]


def versions(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """Runs of equal reports on each location and day, in the order in which they became known.

    Reports are decoded responses, known when fetched, and stored rows, known
    when loaded.  Of several at one instant the response with the largest id
    counts, else the stored rows merged.  A value that returns after a change is
    a new version.  The last version has no ``valid_to``.
    """
    rows = F.struct(*[nan_to_null(F.col(m)).alias(m) for m in MEASURES]).alias("row")
    responses = decoded.select(*_DAY, F.col("fetched_at").alias("known"), "payload_id", rows)
    merged = stored.groupBy(*_DAY, "loaded_at").agg(*[F.max(nan_to_null(F.col(m))).alias(m) for m in MEASURES])
    loads = merged.select(*_DAY, F.col("loaded_at").alias("known"), F.lit(None).cast("long").alias("payload_id"), rows)
    reports = responses.unionByName(loads).groupBy(*_DAY, "known").agg(F.max_by("row", F.coalesce("payload_id", F.lit(-1 << 63))).alias("row"))

    time = Window.partitionBy(*_DAY).orderBy("known")
    before = F.lag(F.struct("row")).over(time)
    changes = reports.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.row").eqNullSafe(F.col("row")))
    return changes.select(*_DAY, F.row_number().over(time).alias("version"), F.col("known").alias("valid_from"),
                          F.lead("known").over(time).alias("valid_to"), "row.*")


def as_of(history: DataFrame, instants: DataFrame) -> DataFrame:
    """For each instant in column ``as_of`` the versions that were valid then."""
    later = F.col("valid_to").isNull() | (F.col("as_of") < F.col("valid_to"))
    return history.join(F.broadcast(instants), (F.col("valid_from") <= F.col("as_of")) & later)
