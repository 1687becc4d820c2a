"""Trips an hour explained by the hour, the weekday, temperature and rain."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.functions.expressions import month_text

_HOUR_MICROS = 3_600_000_000


def usable_readings(hourly: DataFrame, months: DataFrame) -> DataFrame:
    """Readings with both measures, each once, with their wall-clock ``day`` and ``hour``, in the months of the trip files."""
    known = [F.col(m).isNotNull() & ~F.isnan(m) for m in ("temperature_2m", "precipitation")]
    hours = F.floor((F.unix_seconds("observed_at") + F.col("utc_offset_seconds")) / 3600)
    return (hourly.where(known[0] & known[1]).select("observed_at", "temperature_2m", "precipitation", hours.alias("wall")).distinct()
            .withColumns({"day": F.date_from_unix_date(F.floor(F.col("wall") / 24).cast("int")), "hour": F.pmod("wall", F.lit(24)).cast("int")})
            .join(F.broadcast(months), month_text("day") == F.col("file_month"), "left_semi").drop("wall"))


def counted_hours(readings: DataFrame, own_trips: DataFrame) -> DataFrame:
    """The readings with the number of trips picked up in their hour."""
    counts = own_trips.groupBy(F.col("pickup_date").alias("day"), F.hour("pickup_ts").alias("hour")).agg(F.count("*").alias("trip_count"))
    return readings.join(counts, ["day", "hour"], "left").fillna(0, ["trip_count"])


def expected_trips(hours: DataFrame) -> DataFrame:
    """Fit a Poisson regression with a term for each hour of day and weekday, and return what it expects.

    ``expected_if_dry`` is the same hour's value without rain.  Without any trip
    every expectation is 0, and an empty table gives an empty result.
    """
    columns = ["observed_at", "trip_count", "expected_trips", "expected_if_dry"]
    hours = hours.withColumn("weekday", F.dayofweek("day")).checkpoint()
    if not hours.agg(F.sum("trip_count")).first()[0]:
        return hours.select(*columns[:2], *[F.lit(0.0).alias(c) for c in columns[2:]])
    terms, stages = [], []
    for c in ("hour", "weekday"):
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_index"), OneHotEncoder(inputCol=f"{c}_index", outputCol=f"{c}_terms")]
        terms.append(f"{c}_terms")
    encoded = VectorAssembler(inputCols=[*terms, "temperature_2m", "precipitation"], outputCol="features")
    model = GeneralizedLinearRegression(family="poisson", link="log", labelCol="trip_count", regParam=0.0, maxIter=100, tol=1e-12,
                                        predictionCol="expected_trips")
    fitted = Pipeline(stages=[*stages, encoded, model]).fit(hours)
    rain = float(fitted.stages[-1].coefficients[-1])
    dry = F.col("expected_trips") * F.exp(F.lit(-rain) * F.col("precipitation"))
    return fitted.transform(hours).withColumn("expected_if_dry", dry).select(*columns)
