"""Models over trips: fare prediction, demand forecast, zone clusters, anomalies.

Features are built with DataFrame aggregates and joins; fitting uses
Spark ML estimators, which train from partitioned data without bringing
rows to the driver.  Per-route statistics are mergeable aggregates, so a
route holding a large share of all trips is combined map-side.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweather.operators.trips import as_date


def _dow(col: str = "pickup_date") -> F.Column:
    return ((F.dayofweek(col) + 5) % 7 + 1).cast("int")


def _encodings(train: DataFrame, max_broadcast_routes: int = 1_000_000):
    """Sums and counts of the amount per route, pickup zone and drop-off zone.

    They become means shrunk toward the overall mean in ``_with_features``,
    so a route seen a few times borrows strength from the whole table.  The
    trips are read once, for the routes; the zones and the overall mean add
    up routes.  Up to ``max_broadcast_routes`` routes go to the trips, so
    that the trips themselves needn't be shuffled.
    """
    routes = (train.groupBy("pickup_zone", "dropoff_zone")
              .agg(F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n")).checkpoint())
    few = routes.count() <= max_broadcast_routes
    overall = routes.agg((F.sum("s") / F.sum("n")).alias("mu"))

    def sums(key):
        return routes.groupBy(key).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))

    return overall, [(F.broadcast(g) if few else g, name)
                     for g, name in ((routes, "route_mean"), (sums("pickup_zone"), "pickup_mean"),
                                     (sums("dropoff_zone"), "dropoff_mean"))]


def _with_features(df: DataFrame, overall: DataFrame, encodings, prior_weight: float = 20.0):
    out = df.withColumn("one", F.lit(1)).join(
        F.broadcast(overall.withColumn("one", F.lit(1))), "one").drop("one")
    for (g, name) in encodings:
        keys = [c for c in g.columns if c not in ("s", "n")]
        out = (out.join(g, keys, "left")
               .withColumn(name, (F.coalesce("s", F.lit(0.0)) + F.col("mu") * prior_weight)
                           / (F.coalesce("n", F.lit(0)) + prior_weight))
               .drop("s", "n"))
    # logarithms, so that a mistyped distance has little pull on the fit
    miles = F.coalesce("trip_distance", F.lit(0.0))
    size = F.signum(miles) * F.log1p(F.abs(miles))
    return (out.withColumn("distance", size).withColumn("distance_squared", size * size)
            .withColumn("hour", F.hour("pickup_ts"))
            .withColumn("weekend", F.when(_dow().isin(6, 7), 1.0).otherwise(0.0))
            .withColumn("night", F.when((F.col("hour") < 6) | (F.col("hour") >= 22), 1.0)
                        .otherwise(0.0))
            .withColumn("rush", F.when(F.col("hour").isin(7, 8, 9, 16, 17, 18, 19), 1.0)
                        .otherwise(0.0)))


FARE_FEATURES = ["distance", "distance_squared", "route_mean", "pickup_mean", "dropoff_mean",
                 "weekend", "night", "rush"]


def fare_model(trips: DataFrame, cutoff) -> tuple:
    """Fit a linear fare model on all trips with an amount picked up before ``cutoff``.

    Refunds and absurd distances take part; Huber's loss limits their pull.
    Returns the fitted pipeline pieces needed by ``predict_fares``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = trips.where((F.col("pickup_date") < F.lit(as_date(cutoff))) & F.col("total_amount").isNotNull())
    overall, encodings = _encodings(train)
    feats = _with_features(train, overall, encodings)
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features",
                                handleInvalid="skip")
    model = LinearRegression(featuresCol="features", labelCol="total_amount", loss="huber",
                             regParam=0.01, elasticNetParam=0.0, maxIter=50).fit(
        assembler.transform(feats))
    return overall, encodings, assembler, model


def predict_fares(trips: DataFrame, fitted) -> DataFrame:
    overall, encodings, assembler, model = fitted
    feats = _with_features(trips, overall, encodings)
    scored = model.transform(assembler.transform(feats))
    return scored.select("source_month", "pickup_ts", "pickup_date", "pickup_zone", "dropoff_zone",
                         "trip_distance", "total_amount",
                         F.col("prediction").alias("predicted_amount"))


def demand_forecast(hourly: DataFrame, days_weather: DataFrame, last_day, horizon: int = 7,
                    weeks: int = 4) -> DataFrame:
    """Trips per hour for the ``horizon`` days after ``last_day``.

    The hourly shape is the mean of the same weekday and hour over the
    last ``weeks`` weeks; an hour without trips is forecast as 0.  The daily
    level is that weekday's mean, moved by a ridge fit on temperature and
    rain where the day's weather is stored.
    """
    end = as_date(last_day)
    start = end - _dt.timedelta(days=7 * weeks - 1)
    recent = hourly.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") <= F.lit(end)))
    profile = (recent.groupBy(_dow().alias("day_of_week"), "hour")
               .agg((F.sum("trip_count") / F.lit(weeks)).alias("hour_mean")))
    day_mean = profile.groupBy("day_of_week").agg(F.sum("hour_mean").alias("day_mean"))

    weather = days_weather.select(
        "date", "trip_count", _dow("date").alias("day_of_week"), F.col("temperature_2m_mean").cast("double").alias("t"),
        F.col("precipitation_sum").cast("double").alias("p")).where("t IS NOT NULL AND p IS NOT NULL")
    known = (weather.where((F.col("date") <= F.lit(end)) & F.col("trip_count").isNotNull())
             .join(day_mean, "day_of_week").withColumn("y", F.col("trip_count") - F.col("day_mean")))
    by_degree, by_mm, at_zero = _ridge(known)
    shift = weather.where(F.col("date") > F.lit(end)).select(
        F.col("date").alias("forecast_date"), (F.col("t") * by_degree + F.col("p") * by_mm + at_zero).alias("shift"))

    future = hourly.sparkSession.range(1, horizon + 1).select(
        F.date_add(F.lit(end), F.col("id").cast("int")).alias("forecast_date"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).withColumn("day_of_week", _dow("forecast_date"))
    share = F.coalesce(F.col("hour_mean") / F.col("day_mean"), F.lit(0.0))
    level = F.greatest(F.coalesce("day_mean", F.lit(0.0)) + F.coalesce("shift", F.lit(0.0)), F.lit(0.0))
    return (future.join(day_mean, "day_of_week", "left").join(profile, ["day_of_week", "hour"], "left")
            .join(shift, "forecast_date", "left")
            .select("forecast_date", "hour", (level * share).alias("forecast_trips"),
                    F.when(F.col("shift").isNotNull(), "weather").otherwise("profile").alias("level_source")))


def _ridge(days: DataFrame, penalty: float = 1.0) -> tuple[float, float, float]:
    """Slopes of ``y`` over ``t`` and ``p``, and the intercept; all 0 without days."""
    n, t, p, y, tt, pp, tp, ty, py = (v or 0.0 for v in days.agg(
        F.count("y"), F.avg("t"), F.avg("p"), F.avg("y"), F.var_pop("t"), F.var_pop("p"),
        F.covar_pop("t", "p"), F.covar_pop("t", "y"), F.covar_pop("p", "y")).first())
    tt, pp = tt + penalty / max(n, 1), pp + penalty / max(n, 1)
    det = tt * pp - tp * tp
    by_t, by_p = (ty * pp - py * tp) / det, (py * tt - ty * tp) / det
    return by_t, by_p, y - by_t * t - by_p * p


def zone_profiles(trips: DataFrame) -> DataFrame:
    """Share of each pickup zone's trips in each of the 168 hours of the week."""
    how = ((_dow() - 1) * 24 + F.hour("pickup_ts")).cast("int")
    counts = trips.groupBy("pickup_zone", how.alias("how")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("pickup_zone"))
    return counts.withColumn("share", F.col("n") / total).withColumn("trips", total)


def zone_clusters(trips: DataFrame, k: int = 6, seed: int = 7, min_trips: int = 1) -> DataFrame:
    """K-means over zones' normalised hour-of-week demand profiles."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    prof = zone_profiles(trips)
    slots = F.sequence(F.lit(0), F.lit(167))
    vectors = (prof.groupBy("pickup_zone").agg(
                   F.map_from_entries(F.collect_list(F.struct("how", "share"))).alias("m"),
                   F.first("trips").alias("trips"))
               .where(F.col("trips") >= min_trips)
               .select("pickup_zone", "trips",
                       array_to_vector(F.transform(slots, lambda s: F.coalesce(
                           F.col("m")[s], F.lit(0.0)))).alias("features")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=50).fit(vectors)
    out = model.transform(vectors)
    return out.select("pickup_zone", F.col("cluster").cast("int").alias("cluster"), "trips")


def anomaly_scores(trips: DataFrame, accuracy: int = 1000, prior_trips: float = 10.0) -> DataFrame:
    """How far a trip's amount and distance are from what is usual, in robust deviations.

    The usual amount is the median of the route and hour, drawn towards that
    of all trips of about the same length as if ``prior_trips`` of those had
    been seen, so a lone trip is not its own measure.  The distance is
    compared with the route's median, likewise drawn towards the median of
    all trips, on a logarithmic scale.  Scales are median absolute deviations
    from mergeable quantile sketches.  Trips without an amount, refunds and
    trips of no distance have a ``reason`` and an infinite score.
    """
    route = ["pickup_zone", "dropoff_zone", "hour"]
    median = lambda c: F.percentile_approx(c, 0.5, accuracy)
    miles = F.greatest(F.coalesce("trip_distance", F.lit(0.0)), F.lit(0.0))
    base = trips.withColumns({"hour": F.hour("pickup_ts"), "log_miles": F.log1p(miles),
                              "length": F.floor(F.log1p(miles) * 2)})
    reason = (F.when(F.col("total_amount").isNull(), "no_amount")
              .when(F.col("total_amount") < 0, "negative_amount")
              .when(miles == 0, "zero_distance"))
    usual = base.where(reason.isNull())
    by_route = usual.groupBy(*route).agg(median("total_amount").alias("route_amount"),
                                         median("log_miles").alias("route_miles"), F.count(F.lit(1)).alias("n"))
    by_length = usual.groupBy("length").agg(median("total_amount").alias("length_amount"))
    overall = usual.agg(median("log_miles").alias("all_miles")).withColumn("one", F.lit(1))

    def drawn(own: str, wide: str):
        n = F.coalesce("n", F.lit(0))
        return (F.coalesce(own, F.lit(0.0)) * n + F.col(wide) * prior_trips) / (n + prior_trips)

    apart = (base.withColumn("one", F.lit(1)).join(by_route, route, "left").join(F.broadcast(by_length), "length", "left")
             .join(F.broadcast(overall), "one", "left")
             .withColumns({"reason": reason, "amount_off": F.abs(F.col("total_amount") - drawn("route_amount", "length_amount")),
                           "miles_off": F.abs(F.col("log_miles") - drawn("route_miles", "all_miles"))}))
    scales = apart.where("reason IS NULL").agg(median("amount_off").alias("amount_scale"),
                                               median("miles_off").alias("miles_scale")).withColumn("one", F.lit(1))
    score = F.greatest(F.col("amount_off") / F.greatest("amount_scale", F.lit(0.01)),
                       F.col("miles_off") / F.greatest("miles_scale", F.lit(0.01)))
    return apart.join(F.broadcast(scales), "one", "left").select(
        "source_month", "pickup_ts", "pickup_zone", "dropoff_zone", "trip_distance", "total_amount",
        F.when(F.col("reason").isNotNull(), F.lit(float("inf"))).otherwise(score).alias("score"), "reason")
