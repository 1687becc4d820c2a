"""Model jobs judged on held-out data and on rows built to be unusual."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripweather.operators import models as md
from tripweather.operators import trips as tr
from tripweather.plans import model_jobs
from tripweather.schemas import TRIP_RECORD_SCHEMA
from tripweather.sources.tables import read_table


def test_fare_model_beats_the_mean_on_later_months(spark, sf001):
    pred = model_jobs.fare_prediction(spark, sf001)
    own = tr.own_month_trips(read_table(spark, sf001, "trip_records"))
    train_mean = (own.where(F.col("pickup_date") < F.lit(dt.date(2024, 5, 1)))
                  .agg(F.avg("total_amount")).first()[0])
    r = pred.agg(
        F.avg(F.abs(F.col("predicted_amount") - F.col("total_amount"))).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("total_amount"))).alias("mean")).first()
    assert r.model < 0.8 * r.mean
    later = own.where(F.col("pickup_date") >= F.lit(dt.date(2024, 5, 1))).count()
    assert pred.count() == later


def test_forecast_tracks_held_out_week(spark, sf001):
    fc = model_jobs.hourly_demand_forecast(spark, sf001, last_day="2024-06-16", horizon=7)
    assert fc.count() == 7 * 24
    own = tr.own_month_trips(read_table(spark, sf001, "trip_records"))
    actual = (tr.hourly_counts_all_days(own)
              .where(F.col("pickup_date").between(dt.date(2024, 6, 17), dt.date(2024, 6, 23))))
    joined = fc.join(actual, (fc.forecast_date == actual.pickup_date) & (fc.hour == actual.hour))
    r = joined.agg(F.sum("forecast_trips").alias("f"), F.sum("trip_count").alias("a")).first()
    assert abs(r.f - r.a) <= 0.15 * r.a


def test_zone_clusters_cover_every_zone(spark, sf001):
    clusters = model_jobs.zone_demand_clusters(spark, sf001)
    own = tr.own_month_trips(read_table(spark, sf001, "trip_records"))
    zones = own.select("pickup_zone").distinct().count()
    assert clusters.count() == zones
    assert clusters.select("pickup_zone").distinct().count() == zones
    assert clusters.agg(F.min("cluster"), F.max("cluster")).first() == (0, 5)


def test_anomalies_rank_planted_rows_first(spark, sf001):
    own = read_table(spark, sf001, "trip_records")
    # Made-up trips planted among the real ones: a 2-mile ride billed $900
    # and a refund.
    planted = []
    for amount, dist in ((900.0, 2.0), (-30.0, 3.0)):
        row = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
        row.update(source_file="yellow_tripdata_2024-03.parquet",
                   tpep_pickup_datetime=dt.datetime(2024, 3, 5, 12, 0), PULocationID=161,
                   DOLocationID=237, trip_distance=dist, total_amount=amount)
        planted.append(tuple(row[f.name] for f in TRIP_RECORD_SCHEMA.fields))
    records = own.unionByName(spark.createDataFrame(planted, TRIP_RECORD_SCHEMA))
    scores = md.anomaly_scores(tr.own_month_trips(records))
    assert scores.count() == tr.own_month_trips(records).count()
    plain = scores.where(F.col("reason").isNull())
    big = plain.where(F.col("total_amount") == 900.0).first()
    higher = plain.where(F.col("score") > big.score).count()
    assert higher <= 0.005 * plain.count()
    # A lone trip on its route and hour is measured against others of its length.
    lone = md.anomaly_scores(tr.own_month_trips(records.withColumn(
        "DOLocationID", F.when(F.col("total_amount") == 900.0, 9999).otherwise(F.col("DOLocationID"))))).where("reason IS NULL")
    assert lone.where(F.col("score") > lone.where("dropoff_zone = 9999").first().score).count() <= 0.005 * plain.count()
    refund = scores.where(F.col("total_amount") == -30.0).first()
    assert refund.reason == "negative_amount"


def test_demand_regression_matches_least_squares(spark, sf001):
    import numpy as np

    from tripweather.plans import trip_weather_jobs
    days = trip_weather_jobs._days(spark, sf001).where(
        F.col("temperature_2m_mean").isNotNull() & F.col("precipitation_sum").isNotNull()).collect()
    x = np.array([[1.0, r.temperature_2m_mean, r.precipitation_sum,
                   1.0 if r.date.isoweekday() >= 6 else 0.0] for r in days])
    y = np.array([float(r.trip_count) for r in days])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r.term: (r.coefficient, r.days)
           for r in trip_weather_jobs.demand_weather_regression(spark, sf001).collect()}
    for term, c in zip(["intercept", "temperature", "precipitation", "weekend"], coef):
        assert abs(got[term][0] - c) <= 1e-6 * max(1.0, abs(c))
        assert got[term][1] == len(days)


def test_zone_clusters_beat_a_shuffled_assignment(spark, sf001):
    import random

    import numpy as np
    own = tr.own_month_trips(read_table(spark, sf001, "trip_records"))
    prof = md.zone_profiles(own).collect()
    vec = {}
    for r in prof:
        vec.setdefault(r.pickup_zone, np.zeros(168))[r.how] = r.share
    clusters = {r.pickup_zone: r.cluster for r in md.zone_clusters(own).collect()}

    def cost(assign):
        total = 0.0
        for c in set(assign.values()):
            members = np.array([vec[z] for z, k in assign.items() if k == c])
            total += ((members - members.mean(axis=0)) ** 2).sum()
        return total

    zones = list(clusters)
    labels = list(clusters.values())
    random.Random(3).shuffle(labels)
    assert cost(clusters) < cost(dict(zip(zones, labels)))


def test_fares_are_predicted_in_one_pass_over_the_trips(spark, tmp_path):
    rows = []
    for k in range(120):
        row = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
        month = 4 + k % 2
        row.update(source_file=f"yellow_tripdata_2024-{month:02d}.parquet", tpep_pickup_datetime=dt.datetime(2024, month, 1 + k % 28, k % 24),
                   PULocationID=k % 3, DOLocationID=k % 5, trip_distance=1.0 + k % 7, total_amount=5.0 + 3 * (k % 7))
        rows.append(tuple(row.values()))
    spark.createDataFrame(rows, TRIP_RECORD_SCHEMA).write.parquet(f"{tmp_path}/trip_records.parquet")
    fares = model_jobs.fare_prediction(spark, str(tmp_path))
    assert fares._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert fares.where("predicted_amount IS NOT NULL").count() == 60
