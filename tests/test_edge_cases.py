"""Hand-written rows for the tricky rules: day boundaries, caps, ties, NULLs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tripweather.operators import trips as tr
from tripweather.operators import weather as wx
from tripweather.schemas import MEASURES, TRIP_RECORD_SCHEMA
from tripweather.schemas import WEATHER_PAYLOAD_SCHEMA

JAN = "yellow_tripdata_2024-01.parquet"
EDGE_TRIPS = [
    ("2024-01-15 00:00:00", 1, 2, 0.0, 10.00),      # start of day; zero distance
    ("2024-01-15 07:10:00", 1, 2, 2.5, 8.00),       # on the cap
    ("2024-01-15 07:50:00", 1, 2, 2.6, 10.00),      # just over it
    ("2024-01-15 08:00:00", 1, 2, 1.0, None),       # an hour whose mean is NULL
    ("2024-01-15 09:00:00", 1, 2, None, 9.00),      # ties with 07:00; no distance
    ("2024-01-15 23:59:59.999999", 1, 2, 30.0, 1234.50),  # end of day
    ("2024-01-15 07:20:00", 2, 1, 1.0, -5.00),      # reverse route; a refund
    ("2024-01-16 00:00:00", 1, 2, 1.0, 1.00),       # next day
    ("2023-12-31 23:59:00", 1, 2, 1.0, 1.00),       # stray row from another month
    (None, 1, 2, 1.0, 1.00),
]


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


@pytest.fixture(scope="module")
def records(spark):
    rows = []
    for ts, pu, do, dist, amount in EDGE_TRIPS:
        row = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
        row.update(source_file=JAN, tpep_pickup_datetime=_ts(ts), PULocationID=pu,
                   DOLocationID=do, trip_distance=dist, total_amount=amount)
        rows.append(tuple(row[f.name] for f in TRIP_RECORD_SCHEMA.fields))
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)


def _day(records):
    return tr.trips_on_day(tr.trips_from_records(records), "2024-01-15")


def test_hourly_counts(records):
    got = [tuple(r) for r in tr.count_by_hour(_day(records)).collect()]
    assert got == [("00:00", 1), ("07:00", 3), ("08:00", 1), ("09:00", 1), ("23:00", 1)]


def test_route_fares(records):
    got = [(r.hour, r.average_fare) for r in
           tr.fares_by_hour(tr.route_filter(_day(records), 1, 2)).collect()]
    assert got == [("00:00", "10.00"), ("07:00", "9.00"), ("08:00", None), ("09:00", "9.00"),
                   ("23:00", "1,234.50")]


def test_cheapest_hour_ties_and_nulls(records):
    fares = tr.fares_by_hour(tr.route_filter(_day(records), 1, 2))
    assert [(r.hour, r.average_fare) for r in tr.cheapest_hour(fares).collect()] == [
        ("07:00", "9.00")]
    reverse = tr.fares_by_hour(tr.route_filter(_day(records), 2, 1))
    assert [(r.hour, r.average_fare) for r in tr.cheapest_hour(reverse).collect()] == [
        ("07:00", "-5.00")]


def test_distance_cap(records):
    capped = tr.fares_by_hour(tr.route_filter(_day(records), 1, 2, 2.5))
    assert [(r.hour, r.average_fare) for r in capped.collect()] == [
        ("00:00", "10.00"), ("07:00", "8.00"), ("08:00", None)]
    zero = tr.fares_by_hour(tr.route_filter(_day(records), 1, 2, 0.0))
    assert [(r.hour, r.average_fare) for r in zero.collect()] == [("00:00", "10.00")]
    assert tr.fares_by_hour(tr.route_filter(_day(records), 3, 3)).count() == 0


def test_daily_counts_own_month(records):
    got = {r.pickup_date: r.trip_count
           for r in tr.daily_counts(tr.own_month_trips(records)).collect()}
    assert got == {dt.date(2024, 1, 15): 7, dt.date(2024, 1, 16): 1}


def test_money_text_rounds_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1234.5,), (-1234.5,)], "x double")
    got = [r[0] for r in df.select(tr.money_text("x")).collect()]
    assert got == ["0.12", "2.67", "1,234.50", "-1,234.50"]


def test_exact_mean_is_order_independent(spark):
    # 1.00 and 1.01: the mean lies on a half cent and prints as the nearest double.
    df = spark.createDataFrame([(1.0,), (1.01,)], "x double").repartition(2)
    r = df.agg(tr.exact_mean("x").alias("m")).first()
    assert r.m == 1.005


REQUESTS = [
    (None, "1", "2", None, "missing_date"),
    ("2024-01-15", None, None, None, "bad_date"),
    ("20240230", None, None, None, "bad_date"),
    ("20081231", None, None, None, "date_out_of_range"),
    ("20240601", "1", None, None, "date_out_of_range"),
    ("20240115", "1", None, None, "incomplete_route"),
    ("20240115", "7.0", "2", None, "bad_zone"),
    ("20240115", "0", "2", None, "zone_out_of_range"),
    ("20240115", "1", "266", None, "zone_out_of_range"),
    ("20240115", "1", "2", "abc", "bad_distance"),
    ("20240115", None, None, "abc", "ok"),
    ("20090101", None, None, None, "ok"),
    ("20240531", "1", "265", "0", "ok"),
    ("", "", "", "", "missing_date"),
    ("２０２４０１１５", None, None, None, "bad_date"),
    ("20240115", " 12 ", "+5", " 1e1 ", "ok"),
    ("20240115", "99999999999", "5", None, "bad_zone"),
    ("20240115", "1", "2", "Infinity", "bad_distance"),
    ("20240115", "1", "2", "1e999", "bad_distance"),
]


def _payload(spark, start, end, values, offset=-14400):
    row = {"payload_id": 1, "location_id": "L", "latitude": 0.0, "longitude": 0.0,
           "timezone": "UTC", "time_start": start, "time_end": end, "interval_seconds": 86400,
           "utc_offset_seconds": offset, "fetched_at": dt.datetime(2024, 1, 5)}
    row.update({m: values for m in MEASURES})
    return spark.createDataFrame([tuple(row[f.name] for f in WEATHER_PAYLOAD_SCHEMA.fields)],
                                 WEATHER_PAYLOAD_SCHEMA)


def test_decode_payload_dates_and_gaps(spark):
    p = _payload(spark, 1704081600, 1704340800, [1.5, float("nan"), -1.0])
    got = [(r.date, r.temperature_2m_max) for r in wx.decode_payloads(p).orderBy("date").collect()]
    assert got == [(dt.date(2024, 1, 1), 1.5), (dt.date(2024, 1, 2), None),
                   (dt.date(2024, 1, 3), -1.0)]
    filled = wx.fill_missing(wx.decode_payloads(p)).orderBy("date").collect()
    assert [r.temperature_2m_max for r in filled] == [1.5, -1.0, -1.0]


def test_decode_payload_later_axis_same_dates(spark):
    p = _payload(spark, 1704085200, 1704344400, [1.5, 2.5, 3.5])
    dates = [r.date for r in wx.decode_payloads(p).orderBy("date").collect()]
    assert dates == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)]


def test_short_array_is_rejected(spark):
    p = _payload(spark, 1704081600, 1704340800, [1.5, 2.5])
    assert wx.decode_payloads(p).count() == 0
    r = wx.reject_payloads(p).first()
    assert (r.steps, r.reason, r.bad_measures) == (3, "length_mismatch", MEASURES)


def test_run_calendar():
    from tripweather.functions.expressions import last_complete_month, months_between
    assert last_complete_month("2024-03-01") == "2024-02"
    assert last_complete_month(dt.date(2024, 1, 15)) == "2023-12"
    assert months_between("2023-11", "2024-02") == ["2023-11", "2023-12", "2024-01", "2024-02"]


def test_duplicates_treat_signed_zero_nan_and_null_as_equal(spark):
    from tripweather.operators import quality as qa
    base = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
    rows = []
    for amount, tip in ((0.0, float("nan")), (-0.0, float("nan")), (5.0, None), (5.0, None),
                        (6.0, 1.0)):
        r = dict(base, source_file=JAN, PULocationID=1, DOLocationID=2, trip_distance=1.0,
                 total_amount=amount, tip_amount=tip)
        rows.append(tuple(r[f.name] for f in TRIP_RECORD_SCHEMA.fields))
    df = spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)
    got = sorted((r.total_amount, r.copies) for r in qa.duplicate_rows(df).collect())
    assert got == [(0.0, 2), (5.0, 2)]
    profile = qa.quality_profile(df).first()
    assert (profile.rows, profile.repeat_rows) == (5, 2)


def test_file_month_from_names(spark):
    from tripweather.functions.expressions import file_month, month_number
    names = ["yellow_tripdata_2024-03.parquet", "s3://bucket/x/yellow_tripdata_2009-12.parquet",
             "yellow_tripdata_2024-13.parquet", "trips_2024-02_fixed.parquet", "notes.txt", None]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = [(r.m, r.n) for r in df.select(file_month("source_file").alias("m"))
           .select("m", month_number(F.col("m")).alias("n")).collect()]
    assert got == [("2024-03", 202403), ("2009-12", 200912), ("2024-13", 202413),
                   ("2024-02", 202402), (None, None), (None, None)]


def test_copies_of_frequent_rows_are_added_up_across_partitions(spark):
    from tripweather.operators import quality as qa
    rows = []
    for pickup, zone, copies in (("2024-01-05 10:00:00", 1, 90), ("2024-01-05 10:00:00", 2, 1), (None, 3, 40),
                                 ("2024-01-06 11:00:00", 4, 2), ("2024-01-07 12:00:00", 5, 1)):
        row = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
        row.update(source_file=JAN, tpep_pickup_datetime=_ts(pickup), PULocationID=zone, DOLocationID=1, trip_distance=1.0)
        rows += [tuple(row.values())] * copies
    records = spark.createDataFrame(rows, TRIP_RECORD_SCHEMA).repartition(5)
    for crowd in (10, 1_000_000):
        found = qa.duplicate_rows(records, crowd)
        assert sorted((r.PULocationID, r.copies) for r in found.collect()) == [(1, 90), (3, 40), (4, 2)]


def test_file_month_numbers_are_those_of_the_text(spark):
    from tripweather.functions.expressions import file_month, file_month_number, month_number
    names = ["yellow_tripdata_2024-03.parquet", "yellow_tripdata_2024-13.parquet", "yellow_tripdata_2024-00.parquet",
             "trips_2024-02_fixed.parquet", "x_2023-04_2024- 5.parquet", "2023-04_-202-05.parquet", "2023-04_abcd-05.parquet",
             "2023-04_2024--5.parquet", "2024-03.parquet", "03.parquet", "notes.txt", "", None]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = df.select(file_month_number().alias("n"), month_number(file_month("source_file")).alias("text")).collect()
    assert [r.n for r in got] == [r.text for r in got]
    assert got[0].n == 202403 and got[3].n == 202402 and got[-1].n is None


def test_copies_with_zeros_of_either_sign_and_nan_are_equal(spark):
    from tripweather.operators import quality as qa
    rows = []
    for zone, distances in ((1, (0.0, -0.0, 0.0)), (2, (float("nan"), float("nan"))), (3, (0.0, 1.0))):
        for distance in distances:
            row = {f.name: None for f in TRIP_RECORD_SCHEMA.fields}
            row.update(source_file=JAN, PULocationID=zone, DOLocationID=1, trip_distance=distance)
            rows.append(tuple(row.values()))
    records = spark.createDataFrame(rows, TRIP_RECORD_SCHEMA).repartition(3)
    for crowd in (1, 1_000_000):
        assert sorted((r.PULocationID, r.copies) for r in qa.duplicate_rows(records, crowd).collect()) == [(1, 3), (2, 2)]
