"""Sources and sinks: landed trip files, JDBC round trip, archive source, CSV."""

from __future__ import annotations

import datetime as dt

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import same_rows
from tripweather.sources import jdbc, sinks
from tripweather.sources.tables import read_table
from tripweather.sources.weather_archive import read_weather_archive


def test_jdbc_round_trip_in_process_database(spark, odd):
    # An in-memory Derby database lives inside this JVM only; no server runs.
    url = "jdbc:derby:memory:tripweather_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    store = read_table(spark, odd, "weather_store").where(F.col("location_id") == "L000-00000")
    rows = store.select("location_id", "date", "temperature_2m_max")
    jdbc.write_jdbc(rows, url, "WEATHER", mode="overwrite", properties=props)
    back = jdbc.scan_jdbc(spark, url, "WEATHER", props, partition_column="DATE",
                          lower_bound="2024-01-01", upper_bound="2024-12-31", num_partitions=4,
                          push_down_predicate=False)
    assert back.rdd.getNumPartitions() == 4
    assert same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in rows.collect()]) is None


def test_weather_archive_source_splits_and_decodes(spark):
    from tripweather.operators import weather as wx

    def fake_archive(request):
        # Made-up archive response: the day index as every value, for the asked dates.
        start = dt.date.fromisoformat(request["start_date"])
        end = dt.date.fromisoformat(request["end_date"])
        n = (end - start).days + 1
        t0 = int(dt.datetime(start.year, start.month, start.day, 4).replace(
            tzinfo=dt.timezone.utc).timestamp())
        values = [float(start.toordinal() + i) for i in range(n)]
        payload = {"payload_id": start.toordinal(), "location_id": request["location_id"],
                   "latitude": request["latitude"], "longitude": request["longitude"],
                   "timezone": request["timezone"], "time_start": t0, "time_end": t0 + n * 86400,
                   "interval_seconds": 86400, "utc_offset_seconds": -14400,
                   "fetched_at": dt.datetime(2024, 9, 1)}
        for m in ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
                  "daylight_duration", "sunshine_duration", "precipitation_sum",
                  "precipitation_hours", "wind_speed_10m_max", "wind_gusts_10m_max"):
            payload[m] = values
        return payload

    req = [{"location_id": "X", "latitude": 40.7, "longitude": -74.0,
            "timezone": "America/New_York", "start_date": "2024-01-01",
            "end_date": "2024-03-10"}]
    payloads = read_weather_archive(spark, req, fake_archive, chunk_days=31)
    assert payloads.count() == 3
    days = wx.decode_payloads(payloads)
    got = sorted((r.date, r.temperature_2m_max) for r in days.collect())
    assert len(got) == 70
    assert got[0] == (dt.date(2024, 1, 1), float(dt.date(2024, 1, 1).toordinal()))
    assert got[-1][0] == dt.date(2024, 3, 10)


def test_csv_round_trip_keeps_gaps_empty(spark, tmp_path):
    df = spark.createDataFrame([("L", dt.date(2024, 1, 1), 1.5), ("L", dt.date(2024, 1, 2), None)],
                               "location_id string, date date, temperature_2m_max float")
    sinks.write_csv(df, str(tmp_path / "csv"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "csv").glob("*.csv")))
    assert "location_id,date,temperature_2m_max" in text
    assert "L,2024-01-02,\n" in text


def test_collect_records_guards_size(spark):
    small = spark.range(3).select(F.col("id").alias("hour"))
    assert sinks.collect_records(small) == [{"hour": 0}, {"hour": 1}, {"hour": 2}]
    try:
        sinks.collect_records(spark.range(30))
    except ValueError:
        pass
    else:
        raise AssertionError("a 30-row result must not be collected")


def test_weather_csv_export_round_trip(spark, odd):
    from tripweather.operators import weather as wx
    from tripweather.plans import weather_jobs
    from tripweather.schemas import MEASURES
    back = weather_jobs.export_weather_csv(spark, odd)
    typed = back.select("location_id", F.to_date("date").alias("date"),
                        *[F.col(m).cast("float").alias(m) for m in MEASURES])
    decoded = wx.latest_per_day(weather_jobs.decode_weather_payloads(spark, odd)).select(
        "location_id", "date", *MEASURES)
    assert same_rows([tuple(r) for r in typed.collect()],
                     [tuple(r) for r in decoded.collect()]) is None
