"""Physical plans: pruning and pushdown reach the scans, joins are planned as intended."""

from __future__ import annotations


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_query_prunes_month_and_pushes_day(spark, sf001):
    from tripweather.plans import trip_service
    plan = _plan(trip_service.hourly_trip_counts(spark, sf001, day="2024-03-15"))
    assert "PartitionFilters: [isnotnull(source_month" in plan
    assert "source_month#" in plan and "= 2024-03)" in plan
    assert "EqualTo(pickup_date,2024-03-15)" in plan
    assert "ReadSchema: struct<pickup_ts:timestamp_ntz,pickup_date:date>" in plan


def test_route_query_pushes_zones(spark, sf001):
    from tripweather.plans import trip_service
    plan = _plan(trip_service.route_hourly_fares(spark, sf001, "2024-03-15", 161, 264, 3.0))
    for f in ("EqualTo(pickup_zone,161)", "EqualTo(dropoff_zone,264)",
              "LessThanOrEqual(trip_distance,3.0)"):
        assert f in plan


def test_trip_weather_broadcasts_daily_counts(spark, sf001):
    from tripweather.plans import trip_weather_jobs
    plan = _plan(trip_weather_jobs.monthly_trip_weather(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "EqualTo(location_id,L000-00000)" in plan
    # Trips come from the month's partition of the trip store only.
    assert "PartitionFilters: [isnotnull(source_month" in plan
    assert "GreaterThanOrEqual(pickup_date,2024-03-01)" in plan


def test_whole_table_jobs_read_only_needed_columns(spark, sf001):
    from tripweather.plans import trip_analytics
    plan = _plan(trip_analytics.hourly_counts_all_days(spark, sf001))
    assert "ReadSchema: struct<source_file:string,tpep_pickup_datetime:timestamp_ntz>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def _steps_before_shuffle(df) -> list[str]:
    """What is done to whole trip records between their scan and their first shuffle."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(k for k, line in enumerate(lines) if "FileScan" in line and "store_and_fwd_flag#" in line)
    shuffle = max(k for k in range(scan) if "- Exchange" in lines[k])
    return lines[shuffle + 1:scan + 1]


def test_repeats_are_not_gathered_over_a_whole_file_split(spark, tmp_path):
    from tripweather.plans import trip_analytics
    from tripweather.schemas import TRIP_RECORD_SCHEMA
    spark.createDataFrame([], TRIP_RECORD_SCHEMA).write.parquet(f"{tmp_path}/trip_records.parquet")
    steps = _steps_before_shuffle(trip_analytics.duplicate_trip_rows(spark, str(tmp_path)))
    assert not any("Aggregate" in step for step in steps)


def test_quality_profile_gathers_no_whole_file_split(spark, tmp_path):
    from tripweather.plans import trip_analytics
    from tripweather.schemas import TRIP_RECORD_SCHEMA
    spark.createDataFrame([], TRIP_RECORD_SCHEMA).write.parquet(f"{tmp_path}/trip_records.parquet")
    steps = _steps_before_shuffle(trip_analytics.trip_quality_profile(spark, str(tmp_path)))
    assert not any("Aggregate" in step for step in steps)


def test_only_repeated_rows_are_grouped(spark, tmp_path):
    from tripweather.plans import trip_analytics
    from tripweather.schemas import TRIP_RECORD_SCHEMA
    spark.createDataFrame([], TRIP_RECORD_SCHEMA).write.parquet(f"{tmp_path}/trip_records.parquet")
    for job in (trip_analytics.trip_quality_profile, trip_analytics.duplicate_trip_rows):
        df = job(spark, str(tmp_path))
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        shuffle = lines.index(_steps_before_shuffle(df)[0]) - 1
        first = next(line for line in reversed(lines[:shuffle]) if "Aggregate" in line or "Filter" in line)
        assert "Filter" in first
