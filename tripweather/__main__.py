"""Run one job over a data folder and write its result.

    python -m tripweather JOB DATA_DIR OUTPUT [--format parquet|csv|show]

JOB is the name of a job function in ``tripweather.plans`` (for example
``hourly_trip_counts`` or ``answer_requests``).  The session takes its
master and settings from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ["trip_service", "trip_analytics", "catalog_jobs", "trip_weather_jobs",
           "weather_jobs", "zone_jobs", "model_jobs", "streaming_jobs"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"tripweather.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tripweather")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    args = parser.parse_args(argv)
    from tripweather.session import build_session
    spark = build_session(app_name=f"tripweather-{args.job}")
    df = find_job(args.job)(spark, args.data_dir)
    if args.format == "show" or not args.output:
        df.show(50, truncate=False)
    elif args.format == "csv":
        df.write.option("header", True).csv(args.output)
    else:
        df.write.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
