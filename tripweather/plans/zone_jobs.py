"""Zone-level jobs: flow rank, hop distance and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripweather.operators import fleet, graph, prospects, sketches
from tripweather.operators import trips as tr
from tripweather.sources.tables import read_table

HOT_ZONE = 161


def _own(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.own_month_trips(read_table(spark, data_dir, "trip_records"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.flow_rank(_own(spark, data_dir))


def zone_hops_from_hot(spark: SparkSession, data_dir: str, source: int = HOT_ZONE) -> DataFrame:
    return graph.hops_from(_own(spark, data_dir), source)


def free_cab_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a free cab can expect to earn from each zone and hour onward, later trips included."""
    return prospects.free_cab_prospects(fleet.driven_trips(read_table(spark, data_dir, "trip_records")))


def approx_median_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_median_by_hour(_own(spark, data_dir))


def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes(_own(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_routes(_own(spark, data_dir))
