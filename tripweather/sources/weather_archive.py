"""A Python data source for a daily weather archive service.

Reading ``spark.read.format("weather_archive")`` with a list of requests
(location, point, zone, date range) splits every request into date chunks
and fetches each chunk in its own task, so many locations and long ranges
load in parallel.  The fetch itself is a function given by the caller
(for example an HTTP client with caching and retries); it returns the
service's response for one chunk as a dict shaped like a
``weather_payloads`` row.  Nothing is fetched on the driver.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tripweather.schemas import WEATHER_PAYLOAD_SCHEMA

class _Chunk(InputPartition):
    def __init__(self, request: dict):
        super().__init__(request)
        self.request = request


def _chunks(request: dict, days: int) -> list[dict]:
    start = _dt.date.fromisoformat(request["start_date"])
    end = _dt.date.fromisoformat(request["end_date"])
    out = []
    while start <= end:
        stop = min(end, start + _dt.timedelta(days=days - 1))
        out.append({**request, "start_date": start.isoformat(), "end_date": stop.isoformat()})
        start = stop + _dt.timedelta(days=1)
    return out


class WeatherArchiveReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Callable[[dict], dict]):
        self.requests = json.loads(options["requests"])
        self.chunk_days = int(options.get("chunk_days", "31"))
        self.fetch = fetch

    def partitions(self):
        return [_Chunk(c) for r in self.requests for c in _chunks(r, self.chunk_days)]

    def read(self, partition):
        payload = self.fetch(partition.request)
        yield tuple(payload.get(f.name) for f in WEATHER_PAYLOAD_SCHEMA.fields)


class WeatherArchiveSource(DataSource):
    """``spark.read.format("weather_archive").option("requests", json)``.

    Subclasses set ``fetch``; ``archive_source`` builds one around a
    function, and the class travels to the workers with the function.
    """

    fetch: Callable[[dict], dict] | None = None

    @classmethod
    def name(cls):
        return "weather_archive"

    def schema(self):
        return WEATHER_PAYLOAD_SCHEMA

    def reader(self, schema):
        if self.fetch is None:
            raise ValueError("no fetch function: build the source with archive_source(fetch)")
        return WeatherArchiveReader(dict(self.options), type(self).fetch)


def archive_source(fetch: Callable[[dict], dict]) -> type:
    """A weather archive data source class that fetches with ``fetch``."""
    return type("WeatherArchiveFetching", (WeatherArchiveSource,), {"fetch": staticmethod(fetch)})


def read_weather_archive(spark, requests: list[dict], fetch: Callable[[dict], dict],
                         chunk_days: int = 31):
    """Payload rows for the requests, fetched in parallel per date chunk."""
    spark.dataSource.register(archive_source(fetch))
    return (spark.read.format("weather_archive").option("requests", json.dumps(requests))
            .option("chunk_days", str(chunk_days)).load())
