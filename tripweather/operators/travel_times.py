"""How long trips take, explained by their route, the hour of the week and rain.

The logarithm of a trip's duration is the sum of a term for its route, a term for
its hour of the week and an effect of the rain in that hour.  All terms are fitted
together by least squares.  Each route's mean is taken out of its trips first, so
that only the hours and the rain are left to solve for, however many routes there
are.  What that takes from the trips are sums over each route and hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.functions.expressions import wall_micros

WEEK_HOURS = 168
_RAIN, _LOG, _TERMS = WEEK_HOURS, WEEK_HOURS + 1, WEEK_HOURS + 2
_ROUTE = ["PULocationID", "DOLocationID"]

#: Shares of a term's variation below this are rounding errors, not variation.
_ROUNDING = 1e-12


def route_hours(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """The trips of each reading and route: their number ``n`` and the sum ``log`` of their log durations.

    Trips in hours without a reading are left out.
    """
    log = F.log((wall_micros("end") - wall_micros("start")) / 1e6)
    sums = trips.groupBy(F.to_date("start").alias("day"), F.hour("start").alias("hour"), *_ROUTE).agg(
        F.count("*").alias("n"), F.sum(log).alias("log"))
    return sums.join(readings, ["day", "hour"]).select(
        "observed_at", F.col("precipitation").cast("double").alias("rain"),
        ((F.dayofweek("day") - 1) * 24 + F.col("hour")).alias("week_hour"), *_ROUTE, "n", "log")


def _moments_within_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products of all terms over the trips, with each route's mean taken out."""
    total = np.zeros((_TERMS, _TERMS))
    for batch in batches:
        lists = batch.column(0)
        route = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        hour, n, rain, log, rain_rain, rain_log = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
        sums = np.zeros((len(lists), _TERMS))
        sums[route, hour] = n
        for term, values in ((_RAIN, rain), (_LOG, log)):
            sums[:, term] = np.bincount(route, values, len(lists))
            by_hour = np.bincount(hour, values, WEEK_HOURS)
            total[:WEEK_HOURS, term] += by_hour
            total[term, :WEEK_HOURS] += by_hour
        total[np.arange(WEEK_HOURS), np.arange(WEEK_HOURS)] += np.bincount(hour, n, WEEK_HOURS)
        total[_RAIN, _RAIN] += rain_rain.sum()
        total[_RAIN, _LOG] += rain_log.sum()
        total -= sums.T @ (sums / np.bincount(route, n, len(lists))[:, None])
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])


def fit_hours_and_rain(cells: DataFrame) -> tuple[np.ndarray, float]:
    """The terms of the hours of the week and the effect of a millimetre of rain.

    The effect is 0 where the trips leave it open, as when it never rained.
    """
    n, rain, log = F.col("n"), F.col("rain"), F.col("log")
    hours = cells.groupBy(*_ROUTE, "week_hour").agg(
        F.sum(n).cast("double").alias("n"), F.sum(n * rain).alias("rain"), F.sum(log).alias("log"),
        F.sum(n * rain * rain).alias("rain_rain"), F.sum(rain * log).alias("rain_log"))
    routes = hours.groupBy(*_ROUTE).agg(F.collect_list(F.struct("week_hour", "n", "rain", "log", "rain_rain", "rain_log")).alias("hours"))
    sums = routes.select("hours").mapInArrow(_moments_within_routes, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    found = sums.toArrow()  # as many as there are pairs of terms
    moments = np.zeros(_TERMS * _TERMS)
    moments[found["at"].to_numpy()] = found["value"].to_numpy()
    moments = moments.reshape(_TERMS, _TERMS)
    trips, rain_squares = np.zeros(WEEK_HOURS), 0.0
    for r in cells.groupBy("week_hour").agg(F.sum("n").alias("n"), F.sum(n * rain * rain).alias("squares")).collect():
        trips[r.week_hour], rain_squares = r.n, rain_squares + r.squares
    scale = np.divide(1, np.sqrt(trips), out=np.zeros(WEEK_HOURS), where=trips > 0)
    between = moments[:WEEK_HOURS, :WEEK_HOURS] * scale * scale[:, None]
    solve = np.linalg.pinv(between, rcond=_ROUNDING, hermitian=True) * scale * scale[:, None]
    with_rain, with_log = moments[:WEEK_HOURS, _RAIN], moments[:WEEK_HOURS, _LOG]
    free = moments[_RAIN, _RAIN] - with_rain @ solve @ with_rain
    effect = (moments[_RAIN, _LOG] - with_rain @ solve @ with_log) / free if free > 100 * _ROUNDING * rain_squares else 0.0
    return solve @ (with_log - effect * with_rain), float(effect)


def rain_travel_times(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """For each reading with trips, how much its rain lengthens them and how much longer still they took.

    ``trips`` have ``start``, ``end`` and the zones of their route; ``readings`` have
    ``observed_at``, ``precipitation`` and their wall-clock ``day`` and ``hour``.
    ``rain_factor`` is the effect of the rain, and ``delay`` the geometric mean of
    each trip's duration divided by the one expected.  No trips give no rows.
    """
    cells = route_hours(trips, readings).checkpoint()
    hours, effect = fit_hours_and_rain(cells)
    term = F.array(*(F.lit(float(h)) for h in hours))[F.col("week_hour")]
    rest = cells.withColumn("rest", F.col("log") - F.col("n") * (term + effect * F.col("rain")))
    routes = rest.groupBy(*_ROUTE).agg((F.sum("rest") / F.sum("n")).alias("route"))
    late = F.sum(F.col("rest") - F.col("n") * F.col("route")) / F.sum("n")
    return rest.join(routes, _ROUTE).groupBy("observed_at", "rain").agg(F.sum("n").alias("trips"), F.exp(late).alias("delay")).select(
        "observed_at", "trips", F.exp(effect * F.col("rain")).alias("rain_factor"), "delay")
