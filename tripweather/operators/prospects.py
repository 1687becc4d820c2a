"""What a free cab can expect to earn from a zone and hour onward.

A free cab takes any of the trips that start where and when it stands.  That trip
leads to another zone and hour, from which the cab may go on.  So what it can expect
is the mean of its next trip and of what follows, which is found in rounds: each puts
what is known of the places where trips end into those where they start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweather.functions.expressions import wall_micros

_MEASURES = ("amount", "hours")


def paid_links(trips: DataFrame, go_on: float) -> DataFrame:
    """How trips lead from one zone and hour to others, a row for each such pair.

    ``weight`` is the chance to get there and go on.  ``amount`` and ``hours`` are
    what the pair's trips add to the mean of all trips that start at the same place.
    """
    amount = F.col("total_amount")
    paid = trips.where(amount.isNotNull() & ~F.isnan(amount) & (F.abs(amount) < float("inf")))
    driven = (wall_micros("end") - wall_micros("start")) / 3.6e9
    pairs = paid.groupBy(
        F.col("PULocationID").alias("zone"), F.hour("start").alias("hour"), F.col("DOLocationID").alias("to_zone"), F.hour("end").alias("to_hour")
    ).agg(F.count("*").alias("n"), F.sum(amount).alias("amount"), F.sum(driven).alias("hours"))
    places = pairs.groupBy("zone", "hour").agg(F.sum("n").alias("trips"))
    return pairs.join(places, ["zone", "hour"]).select(
        "zone", "hour", "to_zone", "to_hour", "n", (F.lit(go_on) * F.col("n") / F.col("trips")).alias("weight"),
        *((F.col(m) / F.col("trips")).alias(m) for m in _MEASURES))


def _plain_rounds(links: DataFrame, rounds: int) -> DataFrame:
    """The expectations after so many trips, from joins alone."""
    known = links.groupBy("zone", "hour").agg(*(F.sum(m).alias(m) for m in _MEASURES))
    for i in range(1, rounds + 1):
        after = known.select(F.col("zone").alias("to_zone"), F.col("hour").alias("to_hour"), *(F.col(m).alias(f"later_{m}") for m in _MEASURES))
        known = links.join(after, ["to_zone", "to_hour"], "left").groupBy("zone", "hour").agg(
            *(F.sum(F.col(m) + F.col("weight") * F.coalesce(f"later_{m}", F.lit(0.0))).alias(m) for m in _MEASURES))
        known = known.checkpoint() if i % 5 == 0 else known
    return known


def _later(links: DataFrame, values: np.ndarray) -> np.ndarray:
    """What follows a place's next trip, where ``values`` are expected at each place; the last one is nowhere."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(values)
        for batch in batches:
            at, to, weight = (c.to_numpy() for c in batch.columns)
            sums += np.stack([np.bincount(at, weight * v[to], len(v)) for v in values.T], axis=1)
        own = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(own), *map(pa.array, sums[own].T)], names=["at", *_MEASURES])

    found = links.mapInArrow(summed, "at bigint, amount double, hours double").toArrow()
    return np.stack([np.bincount(found["at"].to_numpy(), found[m].to_numpy(), len(values)) for m in _MEASURES], axis=1)


def _least_change(rounds: np.ndarray) -> np.ndarray:
    """The mix of the values of some rounds that another round would change least."""
    changes = np.diff(rounds, axis=0)
    share = np.linalg.lstsq((changes[:-1] - changes[-1]).T, -changes[-1], rcond=None)[0]
    return rounds[-1] + share @ (rounds[1:-1] - rounds[-1])


def _mixed_rounds(links: DataFrame, places: DataFrame, go_on: float, tolerance: float) -> DataFrame:
    """The expectations, with one value for each place sent to the links in every round."""
    table = places.toPandas()
    nowhere = len(table)
    numbers = places.sparkSession.createDataFrame(table[["zone", "hour"]].assign(at=range(nowhere)), "zone int, hour int, at long")
    ends = numbers.select(F.col("zone").alias("to_zone"), F.col("hour").alias("to_hour"), F.col("at").alias("to"))
    numbered = links.join(numbers, ["zone", "hour"]).join(ends, ["to_zone", "to_hour"], "left").select(
        "at", F.coalesce("to", F.lit(nowhere)).alias("to"), "weight").repartition("at").checkpoint()
    own = np.vstack([table[list(_MEASURES)].to_numpy(), np.zeros((1, len(_MEASURES)))])
    values = own
    while nowhere:
        rounds = [values]
        for _ in range(5):
            rounds.append(own + _later(numbered, rounds[-1]))
        values = rounds[-1]
        missing = np.abs(values - rounds[-2]).max(axis=0) * go_on / (1 - go_on)
        if (missing <= tolerance * np.abs(values).max(axis=0)).all():
            break
        values = np.stack([_least_change(np.stack([r[:, m] for r in rounds])) for m in range(len(_MEASURES))], axis=1)
    table[list(_MEASURES)] = values[:nowhere]
    return places.sparkSession.createDataFrame(table[["zone", "hour", *_MEASURES]], "zone int, hour int, amount double, hours double")


def free_cab_prospects(trips: DataFrame, go_on: float = 0.9, tolerance: float = 1e-9, max_sent_places: int = 1_000_000) -> DataFrame:
    """The expected amount and hours of all trips that a cab makes from each zone and hour onward.

    ``trips`` have ``start``, ``end``, ``total_amount`` and the zones of both.  After
    each trip the cab goes on with the chance ``go_on``, below 1, and it stops where
    no trip starts.  Trips without a finite amount are left out.

    Every round brings the values nearer by at least ``go_on``, which bounds what is
    still missing to ``tolerance`` of the largest value.  A city has 24 places for each
    zone, however many trips; up to ``max_sent_places`` of them, their values are sent
    to the links, and mixed to need fewer rounds.  Beyond that, rounds are joins.
    """
    links = paid_links(trips, go_on).checkpoint()
    places = links.groupBy("zone", "hour").agg(F.sum("n").alias("trips"), *(F.sum(m).alias(m) for m in _MEASURES)).checkpoint()
    if places.count() <= max_sent_places:
        known = _mixed_rounds(links, places, go_on, tolerance)
    else:
        known = _plain_rounds(links, math.ceil(math.log(tolerance * (1 - go_on), go_on)))
    return places.select("zone", "hour", "trips").join(known, ["zone", "hour"]).select(
        "zone", "hour", "trips", F.col("amount").alias("expected_amount"), F.col("hours").alias("expected_hours"))
