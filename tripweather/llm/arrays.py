"""Array expressions whose cost grows with the array and not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that a running result is built up from at once.
CHUNK = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses ``value`` many times but has it evaluated once."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, kind: str, advance: Callable[[Column, Column], Column],
            emit: Callable[[Column, Column], Column]) -> Column:
    """What ``emit(state, item)``, of type ``kind``, gives for each item, with the state that all items before it lead to.

    Appending to an array copies it, so results are gathered in short chunks.
    """
    def chunk(items: Column, state: Column) -> Column:
        return F.aggregate(items, F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("out")), lambda s, x: F.struct(
            advance(s["state"], x).alias("state"), F.concat(s["out"], F.array(emit(s["state"], x))).alias("out")))

    def whole(items: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(CHUNK)), lambda i: F.slice(items, i, CHUNK))
        return F.flatten(F.aggregate(
            chunks, F.struct(start.alias("state"), F.array().cast(f"array<array<{kind}>>").alias("out")),
            lambda s, c: bound(chunk(c, s["state"]), lambda r: F.struct(
                r["state"].alias("state"), F.concat(s["out"], F.array(r["out"])).alias("out"))),
            lambda s: s["out"]))

    return bound(items, whole)
