"""Identity of weather responses: the same location, axis and array content.

Grouping on the content columns is exact: Spark treats NaN as equal to
NaN and NULL as equal to NULL when grouping, which is the identity wanted.
A 64-bit hash of the content is used only to spread rows across the
shuffle; equal hashes are still compared on the full content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweather.schemas import MEASURES

IDENTITY = ["location_id", "time_start", "time_end", "interval_seconds",
            "utc_offset_seconds", *MEASURES]


def identity_groups(payloads: DataFrame) -> DataFrame:
    """One row per distinct content: kept (smallest) payload and group size."""
    keep = F.min_by(F.struct("payload_id", "fetched_at"), F.col("payload_id"))
    return (payloads.groupBy(*IDENTITY)
            .agg(keep.alias("k"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("k.payload_id").alias("payload_id"), "location_id", "time_start",
                    "time_end", F.col("k.fetched_at").alias("fetched_at"), "copies"))


def content_hash() -> F.Column:
    """64-bit hash of a response's content, -0.0 folded into 0.0 first."""
    cols = [F.col(c) for c in IDENTITY[:5]]
    cols += [F.transform(F.col(m), lambda x: F.when(x == 0, F.lit(0.0).cast("float"))
                         .otherwise(x)) for m in MEASURES]
    return F.xxhash64(*cols)


def duplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Responses whose content repeats, with the kept (smallest) id and group size.

    Only ids and a content hash are shuffled to find repeated content; the
    wide array columns of the few candidates are then compared exactly.
    """
    hashed = payloads.select("payload_id", *IDENTITY, content_hash().alias("h"))
    repeated = (hashed.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= 2).select("h"))
    w = Window.partitionBy("h", *IDENTITY)
    return (hashed.join(repeated, "h", "left_semi")
            .select("payload_id", F.min("payload_id").over(w).alias("kept_payload_id"),
                    F.count(F.lit(1)).over(w).alias("copies"))
            .where(F.col("copies") >= 2))
