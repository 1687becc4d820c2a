"""Sinks: CSV export with a header, and handing a small result to a caller."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV files with a header; NULL values become empty fields."""
    (df.write.mode(mode).option("header", True).option("nullValue", "")
     .option("emptyValue", "").csv(path))


def collect_records(df: DataFrame, limit: int = 24) -> list[dict]:
    """Rows of a small result as dicts, for a caller that renders them.

    Hourly answers have at most 24 rows; ``limit`` guards against calling
    this on anything larger.
    """
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"result has more than {limit} rows; write it to a table instead")
    return [r.asDict() for r in rows]
