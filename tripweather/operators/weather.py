"""Weather operators: decoding responses, typing CSV text, dedupe and merges.

A weather response holds an evenly spaced time axis and nine parallel
arrays read by position.  Decoding explodes the axis into one row per
step with built-in array functions; nothing leaves the JVM.  The stored
table may hold a location-day several times, so every reader that needs
one row per day goes through ``dedupe_store`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweather.functions.expressions import nan_to_null, parse_float, strip_space
from tripweather.schemas import MEASURES

_DAY_SECONDS = 86400


def axis_steps(start: Column | str = "time_start", end: Column | str = "time_end",
               step: Column | str = "interval_seconds") -> Column:
    """Number of k >= 0 with start + k * step < end (0 for an empty axis)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    i = F.col(step) if isinstance(step, str) else step
    return F.when((e > s) & (i > 0), F.floor((e - s - 1) / i) + 1).otherwise(F.lit(0)).cast("long")


def _bad_measures(n: Column) -> Column:
    flags = [F.when(F.col(m).isNotNull() & (F.size(m) != n), F.lit(m)) for m in MEASURES]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def with_usability(payloads: DataFrame) -> DataFrame:
    """Add ``steps`` and ``bad_measures``; a payload is usable when steps > 0
    and no measure array has a different length."""
    return (payloads.withColumn("steps", axis_steps())
            .withColumn("bad_measures", _bad_measures(F.col("steps"))))


def _is_usable() -> Column:
    return (F.col("steps") > 0) & (F.size("bad_measures") == 0)


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """One row per step of every usable payload.

    The date of step k is the UTC calendar date of
    ``time_start + k * interval_seconds + utc_offset_seconds``.  NaN
    elements and the elements of a NULL array become NULL.
    """
    usable = with_usability(payloads).where(_is_usable())
    k = F.col("k")
    epoch = F.col("time_start") + k * F.col("interval_seconds") + F.col("utc_offset_seconds")
    day = F.date_from_unix_date(F.floor(epoch / _DAY_SECONDS).cast("int"))
    measures = [nan_to_null(F.element_at(F.col(m), (k + 1).cast("int"))).cast("float").alias(m)
                for m in MEASURES]
    return (usable
            .select("payload_id", "location_id", "fetched_at", "time_start",
                    "interval_seconds", "utc_offset_seconds", *MEASURES,
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("steps") - 1)).alias("k"))
            .select("payload_id", "location_id", "fetched_at", day.alias("date"), *measures))


def reject_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot be decoded, with the reason."""
    return (with_usability(payloads).where(~_is_usable())
            .select("payload_id", "location_id", "steps",
                    F.when(F.col("steps") == 0, "empty_axis")
                    .otherwise("length_mismatch").alias("reason"),
                    "bad_measures"))


def latest_per_day(decoded: DataFrame, earliest: bool = False) -> DataFrame:
    """One decoded row per (location_id, date): latest fetched_at, then larger id.

    With ``earliest`` the earliest-fetched row wins, ties to the smaller id.
    An ordinary aggregate, so it is combined map-side before the shuffle.
    """
    order = F.struct("fetched_at", "payload_id")
    row = F.struct("payload_id", "fetched_at", *MEASURES)
    pick = F.min_by(row, order) if earliest else F.max_by(row, order)
    return (decoded.groupBy("location_id", "date").agg(pick.alias("w"))
            .select("location_id", "date", "w.payload_id", "w.fetched_at",
                    *[F.col("w." + m).alias(m) for m in MEASURES]))


def dedupe_store(store: DataFrame) -> DataFrame:
    """One row per (location_id, date): the most recently loaded values.

    Among rows sharing the latest ``loaded_at`` the largest non-NULL value
    of each measure wins.  ``max`` over (loaded_at, is-not-null, value)
    picks exactly that in one partial aggregate.
    """
    aggs = [F.max(F.struct(F.col("loaded_at"), F.col(m).isNotNull().alias("known"),
                           F.col(m).alias("v"))).alias(m) for m in MEASURES]
    return (store.groupBy("location_id", "date")
            .agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"), *aggs)
            .select("location_id", "date", "loaded_at", "rows",
                    *[F.when(F.col(m + ".loaded_at") == F.col("loaded_at"), F.col(m + ".v"))
                      .cast("float").alias(m) for m in MEASURES]))


def fill_missing(df: DataFrame, value: float = -1.0) -> DataFrame:
    """Replace NULL and NaN measures by ``value``."""
    filled = {m: F.coalesce(nan_to_null(F.col(m)), F.lit(value)).cast("float") for m in MEASURES}
    return df.withColumns(filled)


def conflicts(store: DataFrame) -> DataFrame:
    """Location-days stored with more than one distinct tuple of measures."""
    per_version = store.groupBy("location_id", "date", *MEASURES).agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("lo"),
        F.max("loaded_at").alias("hi"))
    return (per_version.groupBy("location_id", "date")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("lo").alias("first_loaded"), F.max("hi").alias("last_loaded"))
            .where(F.col("versions") > 1))


def coverage(store: DataFrame) -> DataFrame:
    per_day = store.groupBy("location_id", "date").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("location_id")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("stored_days"), F.sum("n").alias("rows"))
            .select("location_id", "first_date", "last_date", "stored_days",
                    (F.datediff("last_date", "first_date") + 1 - F.col("stored_days"))
                    .cast("long").alias("missing_days"), "rows"))


def monthly_summary(deduped: DataFrame) -> DataFrame:
    return (deduped.groupBy("location_id", F.date_format("date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg("temperature_2m_mean").alias("mean_temperature"),
                 F.max("temperature_2m_max").alias("max_temperature"),
                 F.sum(F.col("precipitation_sum").cast("double")).alias("precipitation_total"),
                 F.count(F.when(F.col("precipitation_sum") > 0, 1)).alias("wet_days")))


# A day written yyyy-MM-dd, alone or followed by a space and a time of day.
_DAY_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?$"


def cast_text(lines: DataFrame, faults: str | None = None) -> DataFrame:
    """Type CSV text lines into a date and nine FLOAT measures.

    ``faults`` names a column for the number of measures that hold text but no
    number, white space and 'nan' aside.

    Bad text becomes NULL: 'nan' in any case, words, a non-ASCII minus,
    commas and empty fields all give NULL; other separators or impossible
    days give a NULL date.
    """
    day_text = strip_space(F.col("date"))
    day = F.when(day_text.rlike(_DAY_TEXT),
                 F.try_to_date(F.regexp_extract(day_text, _DAY_TEXT, 1), "yyyy-MM-dd"))
    columns = ["file_name", "line_no", "location_id", day.alias("date"), *[parse_float(F.col(m)).alias(m) for m in MEASURES]]
    if faults:
        bad = [(parse_float(F.col(m)).isNull() & ~F.lower(strip_space(F.coalesce(m, F.lit("")))).isin("", "nan")).cast("long") for m in MEASURES]
        columns.append(sum(bad[1:], bad[0]).alias(faults))
    return lines.select(*columns)


def file_accounts(typed: DataFrame, stored: DataFrame) -> DataFrame:
    """For each CSV file its lines, faults, and what became of its days.

    A day counts as stored, as new if this is the first file by name that has
    it, or as other.
    """
    held = stored.select("location_id", "date").distinct().withColumn("held", F.lit(True))
    days = typed.where(F.col("date").isNotNull()).select("file_name", "location_id", "date").distinct()
    first = days.groupBy("location_id", "date").agg(F.min("file_name").alias("first"))
    counted = (days.join(first, ["location_id", "date"]).join(held, ["location_id", "date"], "left").groupBy("file_name").agg(
        F.count("held").alias("stored_days"),
        F.count(F.when(F.col("held").isNull() & (F.col("file_name") == F.col("first")), 1)).alias("new_days"),
        F.count(F.when(F.col("held").isNull() & (F.col("file_name") != F.col("first")), 1)).alias("other_days")))
    lines = typed.groupBy("file_name").agg(F.count("*").alias("lines"), F.count(F.when(F.col("date").isNull(), 1)).alias("bad_dates"),
                                           F.sum("bad_values").alias("bad_values"))
    return lines.join(counted, "file_name", "left").fillna(0, ["stored_days", "new_days", "other_days"])


def first_line_per_day(typed: DataFrame) -> DataFrame:
    """Per location and date, the line with the smallest file name, then line."""
    pick = F.min_by(F.struct(*MEASURES), F.struct("file_name", "line_no"))
    return (typed.where(F.col("date").isNotNull())
            .groupBy("location_id", "date").agg(pick.alias("w"))
            .select("location_id", "date", *[F.col("w." + m).alias(m) for m in MEASURES]))


def new_days(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Rows whose (location_id, date) the store does not hold in any row."""
    held = store.select("location_id", "date")
    return rows.join(held, ["location_id", "date"], "left_anti")


def upsert_latest(deduped_store: DataFrame, decoded: DataFrame) -> DataFrame:
    """Merge the newest payload row per day with the stored row; later time wins.

    On equal times the payload wins.  Both sides are one row per
    (location_id, date), so the merge is a full outer equi-join.
    """
    latest = latest_per_day(decoded)
    s = deduped_store.select("location_id", "date", F.col("loaded_at").alias("t"),
                             *[F.col(m).alias("s_" + m) for m in MEASURES])
    p = latest.select("location_id", "date", F.col("fetched_at").alias("u"),
                      *[F.col(m).alias("p_" + m) for m in MEASURES])
    j = s.join(p, ["location_id", "date"], "full")
    payload_wins = F.col("u").isNotNull() & (F.col("t").isNull() | (F.col("u") >= F.col("t")))
    return j.select(
        "location_id", "date",
        F.when(payload_wins, F.col("u")).otherwise(F.col("t")).alias("updated_at"),
        F.when(payload_wins, "payload").otherwise("store").alias("source"),
        *[F.when(payload_wins, F.col("p_" + m)).otherwise(F.col("s_" + m)).alias(m)
          for m in MEASURES])


def interpolate_gaps(deduped: DataFrame) -> DataFrame:
    """Fill NULL measures linearly in time between the nearest known days.

    Per location, the nearest earlier and later known (date, value) pairs
    come from ``last`` with ``ignorenulls`` over two running windows, one in
    each direction, so the work grows with the number of days; days with no known value on one side stay NULL.
    """
    w = Window.partitionBy("location_id")
    before = w.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    after = w.orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    day = F.unix_date("date")
    cols = []
    flags = []
    for m in MEASURES:
        v = F.col(m)
        known = F.when(v.isNotNull(), F.struct(day.alias("d"), v.cast("double").alias("v")))
        a = F.last(known, ignorenulls=True).over(before)
        b = F.last(known, ignorenulls=True).over(after)
        interp = a["v"] + (b["v"] - a["v"]) * (day - a["d"]) / (b["d"] - a["d"])
        fill = F.when(v.isNull() & a.isNotNull() & b.isNotNull(), interp)
        cols.append(F.coalesce(v, fill.cast("float")).alias(m))
        flags.append(F.when(fill.isNotNull(), 1).otherwise(0))
    filled = sum(flags[1:], flags[0])
    return deduped.select("location_id", "date", *cols, filled.cast("int").alias("filled"))
