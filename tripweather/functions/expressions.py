"""Column expressions: time keys, labels, money text and lenient parsers.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripweather.schemas import MEASURES

# File names of the monthly trip files carry their month as YYYY-MM.
_FILE_MONTH_PATTERN = r"(\d{4}-\d{2})"


def file_month(source_file: Column | str = "source_file") -> Column:
    """'YYYY-MM' named by a trip file name, NULL when the name has none.

    Published names end in 'YYYY-MM.parquet'; that case is read with
    fixed-position substrings, and only other names go through the
    regular expression, so the per-row cost on the usual files is a few
    byte comparisons.
    """
    col = F.col(source_file) if isinstance(source_file, str) else source_file
    year = F.substring(col, -15, 4).try_cast("int")
    month = F.substring(col, -10, 2).try_cast("int")
    usual = ((F.substring(col, -8, 8) == ".parquet") & (F.substring(col, -11, 1) == "-")
             & year.isNotNull() & month.between(1, 12))
    return F.when(usual, F.substring(col, -15, 7)).otherwise(
        F.nullif(F.regexp_extract(col, _FILE_MONTH_PATTERN, 1), F.lit("")))


def month_number(month: Column) -> Column:
    """'YYYY-MM' as the integer YYYYMM."""
    return (F.substring(month, 1, 4).try_cast("int") * 100
            + F.substring(month, 6, 2).try_cast("int"))


def file_month_number(source_file: str = "source_file") -> Column:
    """``month_number(file_month(source_file))``, without making the text on published names."""
    col = F.col(source_file)
    number = F.substring(col, -15, 4).try_cast("int") * 100 + F.substring(col, -10, 2).try_cast("int")
    published = (F.substring(col, -8, 8) == ".parquet") & (F.substring(col, -11, 1) == "-") & (F.pmod(number, F.lit(100)).between(1, 12))
    return F.when(published, number).otherwise(
        month_number(F.regexp_extract(col, _FILE_MONTH_PATTERN, 1)))


def ts_month_number(ts: Column | str) -> Column:
    """Calendar month of a timestamp or date as the integer YYYYMM."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.year(col) * 100 + F.month(col)


def month_text(value: Column | str) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    col = F.col(value) if isinstance(value, str) else value
    return F.format_string("%04d-%02d", F.year(col), F.month(col))


def month_start(month: Column) -> Column:
    """First day of a 'YYYY-MM' month as a DATE (NULL for bad text)."""
    return F.try_to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd")


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from 1970 to a wall-clock time, in whatever zone the session is."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(F.to_date(col)).cast("long") * 86400 + F.hour(col) * 3600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")


def hour_label(hour: Column | str) -> Column:
    """Hour 7 as '07:00'; NULL stays NULL."""
    col = F.col(hour) if isinstance(hour, str) else hour
    return F.when(col.isNotNull(), F.format_string("%02d:00", col))


def money_text(amount: Column | str) -> Column:
    """Two decimals, comma thousands separators, half-even on the binary value."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.format_number(col, 2)


def decimal_mean(total: Column, count: Column) -> Column:
    """``total / count`` as the double nearest the exact quotient.

    ``total`` is an exact decimal sum; the quotient is taken at 18
    decimals, far finer than a double's spacing, and rounded once.
    """
    quotient = total.cast("decimal(38,18)") / count.cast("decimal(19,0)")
    return F.when(count > 0, quotient.cast("double"))


def exact_mean(amount: Column | str) -> Column:
    """Mean of the non-NULL values, summed exactly in decimal.

    A floating-point sum depends on the order rows arrive in, and the
    printed two-decimal text of a mean that lies on a half cent flips with
    the last bit.  Summing the decimal value of each amount and rounding
    the quotient once gives the double nearest the true mean regardless of
    partitioning.
    """
    col = F.col(amount) if isinstance(amount, str) else amount
    return decimal_mean(F.sum(col.cast("decimal(38,18)")), F.count(col))


def exact_sum(amount: Column | str) -> Column:
    """Sum of the non-NULL values, computed exactly in decimal."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(col.cast("decimal(38,18)")).cast("double")


def blank_to_null(text: Column | str) -> Column:
    """Empty text counts as absent."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def parse_yyyymmdd(text: Column) -> Column:
    """Exactly eight ASCII digits forming a real day, else NULL."""
    return F.when(text.rlike(r"^[0-9]{8}$"),
                  F.try_to_date(text, "yyyyMMdd"))


def strip_space(text: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_int32(text: Column) -> Column:
    """Trimmed optional sign and ASCII digits within the 32-bit range, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


# An ASCII decimal number: optional sign, digits with an optional point,
# optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_double(text: Column) -> Column:
    """Trimmed ASCII decimal number as the nearest finite double, else NULL."""
    t = strip_space(text)
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(value)
                  & (F.abs(value) != F.lit(float("inf"))), value)


def parse_float(text: Column) -> Column:
    """Trimmed ASCII decimal number as the nearest FLOAT, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("float"))


def nan_to_null(value: Column) -> Column:
    return F.when(~F.isnan(value), value)


def measure_columns(prefix: str = "") -> list[Column]:
    return [F.col(prefix + m).alias(m) for m in MEASURES]


def last_complete_month(run_date) -> str:
    """'YYYY-MM' of the month before the one ``run_date`` falls in."""
    import datetime as _dt
    d = run_date if isinstance(run_date, _dt.date) else _dt.date.fromisoformat(str(run_date))
    first = d.replace(day=1) - _dt.timedelta(days=1)
    return f"{first.year:04d}-{first.month:02d}"


def months_between(first_month: str, last_month: str) -> list[str]:
    """Every 'YYYY-MM' from first_month to last_month, both included."""
    y, m = int(first_month[:4]), int(first_month[5:7])
    ly, lm = int(last_month[:4]), int(last_month[5:7])
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
