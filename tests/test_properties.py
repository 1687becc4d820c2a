"""Property tests: parsers and money text against plain Python statements of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from tripweather.operators import trips as tr

_ZONE = re.compile(r"[+-]?[0-9]+")
_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def expected_status(d, p, q, c):
    present = [v is not None and v != "" for v in (d, p, q, c)]
    if not present[0]:
        return "missing_date"
    if not re.fullmatch(r"[0-9]{8}", d):
        return "bad_date"
    try:
        day = dt.date(int(d[:4]), int(d[4:6]), int(d[6:]))
    except ValueError:
        return "bad_date"
    if day < dt.date(2009, 1, 1) or day > dt.date(2024, 5, 31):
        return "date_out_of_range"
    if present[1] != present[2]:
        return "incomplete_route"
    if present[1]:
        zones = []
        for z in (p, q):
            t = z.strip(" \t\n\r\f\v")
            if not _ZONE.fullmatch(t) or not -2**31 <= int(t) < 2**31:
                return "bad_zone"
            zones.append(int(t))
        if any(z < 1 or z > 265 for z in zones):
            return "zone_out_of_range"
        if present[3]:
            t = c.strip(" \t\n\r\f\v")
            if not _NUMBER.fullmatch(t) or not math.isfinite(float(t)):
                return "bad_distance"
    return "ok"


pieces = st.sampled_from(["", " ", "0", "1", "2", "9", "12", "265", "266", "+", "-", ".", "e",
                          "E", "a", "x", "2024", "0115", "0230", "1231", "2009", "99999999999",
                          "٣", "\t", "1e400", "nan", "inf"])
text = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))
dates = st.one_of(text, st.dates(dt.date(2005, 1, 1), dt.date(2026, 12, 31)).map(
    lambda x: x.strftime("%Y%m%d")))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.integers(-10**8, 10**8).map(lambda c: c / 1000),
    st.floats(-1e7, 1e7, allow_nan=False)), min_size=20, max_size=80))
def test_money_text_matches_python_format(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(tr.money_text("x")).collect()]
    assert got == [format(v, ",.2f") for v in values]


def expected_days(start, end, step, offset, arrays):
    """Plain statement of decoding: steps, usability, dates and values."""
    n = 0
    while step > 0 and start + n * step < end:
        n += 1
    if n == 0 or any(a is not None and len(a) != n for a in arrays):
        return None
    out = []
    for k in range(n):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=(start + k * step + offset) // 86400)
        vals = tuple(None if a is None or a[k] is None or math.isnan(a[k]) else a[k]
                     for a in arrays)
        out.append((day, vals))
    return out


finite = st.floats(-50, 50, allow_nan=False, width=32)
element = st.one_of(finite, st.just(float("nan")), st.just(-1.0))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(
    st.integers(1_700_000_000, 1_720_000_000),
    st.integers(0, 6),
    st.sampled_from([-18000, -14400, 0, 3600]),
    st.integers(-1, 1),
    st.booleans()), min_size=5, max_size=15), st.data())
def test_decoding_follows_the_rules(spark, specs, data):
    from tripweather.operators import weather as wx
    from tripweather.schemas import MEASURES, WEATHER_PAYLOAD_SCHEMA
    rows, expected = [], {}
    for pid, (start, steps, offset, skew, null_first) in enumerate(specs):
        end = start + steps * 86400 - data.draw(st.integers(0, 3600))
        n = max(0, -(-(end - start) // 86400))
        length = max(0, n + skew)
        arrays = [None if (i == 0 and null_first) else
                  data.draw(st.lists(element, min_size=length, max_size=length))
                  for i in range(len(MEASURES))]
        rows.append((pid, "L", 0.0, 0.0, "UTC", start, end, 86400, offset,
                     dt.datetime(2024, 1, 1), *arrays))
        got = expected_days(start, end, 86400, offset, arrays)
        if got is not None:
            for day, vals in got:
                expected[(pid, day)] = vals
    df = spark.createDataFrame(rows, WEATHER_PAYLOAD_SCHEMA)
    got = {(r.payload_id, r.date): tuple(r[m] for m in MEASURES)
           for r in wx.decode_payloads(df).collect()}
    assert got.keys() == expected.keys()
    for key, vals in expected.items():
        for a, b in zip(got[key], vals):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-6)
