"""Column functions against independent pure-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curate.functions import parse_decimal_text, parse_time_text, round_cents
from curate.session import work_root

_SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?")


def expected_instant(text: str):
    """The accepted time shapes, parsed with the standard library."""
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    year, month, day, hour, minute, second, fraction, offset = m.groups()
    try:
        base = dt.datetime(int(year), int(month), int(day), int(hour or 0), int(minute or 0), int(second or 0),
                           int((fraction or ".0")[1:7].ljust(6, "0")))
    except ValueError:
        return None
    if offset and offset != "Z":
        sign = 1 if offset[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6]))
    return base


def expected_cents(text: str):
    """Trimmed decimal text rounded half away from zero to cents, through its shortest double text."""
    trimmed = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed):
        return None
    try:
        value = float(trimmed)
    except (ValueError, InvalidOperation):
        return None
    if value != value or value in (float("inf"), float("-inf")):
        return value
    with localcontext(prec=400):  # the greatest double has 309 digits before the point
        return float(Decimal(repr(value)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


time_texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, off: f"{y:04d}-{mo}-{d}" + (f"{sep}{h}:{mi}:{s}{frac}{off}" if sep else ""),
        st.integers(1900, 2100), _two(0, 13), _two(0, 32), st.sampled_from(["", " ", "T"]),
        _two(0, 25), _two(0, 60), _two(0, 60),
        st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+01:00", "-05:00", "+05:30", "z", "+0100"]),
    ),
    st.text(alphabet="0123456789-: TZ/.+", max_size=26),
)

amount_texts = st.one_of(
    st.builds(
        lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
        st.sampled_from(["", "-", "+"]), st.integers(0, 10**6).map(str),
        st.sampled_from(["", ".", ".5", ".005", ".125", ".375", ".995", ".285", ".12345"]),
        st.sampled_from(["", "e2", "E-3", "e+01"]), st.sampled_from(["", " "]),
    ),
    st.text(alphabet="0123456789.,-+eE nNaA", max_size=12),
)


@settings(max_examples=120, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(time_texts, min_size=1, max_size=300))
def test_time_text_matches_reference_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_time_text(F.col("t")).alias("ts")
    ).collect()
    for r in rows:
        assert r["ts"] == expected_instant(r["t"]), r["t"]


@settings(max_examples=120, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(amount_texts, min_size=1, max_size=300))
def test_amount_text_matches_reference_rule(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", round_cents(parse_decimal_text(F.col("t"))).alias("a")
    ).collect()
    for r in rows:
        assert r["a"] == expected_cents(r["t"]), r["t"]


def test_work_root_honours_the_configured_folder(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
