"""Time handling that does not depend on the session time zone.

Raw feeds deliver order times as text. The accepted forms are a calendar day
``yyyy-MM-dd``, optionally followed by `` HH:mm:ss`` or ``THH:mm:ss``, a
fraction of a second and a ``Z`` or ``+HH:mm``/``-HH:mm`` offset. Text without an
offset is a UTC time. Anything else, including impossible days such as
February 30, becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: day, optional time with fraction and offset.
TIME_TEXT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
)

_MICROS_PER_DAY = 86_400_000_000


def is_time_text(text: Column) -> Column:
    """True where ``text`` has one of the accepted shapes (the day may still be invalid)."""
    return text.rlike(TIME_TEXT_PATTERN)


# Strict parse of the canonical form: day, optional time and fraction, then an offset.
_CANONICAL_PATTERN = "yyyy-MM-dd[ HH:mm:ss[.SSSSSSSSS]]XXX"


def parse_time_text(text: Column) -> Column:
    """Parse raw order-time text to a timestamp instant; unparseable text gives NULL.

    One regular-expression test decides the shape. The text is then made
    canonical with cheap string operations (a ``T`` separator becomes a space
    and text without an offset gets ``Z``), and a single strict parse with an
    explicit offset decides validity, so the session time zone plays no part.
    """
    has_clock = F.length(text) > 10
    spaced = F.when(has_clock, F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 64))).otherwise(text)
    sign = F.substring(text, -6, 1)
    has_offset = has_clock & (text.endswith("Z") | (sign == "+") | ((sign == "-") & (F.length(text) > 19)))
    # A parser takes nine digits of a second; an instant keeps six.
    spaced = F.when(F.length(text) > 29, F.regexp_replace(spaced, r"(\.\d{9})\d+", "$1")).otherwise(spaced)
    canonical = F.when(has_offset, spaced).otherwise(F.concat(spaced, F.lit("Z")))
    return F.when(is_time_text(text), F.try_to_timestamp(canonical, F.lit(_CANONICAL_PATTERN)))


def utc_date(ts: Column) -> Column:
    """Calendar day of an instant in UTC, as a DATE, whatever the session time zone."""
    micros, day = F.unix_micros(ts), F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(F.round((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """UTC calendar day of an instant as ``yyyy-MM-dd`` text with a four-digit year."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_month_text(ts: Column) -> Column:
    """UTC calendar month of an instant as ``yyyy-MM`` text."""
    return F.substring(utc_day_text(ts), 1, 7)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down (towards minus infinity)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")
