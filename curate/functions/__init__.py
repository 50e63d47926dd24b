"""Column expressions shared by every job. All run inside the JVM."""

from curate.functions.numbers import exact_sum, is_decimal_text, parse_decimal_text, round_cents
from curate.functions.times import (
    is_time_text,
    parse_time_text,
    utc_date,
    utc_day_text,
    utc_month_text,
    whole_seconds_between,
)

__all__ = [
    "exact_sum",
    "is_decimal_text",
    "is_time_text",
    "parse_decimal_text",
    "parse_time_text",
    "round_cents",
    "utc_date",
    "utc_day_text",
    "utc_month_text",
    "whole_seconds_between",
]
