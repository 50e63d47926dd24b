"""Money handling: reading amount text, rounding to cents and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A decimal number: sign, digits with an optional point, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Silver amounts carry cents; sums run in this exact type.
CENTS = DecimalType(18, 2)


def is_decimal_text(text: Column) -> Column:
    """True where the text, without surrounding spaces, is a decimal number."""
    return F.trim(text).rlike(DECIMAL_TEXT_PATTERN)


def parse_decimal_text(text: Column) -> Column:
    """Read amount text as a double: trimmed decimal or exponent text, else NULL.

    Text such as ``1,5``, ``n/a``, the empty string, ``NaN`` or ``1d`` is not a
    decimal number and gives NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT_PATTERN), trimmed.try_cast("double"))


def round_cents(amount: Column) -> Column:
    """Round to 2 decimals, half away from zero, on the value's shortest decimal text.

    Spark rounds a double through its decimal text, so 1.005 gives 1.01 and
    -0.005 gives -0.01. NULL, NaN and infinities pass through unchanged.
    """
    return F.round(amount.cast("double"), 2)


def exact_sum(amount: Column) -> Column:
    """Sum of cent amounts without floating-point drift, returned as a double.

    The sum runs over ``decimal(18,2)``. A group holding NaN, an infinity or a
    value too large for that type falls back to the double sum.
    NULLs are skipped and an all-NULL group sums to NULL.
    """
    special = F.isnan(amount) | (F.abs(amount) >= F.lit(1e16))
    return F.when(
        F.max(special), F.sum(amount)
    ).otherwise(F.sum(amount.try_cast(CENTS)).cast("double"))
