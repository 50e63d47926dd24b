"""Data-quality checks and the batch quality report.

The report has five metrics and a verdict::

    total_rows, missing_required_columns, duplicate_key_groups,
    invalid_amount_rows, below_min_rows, passed

``missing_required_columns`` and ``below_min_rows`` are 0/1 flags.
``duplicate_key_groups`` counts key values on more than one row (all NULL keys
form one value). ``invalid_amount_rows`` counts amounts strictly below the
minimum, so NULL, NaN and zero pass. The whole report is one Spark job with one
shuffle: rows are counted per key with map-side partial aggregation, then
folded into a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = ("order_id", "customer_id", "order_ts", "amount")
REPORT_COLUMNS = (
    "total_rows",
    "missing_required_columns",
    "duplicate_key_groups",
    "invalid_amount_rows",
    "below_min_rows",
    "passed",
)


def check_required_columns(df: DataFrame, required_columns: Sequence[str]) -> bool:
    """True if every required column exists, compared by exact, case-sensitive name."""
    present = set(df.columns)
    return all(c in present for c in required_columns)


def column_presence(df: DataFrame, required_columns: Sequence[str], table_name: str) -> DataFrame:
    """One row per required column: ``table_name, column_name, present``. Reads no data."""
    present = set(df.columns)
    rows = [(table_name, c, c in present) for c in required_columns]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, present boolean")


def duplicate_key_groups(df: DataFrame, key: str) -> DataFrame:
    """One row, ``duplicate_key_groups``: key values on more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicate_key_groups"))


def below_minimum(amount: Column, minimum: float) -> Column:
    """True where the amount is strictly below ``minimum``; NULL and NaN never are."""
    return ~F.isnan(amount) & (amount < F.lit(minimum))


def quality_report(
    df: DataFrame,
    required_columns: Sequence[str] = REQUIRED_COLUMNS,
    primary_key: str = "order_id",
    amount_column: str = "amount",
    amount_min: float = 0,
    min_rows: int = 1,
) -> DataFrame:
    """Run every check in one pass and return a single report row.

    A missing key or amount column does not raise: the metrics that cannot be
    computed are NULL and the report fails.
    """
    missing = 0 if check_required_columns(df, required_columns) else 1
    has_key = primary_key in df.columns
    has_amount = amount_column in df.columns
    key = F.col(primary_key) if has_key else F.lit(None)
    invalid = (
        below_minimum(F.col(amount_column).cast("double"), amount_min)
        if has_amount
        else F.lit(False)
    )
    per_key = df.groupBy(key.alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(invalid).alias("_invalid"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("duplicate_key_groups"),
        F.coalesce(F.sum("_invalid"), F.lit(0)).cast("bigint").alias("invalid_amount_rows"),
    )
    report = totals.select(
        "total_rows",
        F.lit(missing).cast("bigint").alias("missing_required_columns"),
        (F.col("duplicate_key_groups") if has_key else F.lit(None).cast("bigint")).alias(
            "duplicate_key_groups"
        ),
        (F.col("invalid_amount_rows") if has_amount else F.lit(None).cast("bigint")).alias(
            "invalid_amount_rows"
        ),
        (F.col("total_rows") < F.lit(min_rows)).cast("bigint").alias("below_min_rows"),
    )
    passed = (
        (F.col("missing_required_columns") == 0)
        & F.coalesce(F.col("duplicate_key_groups") == 0, F.lit(False))
        & F.coalesce(F.col("invalid_amount_rows") == 0, F.lit(False))
        & (F.col("below_min_rows") == 0)
    )
    return report.withColumn("passed", passed)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, total_rows, null_count``.

    One scan computes every count; the wide row is then unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                for i, c in enumerate(df.columns)
            ]
        )
    ).alias("_c")
    return wide.select(F.col("_total"), stack).select(
        F.lit(table_name).alias("table_name"),
        F.col("_c.column_name").alias("column_name"),
        F.col("_total").cast("bigint").alias("total_rows"),
        F.col("_c.null_count").cast("bigint").alias("null_count"),
    )
