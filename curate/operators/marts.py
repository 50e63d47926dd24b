"""Gold marts built from silver orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from curate.functions.numbers import exact_sum


# Gold daily revenue as stored: one row per order day.
GOLD_SCHEMA = StructType([StructField("order_date", StringType()), StructField("daily_revenue", DoubleType())])


def daily_revenue(silver: DataFrame) -> DataFrame:
    """``order_date, daily_revenue``: exact sum of amounts per order day.

    Every status counts. NULL amounts are skipped and an all-NULL day sums to
    NULL; a day without orders has no row.
    """
    return silver.groupBy("order_date").agg(exact_sum(F.col("amount")).alias("daily_revenue"))


def daily_kpis(silver: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Order count, distinct customers, revenue and average order value per day and dimensions.

    ``avg_order_value`` divides revenue by the orders with a non-NULL amount.
    """
    return silver.groupBy("order_date", *dimensions).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.count("amount").alias("_priced"),
    ).select(
        "order_date",
        *dimensions,
        F.col("orders").cast("bigint"),
        F.col("customers").cast("bigint"),
        "revenue",
        (F.col("revenue") / F.when(F.col("_priced") > 0, F.col("_priced"))).alias("avg_order_value"),
    )


def trailing_sum_by_day(daily: DataFrame, value: str, days: int, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the ``days`` calendar days ending on each row's day.

    Days are ``order_date`` text; the frame is a range over day numbers, so
    missing days add nothing. NULL if no day in the frame has a value.
    """
    day_no = F.unix_date(F.to_date("order_date"))
    frame = Window.orderBy("_day_no").rangeBetween(-(days - 1), 0)
    return (
        daily.withColumn("_day_no", day_no)
        .withColumn(out, F.sum(value).over(frame))
        .drop("_day_no")
    )
