"""The relational orders table, read over JDBC in parallel slices.

A plain ``spark.read.jdbc(url, table)`` reads through one connection into one
partition. Here the read is split on a numeric column into disjoint ranges,
each fetched by its own task with ``fetchsize`` rows per round trip. The
incremental pull reads ``low < cursor <= high`` the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 10_000


def slice_predicates(column: str, low: int, high: int, slices: int) -> list[str]:
    """Disjoint ``low < column <= high`` ranges, together covering the whole interval once."""
    if high <= low:
        return [f"{column} > {low} AND {column} <= {high}"]
    slices = max(1, min(slices, high - low))
    bounds = [low + (high - low) * i // slices for i in range(slices + 1)]
    return [f"{column} > {a} AND {column} <= {b}" for a, b in zip(bounds, bounds[1:]) if b > a]


def whole_table_predicates(column: str, least: int, greatest: int, slices: int) -> list[str]:
    """Slices that together hold every row of a table once, rows without a value in ``column`` in one of their own."""
    return [*slice_predicates(column, least - 1, greatest, slices), f"{column} IS NULL"]


def connection_properties(user: str = "", password: str = "", fetch_size: int = DEFAULT_FETCH_SIZE,
                          driver: str | None = None) -> dict:
    """JDBC reader properties; credentials are passed in, never stored."""
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    return props


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Least and greatest value of ``column``, asked of the database in one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    lo, hi = spark.read.jdbc(url, query, properties=properties).first()
    return int(lo or 0), int(hi or 0)


def read_table_sliced(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict,
    slices: int = 8,
) -> DataFrame:
    """Read a whole table with its own column types, in ``slices`` parallel ranges of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    return spark.read.jdbc(url, table, predicates=whole_table_predicates(column, lo, hi, slices), properties=properties)


def read_increment(
    spark: SparkSession,
    url: str,
    table: str,
    cursor_column: str,
    low: int,
    high: int,
    properties: dict,
    slices: int = 8,
) -> DataFrame:
    """Rows with ``low < cursor <= high``, read in disjoint parallel slices."""
    return spark.read.jdbc(url, table, predicates=slice_predicates(cursor_column, low, high, slices), properties=properties)
