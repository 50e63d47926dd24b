"""Cleanse-level jobs: the individual steps from raw orders to silver, one query each."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.functions.numbers import parse_decimal_text, round_cents
from curate.functions.times import parse_time_text, utc_day_text
from curate.operators.cleanse import (
    SILVER_COLUMNS,
    database_newest_first,
    drop_null_keys,
    latest_per_key,
    stamp_lineage,
    standardize_columns,
)
from curate.plans.feeds import database_silver, order_drops, order_rows
from curate.plans.sql_fragments import (
    DATABASE_SILVER_CTE,
    cents_sql,
    decimal_text_sql,
    time_text_sql,
    utc_day_sql,
)
from curate.session import run_timestamp


def null_key_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database orders that have every key needed downstream, all columns unchanged.

    A row is dropped when ``order_id``, ``customer_id`` or ``order_ts`` is NULL;
    empty or blank strings are values and are kept.
    """
    return drop_null_keys(order_rows(spark, tables_dir))


NULL_KEY_DROP_SQL = """
SELECT * FROM order_rows
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
"""


def timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw order-time text of the file drops with the instant it denotes."""
    texts = order_drops(spark, tables_dir).select(F.col("order_ts").alias("raw_text")).where(
        F.col("raw_text").isNotNull()
    ).distinct()
    return texts.select("raw_text", parse_time_text(F.col("raw_text")).alias("order_ts"))


TIMESTAMP_PARSE_SQL = f"""
SELECT raw_text, {time_text_sql('raw_text')} AS order_ts
FROM (SELECT DISTINCT order_ts AS raw_text FROM order_drops WHERE order_ts IS NOT NULL)
"""


def amount_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw amount text of the file drops with its value rounded to cents."""
    texts = order_drops(spark, tables_dir).select(F.col("amount").alias("raw_text")).where(
        F.col("raw_text").isNotNull()
    ).distinct()
    return texts.select("raw_text", round_cents(parse_decimal_text(F.col("raw_text"))).alias("amount"))


AMOUNT_ROUND_SQL = f"""
SELECT raw_text, CAST(round(CASE WHEN regexp_full_match(trim(raw_text), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                  THEN try_cast(trim(raw_text) AS DECIMAL(38,10)) END, 2) AS DOUBLE) AS amount
FROM (SELECT DISTINCT amount AS raw_text FROM order_drops WHERE amount IS NOT NULL)
"""


def order_date_derive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``change_seq, order_date``: each dated database row's UTC order day as text."""
    rows = order_rows(spark, tables_dir).where(F.col("order_ts").isNotNull())
    return rows.select("change_seq", utc_day_text(F.col("order_ts")).alias("order_date"))


ORDER_DATE_DERIVE_SQL = f"""
SELECT change_seq, {utc_day_sql('order_ts')} AS order_date FROM order_rows WHERE order_ts IS NOT NULL
"""


def order_key_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per distinct ``order_id`` (NULL and the empty string are keys too).

    Any row of a key may survive; this keeps its latest stored version, so the
    answer is repeatable. Planned with a per-task top-1 before the shuffle.
    """
    rows = order_rows(spark, tables_dir)
    return latest_per_key(rows, "order_id", database_newest_first())


ORDER_KEY_DEDUP_SQL = """
SELECT * FROM order_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1
"""


def silver_orders_cleanse(
    spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None
) -> DataFrame:
    """Silver orders from the relational feed: typed, complete, one current version per order."""
    return database_silver(spark, tables_dir, run_ts).select(*SILVER_COLUMNS)


SILVER_ORDERS_CLEANSE_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT order_id, customer_id, order_ts, amount, status, source_system, order_date FROM silver
"""


def lineage_stamp(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """File-drop rows with ``source_system = 'file'`` and one ingestion time per run."""
    return stamp_lineage(order_drops(spark, tables_dir), "file", run_ts or run_timestamp())


def column_standardize(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Stamped file-drop rows projected to the seven standard columns and types."""
    stamped = lineage_stamp(spark, tables_dir, run_ts)
    return standardize_columns(stamped)


COLUMN_STANDARDIZE_SQL = f"""
SELECT order_id, customer_id, {time_text_sql('order_ts')} AS order_ts,
       {cents_sql(decimal_text_sql('amount'))} AS amount, status, 'file' AS source_system
FROM order_drops
"""
