"""Input tables of the orders domain and the silver view of each feed."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curate.operators.cleanse import (
    api_newest_first,
    cleanse_orders,
    database_newest_first,
    file_newest_first,
)
from curate.session import run_timestamp
from curate.sources.api import api_raw_orders
from curate.sources.tables import read_table


def order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational orders table: one row per stored version of an order."""
    return read_table(spark, tables_dir, "order_rows")


def order_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner file drops as landed, every field as text."""
    return read_table(spark, tables_dir, "order_drops")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses of the partner orders API."""
    return read_table(spark, tables_dir, "api_pages")


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lifecycle events as landed from the message bus."""
    return read_table(spark, tables_dir, "order_events")


def payment_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment events from the retry topic, laid out like the order events."""
    return read_table(spark, tables_dir, "payment_retries")


def customer_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer master data snapshot."""
    return read_table(spark, tables_dir, "customer_master")


def customer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full snapshots of the customer master data, one row per snapshot and customer."""
    return read_table(spark, tables_dir, "customer_snapshots")


def status_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed order statuses with their group, revenue flag and rule order."""
    return read_table(spark, tables_dir, "status_rules")


def database_silver(
    spark: SparkSession,
    tables_dir: str,
    run_ts: _dt.datetime | None = None,
    keep: Sequence[str] = (),
    rows: DataFrame | None = None,
) -> DataFrame:
    """Silver from the relational feed: the greatest ``change_seq`` wins per order."""
    raw = rows if rows is not None else order_rows(spark, tables_dir)
    keep = tuple(dict.fromkeys(("change_seq", *keep)))
    silver = cleanse_orders(
        raw, database_newest_first(), source_system="rdbms", run_ts=run_ts or run_timestamp(), keep=keep
    )
    return silver


def file_silver(
    spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Silver from partner file drops: latest landing, then file name, then line wins."""
    keep = tuple(dict.fromkeys(("landed_at", "file_name", "line_no", *keep)))
    return cleanse_orders(
        order_drops(spark, tables_dir),
        file_newest_first(),
        source_system="file",
        run_ts=run_ts or run_timestamp(),
        keep=keep,
    )


def api_silver(
    spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Silver from API records: latest ``updated_at``, then the latest page wins."""
    keep = tuple(dict.fromkeys(("updated_at", "page_id", "record_no", *keep)))
    return cleanse_orders(
        api_raw_orders(api_pages(spark, tables_dir)),
        api_newest_first(),
        source_system="api",
        run_ts=run_ts or run_timestamp(),
        keep=keep,
    )
