"""The daily orders job and its variants, run over a folder of input tables.

Each job writes its zones (silver, gold, quarantine) under a fresh folder of the
shared work root and returns one row describing the run. A failed gate is
reported in that row (``passed = false``) instead of raised, so the caller can
record the run; :func:`curate.plans.batch.run_batch` raises by default.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.functions.numbers import exact_sum
from curate.operators.cleanse import (
    SILVER_SCHEMA,
    api_newest_first,
    cleanse_orders,
    database_newest_first,
    file_newest_first,
    map_columns,
)
from curate.operators.marts import GOLD_SCHEMA, daily_revenue
from curate.operators.quality import quality_report
from curate.plans.batch import BatchOutcome, QualityGateFailed, run_batch, stage_silver
from curate.plans.feeds import api_pages, database_silver, order_drops, order_rows
from curate.plans.sql_fragments import (
    API_RECORDS_CTE,
    API_SILVER_CTE,
    DATABASE_GOLD_CTE,
    DATABASE_SILVER_CTE,
    FILE_SILVER_CTE,
)
from curate.session import run_timestamp, scratch_path
from curate.sinks.files import read_partitioned, write_partitioned_parquet
from curate.sources.api import api_raw_orders
from curate.sources.tables import read_table


@dataclass(frozen=True)
class ZonePaths:
    """Where one run publishes: silver, gold and quarantine folders."""

    silver: str
    gold: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> "ZonePaths":
        return cls(f"{root}/silver/orders", f"{root}/gold/daily_revenue", f"{root}/quarantine/orders")


def _run(spark: SparkSession, raw: DataFrame, newest_first, source_system: str, keep, name: str,
         run_ts: _dt.datetime | None) -> BatchOutcome:
    zones = ZonePaths.under(scratch_path(spark, name))
    return run_batch(
        spark,
        raw,
        newest_first,
        source_system=source_system,
        run_ts=run_ts or run_timestamp(),
        silver_path=zones.silver,
        gold_path=zones.gold,
        quarantine_path=zones.quarantine,
        keep=keep,
        raise_on_failure=False,
    )


def orders_batch_etl(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The daily job on the relational orders table: cleanse, gate, publish or quarantine."""
    outcome = _run(spark, order_rows(spark, tables_dir), database_newest_first(), "rdbms",
                   ("change_seq",), "orders-batch", run_ts)
    return outcome.to_frame(spark)


def api_orders_batch_etl(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The daily job on landed partner API responses (error and malformed pages skipped)."""
    raw = api_raw_orders(api_pages(spark, tables_dir))
    outcome = _run(spark, raw, api_newest_first(), "api", ("updated_at", "page_id", "record_no"),
                   "api-orders-batch", run_ts)
    return outcome.to_frame(spark)


def file_orders_batch_etl(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The daily job on partner file drops, every field read as text."""
    outcome = _run(spark, order_drops(spark, tables_dir), file_newest_first(), "file",
                   ("landed_at", "file_name", "line_no"), "file-orders-batch", run_ts)
    return outcome.to_frame(spark)


def _report_sql(silver: str) -> str:
    return f"""
report AS (
    SELECT count(*) AS total_rows,
           CAST(0 AS BIGINT) AS missing_required_columns,
           (SELECT count(*) FROM (SELECT order_id FROM {silver} GROUP BY order_id HAVING count(*) > 1)) AS duplicate_key_groups,
           count(*) FILTER (WHERE amount < 0) AS invalid_amount_rows,
           CAST(count(*) < 1 AS BIGINT) AS below_min_rows
    FROM {silver}
)
SELECT total_rows, missing_required_columns, duplicate_key_groups, invalid_amount_rows, below_min_rows,
       passed,
       CASE WHEN passed THEN 0 ELSE total_rows END AS quarantined_rows,
       CASE WHEN passed THEN (SELECT count(DISTINCT order_date) FROM {silver}) ELSE 0 END AS published_days
FROM (SELECT *, (missing_required_columns = 0 AND duplicate_key_groups = 0 AND invalid_amount_rows = 0
                 AND below_min_rows = 0) AS passed FROM report)
"""


ORDERS_BATCH_ETL_SQL = f"WITH {DATABASE_SILVER_CTE.strip()},{_report_sql('silver')}"
FILE_ORDERS_BATCH_ETL_SQL = f"WITH {FILE_SILVER_CTE.strip()},{_report_sql('file_silver')}"
API_ORDERS_BATCH_ETL_SQL = f"WITH {API_RECORDS_CTE.strip()},{API_SILVER_CTE.strip()},{_report_sql('api_silver')}"


def quarantine_failed_batch(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The quarantine after a gated run: every silver row when the gate fails, else nothing.

    Silver and gold are never written by this job; on a pass the quarantine is
    not touched and the result is empty.
    """
    root = scratch_path(spark, "quarantine-batch")
    zones = ZonePaths.under(root)
    silver = database_silver(spark, tables_dir, run_ts)
    staged = stage_silver(spark, silver, f"{root}/staging")
    outcome = gate_and_quarantine(staged, zones.quarantine)
    if outcome.passed:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return read_partitioned(spark, zones.quarantine, SILVER_SCHEMA)


def gate_and_quarantine(staged: DataFrame, quarantine_path: str) -> BatchOutcome:
    """Gate a staged batch; on a failure write all of it to the quarantine (replacing it).

    Publishes nothing either way: this is the quarantine half of the daily job.
    """
    metrics = quality_report(staged).first().asDict()
    if metrics["passed"]:
        return BatchOutcome(metrics, 0, 0)
    write_partitioned_parquet(staged, quarantine_path, "order_date")
    return BatchOutcome(metrics, int(metrics["total_rows"]), 0)


def daily_revenue_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily revenue over relational silver, written partitioned by day and read back."""
    path = scratch_path(spark, "gold-daily-revenue")
    gold = daily_revenue(database_silver(spark, tables_dir))
    write_partitioned_parquet(gold, path, "order_date")
    return read_partitioned(spark, path, GOLD_SCHEMA)


DAILY_REVENUE_GOLD_SQL = f"WITH {DATABASE_SILVER_CTE.strip()},{DATABASE_GOLD_CTE.strip()} SELECT * FROM gold"

QUARANTINE_FAILED_BATCH_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
verdict AS (SELECT count(*) >= 1 AND count(*) FILTER (WHERE amount < 0) = 0 AS passed FROM silver)
SELECT order_id, customer_id, order_ts, amount, status, source_system, order_date
FROM silver WHERE NOT (SELECT passed FROM verdict)
"""


# Columns of a shop system that exports orders under other names.
SHOP_COLUMNS = {
    "order_id": "o_orderkey", "customer_id": "o_custkey", "order_ts": "o_orderdate", "amount": "o_totalprice", "status": "o_orderstatus",
}


def revenue_of_shop(spark: SparkSession, orders: DataFrame, mapping: Mapping[str, str], root: str) -> DataFrame:
    """Cleanse, gate and sum an orders table with other column names; ``mapping`` gives them by standard name.

    Silver and gold are written under ``root``, and gold (orders and revenue per
    order day) is returned. They have no folder per day, since a shop's whole history
    spans thousands of days of few orders. A repeated or missing key fails the gate:
    the batch stays in quarantine and nothing is published. Amounts of any sign pass.
    """
    zones = ZonePaths.under(root)
    newest_first = [F.col("order_ts").desc(), F.col("amount").desc_nulls_last()]
    silver = cleanse_orders(map_columns(orders, mapping), newest_first, source_system="shop", run_ts=run_timestamp())
    staged = stage_silver(spark, silver)
    metrics = quality_report(staged, amount_min=float("-inf"), min_rows=0).first().asDict()
    if not metrics["passed"]:
        staged.write.parquet(zones.quarantine)
        raise QualityGateFailed(metrics)
    staged.write.parquet(zones.silver)
    gold = staged.groupBy("order_date").agg(F.count("*").alias("orders"), exact_sum(F.col("amount")).alias("daily_revenue"))
    gold.write.parquet(zones.gold)
    return spark.read.parquet(zones.gold)


def mapped_orders_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per day of the shop system's orders table."""
    return revenue_of_shop(spark, read_table(spark, tables_dir, "orders"), SHOP_COLUMNS, scratch_path(spark, "shop-orders"))


MAPPED_ORDERS_REVENUE_SQL = """
SELECT strftime(o_orderdate, '%Y-%m-%d') AS order_date, count(*) AS orders,
       CAST(sum(CAST(round(CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue
FROM orders WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1
"""
