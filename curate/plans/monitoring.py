"""Row quarantine, quality history, consistent publishing and load SLA alerts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.functions.numbers import exact_sum, is_decimal_text
from curate.functions.times import parse_time_text, utc_day_text
from curate.operators.cleanse import SILVER_COLUMNS, SILVER_SCHEMA
from curate.operators.marts import GOLD_SCHEMA, daily_revenue
from curate.operators.quality import quality_report
from curate.operators.rules import RowRule, split_by_rules
from curate.plans import feeds
from curate.plans.batch import QualityGateFailed, stage_silver
from curate.plans.feeds import database_silver
from curate.plans.sql_fragments import DATABASE_SILVER_CTE, GOOD_BODY_SQL, time_text_sql, utc_day_sql
from curate.session import scratch_path
from curate.sinks.files import read_partitioned, write_partitioned_parquet
from curate.sinks.snapshots import SnapshotStore
from curate.sources.api import classify_pages


def _membership(df: DataFrame, lookup: DataFrame, column: str, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` equals some ``key`` value of ``lookup`` (exact match)."""
    keys = lookup.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def order_row_rules() -> list[RowRule]:
    """The non-critical silver rules, in reporting order."""
    amount = F.col("amount")
    return [
        RowRule("amount_missing", amount.isNull()),
        RowRule("amount_not_positive", amount <= F.lit(0)),
        RowRule("status_unknown", F.col("status").isNull() | ~F.col("_status_known")),
        RowRule("customer_unknown", ~F.col("_customer_known")),
    ]


def quarantine_silver_rows(spark: SparkSession, silver: DataFrame, status_rules: DataFrame, customers: DataFrame,
                           root: str) -> DataFrame:
    """Publish good silver rows and quarantine the others with reasons; returns the quarantine.

    Critical rules (a missing required column, a duplicated key) still fail the
    whole batch before anything is written.
    """
    staged = stage_silver(spark, silver, f"{root}/staging")
    report = quality_report(staged, amount_min=float("-inf")).first().asDict()
    if report["missing_required_columns"] or report["duplicate_key_groups"]:
        raise QualityGateFailed(report)
    flagged = _membership(staged, status_rules, "status", "status_code", "_status_known")
    flagged = _membership(flagged, customers, "customer_id", "customer_id", "_customer_known")
    good, bad = split_by_rules(flagged, order_row_rules())
    write_partitioned_parquet(good.select(*SILVER_COLUMNS), f"{root}/silver", "order_date")
    bad.select(*SILVER_COLUMNS, "reasons").write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows breaking non-critical rules, each with the names of the rules it breaks."""
    quarantined = quarantine_silver_rows(
        spark,
        database_silver(spark, tables_dir),
        feeds.status_rules(spark, tables_dir),
        feeds.customer_master(spark, tables_dir),
        scratch_path(spark, "row-quarantine"),
    )
    return quarantined.select("order_id", "reasons")


ROW_QUARANTINE_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
f AS (SELECT order_id,
             list_filter([CASE WHEN amount IS NULL THEN 'amount_missing' END,
                          CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
                          CASE WHEN status IS NULL OR status NOT IN (SELECT status_code FROM status_rules) THEN 'status_unknown' END,
                          CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_master) THEN 'customer_unknown' END],
                         lambda x: x IS NOT NULL) AS reasons
      FROM silver)
SELECT order_id, reasons FROM f WHERE len(reasons) > 0
"""

HISTORY_METRICS = ("total_rows", "null_order_id", "bad_order_ts", "bad_amount", "duplicate_key_groups")


def drop_batch_metrics(drops: DataFrame) -> DataFrame:
    """Quality metrics of each landed batch (UTC day of ``landed_at``), one row per batch and metric."""
    day = utc_day_text(F.col("landed_at")).alias("batch_date")
    per_batch = drops.groupBy(day).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("order_id").isNull() | (F.col("order_id") == "")).alias("null_order_id"),
        F.count_if(F.col("order_ts").isNotNull() & parse_time_text(F.col("order_ts")).isNull()).alias("bad_order_ts"),
        F.count_if(F.col("amount").isNotNull() & ~is_decimal_text(F.col("amount"))).alias("bad_amount"),
    )
    dups = (
        drops.where(F.col("order_id").isNotNull())
        .groupBy(day, "order_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("batch_date")
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_key_groups"))
    )
    wide = per_batch.join(dups, "batch_date", "left").fillna(0, ["duplicate_key_groups"])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in HISTORY_METRICS])
    )
    return wide.select("batch_date", stacked.alias("m")).select("batch_date", "m.metric", "m.value")


def record_history(metrics: DataFrame, history_path: str) -> None:
    """Store batch metrics in the history table, replacing earlier metrics of the same batches."""
    metrics.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_date").parquet(
        history_path
    )


def metric_trend(history: DataFrame) -> DataFrame:
    """Each metric's value, its value in the nearest earlier batch and the change."""
    earlier = Window.partitionBy("metric").orderBy("batch_date")
    previous = F.lag("value").over(earlier)
    return history.select(
        "batch_date", "metric", "value", previous.alias("previous_value"), (F.col("value") - previous).alias("change")
    )


def quality_history_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-drop quality metrics per landed batch, stored as history, with change since the previous batch."""
    path = scratch_path(spark, "quality-history")
    record_history(drop_batch_metrics(feeds.order_drops(spark, tables_dir)), path)
    history = spark.read.schema("metric string, value bigint, batch_date string").parquet(path)
    return metric_trend(history)


QUALITY_HISTORY_TREND_SQL = f"""
WITH d AS (SELECT *, {utc_day_sql('landed_at')} AS batch_date FROM order_drops),
b AS (SELECT batch_date, count(*) AS total_rows,
             count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_order_id,
             count(*) FILTER (WHERE order_ts IS NOT NULL AND {time_text_sql('order_ts')} IS NULL) AS bad_order_ts,
             count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_amount
      FROM d GROUP BY 1),
k AS (SELECT batch_date, count(*) AS duplicate_key_groups FROM
        (SELECT batch_date, order_id FROM d WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1),
w AS (SELECT b.*, coalesce(k.duplicate_key_groups, 0) AS duplicate_key_groups FROM b LEFT JOIN k USING (batch_date)),
m AS (UNPIVOT w ON total_rows, null_order_id, bad_order_ts, bad_amount, duplicate_key_groups INTO NAME metric VALUE value)
SELECT batch_date, metric, value, lag(value) OVER (PARTITION BY metric ORDER BY batch_date) AS previous_value,
       value - lag(value) OVER (PARTITION BY metric ORDER BY batch_date) AS change
FROM m
"""


def publish_zones(spark: SparkSession, silver: DataFrame, store: SnapshotStore) -> str:
    """Write silver and its gold into one new version, then commit both at once; returns the version."""
    version = store.new_version()
    silver_path = store.version_path(version, "silver")
    write_partitioned_parquet(silver.select(*SILVER_COLUMNS), silver_path, "order_date")
    published = read_partitioned(spark, silver_path, SILVER_SCHEMA)
    write_partitioned_parquet(daily_revenue(published), store.version_path(version, "gold"), "order_date")
    store.commit(version, tables=["silver", "gold"])
    return version


def read_zones(spark: SparkSession, store: SnapshotStore) -> tuple[DataFrame, DataFrame, str]:
    """Silver and gold of the latest committed version, always from the same run."""
    version = store.current()
    silver = read_partitioned(spark, store.version_path(version, "silver"), SILVER_SCHEMA)
    gold = read_partitioned(spark, store.version_path(version, "gold"), GOLD_SCHEMA)
    return silver, gold, version


def consistent_zone_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold published as one version and read back as a pair, day by day.

    Returns, per order day of the current version, silver's row count and
    amount next to gold's revenue and the version both came from.
    """
    store = SnapshotStore(spark, scratch_path(spark, "zones"))
    publish_zones(spark, database_silver(spark, tables_dir), store)
    silver, gold, version = read_zones(spark, store)
    per_day = silver.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_rows"), exact_sum(F.col("amount")).alias("silver_amount")
    )
    return per_day.join(gold, "order_date", "full_outer").withColumn("version", F.lit(version))


# Who is told when a feed's load misses its deadline.
FEED_OWNERS = {
    "order_drops": "partner-files",
    "api_pages": "partner-api",
    "order_events": "order-events",
}
# A day's data is due by this time on the following day (the daily run starts then).
LOAD_DEADLINE = _dt.timedelta(hours=26)


def _deadline(day_text):
    day_no = F.unix_date(F.try_to_timestamp(day_text, F.lit("yyyy-MM-dd")).cast("date")).cast("bigint")
    return F.timestamp_micros(day_no * F.lit(86_400_000_000) + F.lit(int(LOAD_DEADLINE.total_seconds() * 1_000_000)))


def sla_breach_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed loads that missed their deadline or failed, one alert per feed and load day.

    A day's data is due at 02:00 UTC the next day. File drops are late when a
    file of the day lands after that; events when one is received after it;
    API loads fail on a day with error or malformed pages. Each alert names
    the owning team.
    """
    drops = feeds.order_drops(spark, tables_dir).select(
        F.lit("order_drops").alias("feed"),
        F.regexp_extract("file_name", r"dt=(\d{4}-\d{2}-\d{2})", 1).alias("load_date"),
        F.col("landed_at").alias("arrived_at"),
        F.lit(False).alias("failed"),
    )
    events = feeds.order_events(spark, tables_dir).where(F.col("event_ts").isNotNull()).select(
        F.lit("order_events").alias("feed"),
        utc_day_text(F.col("event_ts")).alias("load_date"),
        F.col("received_at").alias("arrived_at"),
        F.lit(False).alias("failed"),
    )
    pages = classify_pages(feeds.api_pages(spark, tables_dir)).select(
        F.lit("api_pages").alias("feed"),
        utc_day_text(F.col("fetched_at")).alias("load_date"),
        F.col("fetched_at").alias("arrived_at"),
        (F.col("page_state") != "good").alias("failed"),
    )
    units = drops.unionByName(events).unionByName(pages).withColumn("deadline", _deadline(F.col("load_date")))
    per_load = units.groupBy("feed", "load_date").agg(
        F.max("deadline").alias("deadline"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_if(F.col("arrived_at") > F.col("deadline")).cast("bigint").alias("late_units"),
        F.count_if("failed").cast("bigint").alias("failed_units"),
    )
    owners = F.create_map(*[x for k, v in FEED_OWNERS.items() for x in (F.lit(k), F.lit(v))])
    status = F.when(F.col("failed_units") > 0, "failed").when(F.col("late_units") > 0, "late")
    return per_load.withColumn("status", status).where(F.col("status").isNotNull()).withColumn(
        "owner", owners[F.col("feed")]
    )


SLA_BREACH_ALERTS_SQL = f"""
WITH u AS (
    SELECT 'order_drops' AS feed, regexp_extract(file_name, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS load_date,
           landed_at AS arrived_at, false AS failed
    FROM order_drops
    UNION ALL
    SELECT 'order_events', {utc_day_sql('event_ts')}, received_at, false FROM order_events WHERE event_ts IS NOT NULL
    UNION ALL
    SELECT 'api_pages', {utc_day_sql('fetched_at')}, fetched_at, NOT (http_status = 200 AND {GOOD_BODY_SQL})
    FROM api_pages),
d AS (SELECT *, try_cast(load_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 26 HOUR AS deadline FROM u),
p AS (SELECT feed, load_date, max(deadline) AS deadline, max(arrived_at) AS last_arrival,
             count(*) FILTER (WHERE arrived_at > deadline) AS late_units, count(*) FILTER (WHERE failed) AS failed_units
      FROM d GROUP BY feed, load_date)
SELECT feed, load_date, deadline, last_arrival, late_units, failed_units,
       CASE WHEN failed_units > 0 THEN 'failed' ELSE 'late' END AS status,
       CASE feed WHEN 'order_drops' THEN 'partner-files' WHEN 'api_pages' THEN 'partner-api' ELSE 'order-events' END AS owner
FROM p WHERE failed_units > 0 OR late_units > 0
"""
