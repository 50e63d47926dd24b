"""A live list of orders that were not paid within a day of being placed."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.functions.times import utc_day_text
from curate.session import scratch_path
from curate.sinks.tables import create_partitioned_table, replace_partitions, rows_of_days
from curate.streaming.jobs import ensure_folder, for_each_batch

TIME_TO_PAY = _dt.timedelta(hours=24)
# Events after which an order needs no follow-up.
SETTLING_EVENTS = ("paid", "cancelled")
WAITING_SCHEMA = "order_id string, created_ts timestamp, due_day string"
CLOCK_SCHEMA = "newest_ts timestamp"


def due_time(created: Column) -> Column:
    """When an order placed at ``created`` must have been paid."""
    return created + F.lit(TIME_TO_PAY)


def payment_states(events: DataFrame) -> DataFrame:
    """Per order: when it was placed, when it was first settled, and its newest event time.

    All three are a least or greatest time, so redelivered events, their order
    and their lateness make no difference.
    """
    kind, at = F.col("event_type"), F.col("event_ts")
    return events.where(at.isNotNull()).groupBy("order_id").agg(
        F.min(F.when(kind == "created", at)).alias("created_ts"),
        F.min(F.when(kind.isin(*SETTLING_EVENTS), at)).alias("settled_ts"),
        F.max(at).alias("newest_ts"),
    )


def _waiting(states: DataFrame) -> DataFrame:
    """Orders that were placed and not settled in time, with the day on which payment is due."""
    due = due_time(F.col("created_ts"))
    unsettled = F.col("created_ts").isNotNull() & (F.col("settled_ts").isNull() | (F.col("settled_ts") > due))
    return states.where(unsettled).select("order_id", "created_ts", utc_day_text(due).alias("due_day"))


def _advance_clock(spark: SparkSession, clock_path: str, newest: _dt.datetime | None, batch_id: int) -> None:
    """Save the newest event time. Batches write to two places in turn, so one always holds a whole value."""
    known = spark.read.schema(CLOCK_SCHEMA).parquet(clock_path).agg(F.max("newest_ts")).first()[0]
    newest = max((ts for ts in (known, newest) if ts is not None), default=None)
    rows = spark.createDataFrame([(newest,)], CLOCK_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{clock_path}/turn={batch_id % 2}")


def track_unpaid_orders(
    spark: SparkSession,
    orders: DataFrame,
    payments: DataFrame,
    waiting_table: str,
    clock_path: str,
    checkpoint: str,
) -> None:
    """Follow the order and payment event streams and keep the orders that still wait for payment.

    The streaming state holds three times per order and never expires, because a
    payment may arrive any number of days late and still take its order off the
    list (at many orders, run with the RocksDB state store). A micro-batch emits
    only orders with new events. ``waiting_table`` holds the orders without a
    payment in time, partitioned by the day on which it is due; only days whose
    rows change are rewritten. Whether an order is overdue is decided when the
    list is read, by the newest event time seen, which ``clock_path`` keeps: time
    passing needs no rewrite.

    A micro-batch that stops anywhere and runs again finds its own changes and
    leads to the same table and clock.
    """
    columns = ["order_id", "event_type", "event_ts"]
    if not spark.catalog.tableExists(waiting_table):
        create_partitioned_table(spark.createDataFrame([], WAITING_SCHEMA), waiting_table, "due_day")
    ensure_folder(spark, f"{clock_path}/turn=0", CLOCK_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Written once: the steps below then need no task for each part of the streaming state.
        staged = scratch_path(spark, "payment-states")
        batch.hint("rebalance").write.parquet(staged)
        batch = spark.read.schema(batch.schema).parquet(staged)
        changed, waiting = batch.select("order_id"), _waiting(batch)
        stored = spark.table(waiting_table).join(changed, "order_id", "left_semi").select(*waiting.columns)
        # A row on both sides is stored already and needs no write.
        differing = waiting.exceptAll(stored).union(stored.exceptAll(waiting))
        days = [row[0] for row in differing.select("due_day").distinct().collect()]
        if days:
            others = rows_of_days(spark.table(waiting_table), days, "due_day").join(changed, "order_id", "left_anti")
            rows = others.select(*waiting.columns).union(rows_of_days(waiting, days, "due_day"))
            replace_partitions(spark, waiting_table, rows, days, "due_day")
        _advance_clock(spark, clock_path, batch.agg(F.max("newest_ts")).first()[0], batch_id)

    events = orders.select(*columns).unionByName(payments.select(*columns))
    for_each_batch(payment_states(events), checkpoint, merge, output_mode="update")


def read_unpaid_orders(spark: SparkSession, waiting_table: str, clock_path: str) -> DataFrame:
    """Orders whose time to pay has passed by the newest event seen: order_id, created_ts, due_ts."""
    newest = spark.read.schema(CLOCK_SCHEMA).parquet(clock_path).agg(F.max("newest_ts")).first()[0]
    now = F.lit(newest).cast("timestamp")
    waiting = spark.table(waiting_table).where(F.col("due_day") <= utc_day_text(now))
    return waiting.select("order_id", "created_ts", due_time(F.col("created_ts")).alias("due_ts")).where(F.col("due_ts") <= now)


UNPAID_ORDERS_SQL = """
WITH e AS (SELECT order_id, event_type, event_ts FROM order_events WHERE event_ts IS NOT NULL
           UNION ALL SELECT order_id, event_type, event_ts FROM payment_retries WHERE event_ts IS NOT NULL),
c AS (SELECT order_id, min(event_ts) AS created_ts, min(event_ts) + INTERVAL 24 HOURS AS due_ts
      FROM e WHERE event_type = 'created' GROUP BY order_id)
SELECT order_id, created_ts, due_ts FROM c
WHERE due_ts <= (SELECT max(event_ts) FROM e)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.order_id = c.order_id AND event_type IN ('paid', 'cancelled') AND event_ts <= due_ts)
"""
