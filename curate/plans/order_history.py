"""Orders over time: a feed of what each daily run changed in silver, and the backlog at the end of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.operators.changes import TRACKED, changes_between_states, changes_of_batch, order_states, totals_over_time
from curate.operators.enrich import apply_status_rules
from curate.plans import feeds
from curate.plans.sql_fragments import cents_sql, status_code_sql
from curate.session import scratch_path
from curate.sinks.files import read_partitioned, write_partitioned_parquet

DAY_MICROS = 86_400_000_000
RUN_HOUR = 2
FEED_SCHEMA = (
    "run_ts timestamp, order_id string, op string, changed_columns array<string>, "
    "customer_id string, order_ts timestamp, amount double, status string"
)


def run_number(loaded: Column, hour: int = RUN_HOUR) -> Column:
    """The daily run, as days since 1970, that is the first to start after ``loaded``; runs start at ``hour`` UTC."""
    return F.floor((F.unix_micros(loaded) - hour * DAY_MICROS // 24) / F.lit(DAY_MICROS)) + 1


def _feed_rows(changes: DataFrame, run: Column, hour: int = RUN_HOUR) -> DataFrame:
    run_ts = F.timestamp_micros(run * DAY_MICROS + hour * DAY_MICROS // 24)
    return changes.select(run_ts.alias("run_ts"), "order_id", "op", "changed_columns", *TRACKED, F.date_from_unix_date(run.cast("int")).cast("string").alias("run_date"))


def write_change_history(order_rows: DataFrame, path: str) -> None:
    """The feed of all daily runs so far, replacing what is at ``path``; one folder ``run_date`` for each run with changes."""
    changes = changes_between_states(order_states(order_rows, run_number(F.col("updated_at"))))
    write_partitioned_parquet(_feed_rows(changes, F.col("period")), path, "run_date")


def write_run_changes(silver: DataFrame, batch: DataFrame, path: str, run: int) -> None:
    """Add one daily run to the feed at ``path``: what ``batch``, the raw rows it loaded, changes in ``silver``.

    Running it again, with ``silver`` as before the run, replaces the run's changes.
    """
    rows = _feed_rows(changes_of_batch(silver, batch), F.lit(run))
    day = dt.date(1970, 1, 1) + dt.timedelta(days=run)
    rows.drop("run_date").write.mode("overwrite").parquet(f"{path}/run_date={day}")


def read_change_feed(spark: SparkSession, path: str) -> DataFrame:
    """The feed with its ``run_date``; a filter on it reads only the runs asked for."""
    return spark.read.schema(f"{FEED_SCHEMA}, run_date string").parquet(path)


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that each daily run added to silver or changed there, with their new values."""
    path = scratch_path(spark, "silver-changes")
    write_change_history(feeds.order_rows(spark, tables_dir), path)
    return read_change_feed(spark, path).drop("run_date")


def order_backlog(order_rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Orders and their worth per status group at the end of each UTC day from the first to the last change."""
    day = F.floor(F.unix_micros("updated_at") / F.lit(DAY_MICROS))
    last = order_rows.agg(F.max(day)).first()[0]
    states = apply_status_rules(order_states(order_rows, day), rules, statuses=order_rows)
    totals = totals_over_time(states, "status_group", last or 0)
    as_of = F.date_from_unix_date(F.col("period").cast("int")).cast("string")
    return totals.select(as_of.alias("as_of_date"), "status_group", "orders", "amount")


def order_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backlog history, written as gold partitioned by day and read back."""
    path = scratch_path(spark, "gold-backlog")
    backlog = order_backlog(feeds.order_rows(spark, tables_dir), feeds.status_rules(spark, tables_dir))
    write_partitioned_parquet(backlog, path, "as_of_date")
    return read_partitioned(spark, path, backlog.schema)


_VERSIONS_CTE = f"""
v AS (SELECT order_id, customer_id, order_ts, {cents_sql('amount')} AS amount, status, change_seq, updated_at FROM order_rows
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL)"""

SILVER_CHANGES_SQL = f"""
WITH {_VERSIONS_CTE.strip()},
r AS (SELECT *, date_trunc('day', updated_at - INTERVAL 2 HOUR) + INTERVAL 26 HOUR AS run_ts FROM v),
s AS (SELECT DISTINCT a.order_id, a.run_ts, (SELECT max(b.change_seq) FROM r b WHERE b.order_id = a.order_id AND b.run_ts <= a.run_ts) AS seq FROM r a),
h AS (SELECT s.run_ts, v.*, lag(v) OVER o AS old FROM s JOIN v ON s.order_id = v.order_id AND s.seq = v.change_seq
      WINDOW o AS (PARTITION BY v.order_id ORDER BY s.run_ts)),
c AS (SELECT run_ts, order_id, CASE WHEN old IS NULL THEN 'insert' ELSE 'update' END AS op, customer_id, order_ts, amount, status,
             CASE WHEN old IS NULL THEN [] ELSE list_filter([
               CASE WHEN customer_id IS DISTINCT FROM old.customer_id THEN 'customer_id' END,
               CASE WHEN order_ts IS DISTINCT FROM old.order_ts THEN 'order_ts' END,
               CASE WHEN amount IS DISTINCT FROM old.amount THEN 'amount' END,
               CASE WHEN status IS DISTINCT FROM old.status THEN 'status' END], lambda x: x IS NOT NULL) END AS changed_columns
      FROM h)
SELECT * FROM c WHERE op = 'insert' OR len(changed_columns) > 0
"""

ORDER_BACKLOG_SQL = f"""
WITH {_VERSIONS_CTE.strip()},
days AS (SELECT unnest(generate_series(date_trunc('day', min(updated_at)), max(updated_at), INTERVAL 1 DAY)) AS day FROM order_rows),
s AS (SELECT day, v.* FROM days JOIN v ON updated_at < day + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY change_seq DESC) = 1)
SELECT strftime(day, '%Y-%m-%d') AS as_of_date, coalesce(r.status_group, 'unknown') AS status_group, count(*) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DOUBLE) AS amount
FROM s LEFT JOIN status_rules r ON {status_code_sql('s.status')} = r.status_code GROUP BY 1, 2
"""
