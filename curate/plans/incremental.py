"""Incremental maintenance of silver and gold: merge new versions, refresh touched days.

Silver is a catalog table partitioned by ``order_date`` with the silver columns
plus ``change_seq``; gold is a table ``order_date, daily_revenue`` partitioned
the same way. Only days that gain, lose or change rows are rewritten,
including the day an order moved away from.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curate.operators.cleanse import SILVER_COLUMNS
from curate.operators.marts import daily_revenue
from curate.plans.feeds import database_silver, order_rows
from curate.plans.sql_fragments import DATABASE_SILVER_CTE, cents_sql, exact_sum_sql, utc_day_sql
from curate.session import scratch_path
from curate.sinks.tables import replace_partitions, rows_of_days

MERGED_SILVER_COLUMNS = (*SILVER_COLUMNS, "change_seq")


def upsert_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
    partition_column: str = "order_date",
    before_change: Callable[[list[str]], None] | None = None,
) -> list[str]:
    """Merge ``batch`` (at most one row per key) into a partitioned table, newest version winning.

    A batch row replaces the stored row of its key when its version (the
    ``version_columns`` compared in order) is greater, or is inserted when the
    key is new; replaying a batch changes nothing. Only partitions that gain,
    lose or change rows are rewritten. Returns those partition values, which
    ``before_change`` is given before the table changes.

    The batch is staged once. A key may be stored in several partitions, as after
    a backfill or a merge that stopped halfway; a batch row at least as new as all
    of them then replaces them all. The stored rows of its keys are found with a semi-join, for which
    Spark broadcasts the batch keys when their size in bytes allows it.
    """
    columns = spark.table(table).columns
    base = scratch_path(spark, f"{table}-merge")
    batch.select(*columns).write.mode("overwrite").parquet(f"{base}/batch")
    staged = spark.read.parquet(f"{base}/batch")
    batch_keys = staged.select(*keys)
    current = spark.table(table)
    version = F.struct(*[F.col(c) for c in version_columns])
    stored = current.select(
        *[F.col(k).alias(f"_old_{k}") for k in keys],
        version.alias("_old_version"),
        F.col(partition_column).alias("_old_part"),
    )
    same_key = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in keys])
    stored_hits = stored.join(batch_keys, same_key, "left_semi").groupBy(*[f"_old_{k}" for k in keys]).agg(
        F.max("_old_version").alias("_old_version"), F.collect_set("_old_part").alias("_old_parts")
    )
    winners = (
        staged.join(stored_hits, same_key, "left")
        .where(
            F.col("_old_version").isNull() | (version > F.col("_old_version"))
            | ((version == F.col("_old_version")) & (F.size("_old_parts") > 1))
        )
    )
    winners.write.mode("overwrite").parquet(f"{base}/winners")
    winners = spark.read.parquet(f"{base}/winners")
    parts = winners.select(F.col(partition_column).alias("p")).union(
        winners.select(F.explode("_old_parts").alias("p"))
    ).distinct()
    touched = [r[0] for r in parts.collect()]
    if not touched:
        return []
    if before_change:
        before_change(touched)
    replaced = winners.select(*[F.col(k).alias(f"_old_{k}") for k in keys])
    kept = rows_of_days(current, touched, partition_column).join(replaced, same_key, "left_anti")
    new_content = kept.select(*columns).unionByName(winners.select(*columns))
    replace_partitions(spark, table, new_content, touched, partition_column)
    return touched


def upsert_silver(spark: SparkSession, silver_table: str, batch: DataFrame) -> list[str]:
    """Merge a cleansed batch (one row per order, with ``change_seq``) into the silver table.

    Returns the touched days: the old and new ``order_date`` of every replaced
    or inserted order.
    """
    return upsert_latest(spark, silver_table, batch.select(*MERGED_SILVER_COLUMNS), ["order_id"], ["change_seq"])


def refresh_gold_days(spark: SparkSession, gold_table: str, silver_table: str, days: list[str]) -> None:
    """Recompute gold daily revenue for ``days`` from silver; emptied days lose their row."""
    fresh = daily_revenue(rows_of_days(spark.table(silver_table), days))
    replace_partitions(spark, gold_table, fresh.select("daily_revenue", "order_date"), days)


def backfill_days(
    spark: SparkSession,
    silver_table: str,
    gold_table: str,
    fresh_silver: DataFrame,
    start: str,
    end: str,
) -> list[str]:
    """Reprocess order days ``start``..``end`` (inclusive) from freshly cleansed silver.

    Silver and gold are rewritten for exactly those days; a day in the range
    without rows is cleared and days outside are untouched. Running it twice
    gives the same tables.
    """
    in_range = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") <= F.lit(end))
    days = _days_between(start, end)
    replace_partitions(spark, silver_table, fresh_silver.select(*MERGED_SILVER_COLUMNS).where(in_range), days)
    refresh_gold_days(spark, gold_table, silver_table, days)
    return days


def _days_between(start: str, end: str) -> list[str]:
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


# Instant separating the previous load from the current one in the restatement report.
PREVIOUS_LOAD_CUT = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def restatement_diff(old_gold: DataFrame, new_gold: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Days whose revenue changed between two gold loads, with old, new and the delta."""
    joined = old_gold.select("order_date", F.col("daily_revenue").alias("old_revenue"), F.lit(True).alias("_in_old")).join(
        new_gold.select("order_date", F.col("daily_revenue").alias("new_revenue"), F.lit(True).alias("_in_new")),
        "order_date",
        "full_outer",
    )
    old, new = F.col("old_revenue"), F.col("new_revenue")
    changed = (
        F.col("_in_old").isNull()
        | F.col("_in_new").isNull()
        | (old.isNull() != new.isNull())
        | F.coalesce(F.abs(new - old) > F.lit(tolerance), F.lit(False))
    )
    delta = F.coalesce(new, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))
    return joined.where(changed).select("order_date", "old_revenue", "new_revenue", delta.alias("delta"))


def gold_restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order days whose published revenue changed between the previous load and now.

    The previous load is the relational table as of the cut (rows written
    before it); the current load is the whole table.
    """
    rows = order_rows(spark, tables_dir)
    old_gold = daily_revenue(database_silver(spark, tables_dir, rows=rows.where(F.col("updated_at") < F.lit(PREVIOUS_LOAD_CUT))))
    new_gold = daily_revenue(database_silver(spark, tables_dir, rows=rows))
    return restatement_diff(old_gold, new_gold)


GOLD_RESTATEMENT_DIFF_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
new_gold AS (SELECT order_date, {exact_sum_sql('amount')} AS daily_revenue FROM silver GROUP BY 1),
old_silver AS (
    SELECT order_id, {utc_day_sql('order_ts')} AS order_date, {cents_sql('amount')} AS amount
    FROM order_rows
    WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_seq DESC) = 1),
old_gold AS (SELECT order_date, {exact_sum_sql('amount')} AS daily_revenue FROM old_silver GROUP BY 1)
SELECT coalesce(o.order_date, n.order_date) AS order_date, o.daily_revenue AS old_revenue, n.daily_revenue AS new_revenue,
       coalesce(n.daily_revenue, 0) - coalesce(o.daily_revenue, 0) AS delta
FROM old_gold o FULL OUTER JOIN new_gold n ON o.order_date = n.order_date
WHERE o.order_date IS NULL OR n.order_date IS NULL OR (o.daily_revenue IS NULL) <> (n.daily_revenue IS NULL)
   OR abs(n.daily_revenue - o.daily_revenue) > 0.005
"""
