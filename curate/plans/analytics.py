"""Gold marts and analyses over silver orders, customers and all three feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.functions.numbers import exact_sum
from curate.functions.text import clean_country, clean_email, nfc_name
from curate.functions.times import utc_day_text
from curate.operators.components import connected_components
from curate.operators.enrich import apply_status_rules, enrich_with_dimension
from curate.operators.marts import daily_kpis, daily_revenue, trailing_sum_by_day
from curate.operators.merge import merge_feeds, unify_feeds
from curate.plans import feeds
from curate.plans.feeds import api_silver, database_silver, file_silver
from curate.plans.sql_fragments import (
    API_RECORDS_CTE,
    API_SILVER_CTE,
    DATABASE_GOLD_CTE,
    DATABASE_SILVER_CTE,
    FILE_SILVER_CTE,
    cents_sql,
    decimal_text_sql,
    time_text_sql,
    utc_day_sql,
)
from curate.session import run_timestamp, scratch_path
from curate.sources.api import api_records

CUSTOMER_ATTRIBUTES = ("segment", "country_code", "is_active")


def customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders with customer segment, country and activity; unknown customers flagged."""
    silver = database_silver(spark, tables_dir)
    enriched = enrich_with_dimension(
        silver.select("order_id", "customer_id", "order_date", "amount"),
        feeds.customer_master(spark, tables_dir),
        "customer_id",
        CUSTOMER_ATTRIBUTES,
    )
    return enriched.select("order_id", "customer_id", "order_date", "amount", *CUSTOMER_ATTRIBUTES, "customer_found")


CUSTOMER_ENRICHMENT_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT s.order_id, s.customer_id, s.order_date, s.amount, c.segment, c.country_code, c.is_active,
       c.customer_id IS NOT NULL AS customer_found
FROM silver s LEFT JOIN customer_master c ON s.customer_id = c.customer_id
"""


def status_rules_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status group and revenue flag of each silver order from the ordered status rules."""
    rows = feeds.order_rows(spark, tables_dir)
    silver = database_silver(spark, tables_dir, rows=rows).select("order_id", "status")
    return apply_status_rules(silver, feeds.status_rules(spark, tables_dir), statuses=rows).select(
        "order_id", "status", "status_group", "counts_as_revenue"
    )


def gold_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, distinct customers, revenue and average order value per day and channel."""
    silver = database_silver(spark, tables_dir, keep=("channel",))
    return daily_kpis(silver, ["channel"])


GOLD_DAILY_KPIS_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT order_date, channel, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(amount), 0) AS avg_order_value
FROM silver GROUP BY order_date, channel
"""


def cleanse_customers(master: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standardised customer dimension: e-mail, country and name cleaned, the rest unchanged.

    ``keep`` names further columns to carry along.
    """
    return master.select(
        "customer_id",
        nfc_name(F.col("full_name")).alias("full_name"),
        clean_email(F.col("email")).alias("email"),
        clean_country(F.col("country_code")).alias("country_code"),
        "segment",
        "is_active",
        "created_at",
        "updated_at",
        *keep,
    )


def customer_master_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver customer dimension, written as a table and read back."""
    path = scratch_path(spark, "silver-customers")
    cleanse_customers(feeds.customer_master(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def revenue_by_country_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly orders and revenue by cleansed customer country and segment."""
    silver = database_silver(spark, tables_dir).select("order_id", "customer_id", "order_date", "amount")
    master = feeds.customer_master(spark, tables_dir).withColumn("country_code", clean_country(F.col("country_code")))
    enriched = enrich_with_dimension(silver, master, "customer_id", ("segment", "country_code"))
    return enriched.groupBy(
        F.substring("order_date", 1, 7).alias("order_month"), "country_code", "segment"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("orders"), exact_sum(F.col("amount")).alias("revenue"))


REVENUE_BY_COUNTRY_SEGMENT_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
m AS (SELECT customer_id, segment,
             CASE WHEN regexp_full_match(upper(trim(country_code)), '[A-Z]{{2}}') THEN upper(trim(country_code)) END AS country_code
      FROM customer_master)
SELECT substr(s.order_date, 1, 7) AS order_month, m.country_code, m.segment, count(*) AS orders,
       CAST(sum(CAST(s.amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM silver s LEFT JOIN m ON s.customer_id = m.customer_id GROUP BY 1, 2, 3
"""


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, first and last order and active days per customer."""
    silver = database_silver(spark, tables_dir)
    return silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
        F.count_distinct("order_date").cast("bigint").alias("active_days"),
    )


CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT customer_id, count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       min(order_ts) AS first_order_ts, max(order_ts) AS last_order_ts, count(DISTINCT order_date) AS active_days
FROM silver GROUP BY customer_id
"""


def top_customers_monthly(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest revenue in each month (ties by customer id).

    ``row_number() <= k`` lets Spark keep only the top ``k`` per month inside
    each task before the shuffle, so a month with millions of customers sends
    ``k`` rows per task, not all of them.
    """
    silver = database_silver(spark, tables_dir)
    revenue = silver.groupBy(F.substring("order_date", 1, 7).alias("order_month"), "customer_id").agg(
        exact_sum(F.col("amount")).alias("revenue")
    ).where(F.col("revenue").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("order_month").orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    )
    ranked = revenue.withColumn("rank_no", rank.cast("int")).where(F.col("rank_no") <= k)
    return ranked.select("order_month", "rank_no", "customer_id", "revenue")


TOP_CUSTOMERS_MONTHLY_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
r AS (SELECT substr(order_date, 1, 7) AS order_month, customer_id,
             CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
      FROM silver GROUP BY 1, 2)
SELECT order_month, CAST(row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank_no,
       customer_id, revenue
FROM r WHERE revenue IS NOT NULL QUALIFY rank_no <= 5
"""


def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at month-and-channel, month and grand-total grain in one rollup.

    ``grouping_id`` tells a subtotal's NULL channel apart from orders whose
    channel is NULL.
    """
    silver = database_silver(spark, tables_dir, keep=("channel",)).withColumn(
        "order_month", F.substring("order_date", 1, 7)
    )
    rolled = silver.rollup("order_month", "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    grain = F.when(F.col("_gid") == 0, "month_channel").when(F.col("_gid") == 1, "month").otherwise("total")
    return rolled.select(grain.alias("grain"), "order_month", "channel", "orders", "revenue")


MONTHLY_REVENUE_ROLLUP_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT CASE grouping(substr(order_date, 1, 7), channel) WHEN 0 THEN 'month_channel' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       substr(order_date, 1, 7) AS order_month, channel, count(*) AS orders,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM silver GROUP BY ROLLUP (substr(order_date, 1, 7), channel)
"""


def rolling_revenue_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold daily revenue with its trailing seven-calendar-day total.

    The window runs over the gold table, one row per day, so its single
    ordered partition is bounded by the number of days, not by orders.
    """
    gold = daily_revenue(database_silver(spark, tables_dir)).withColumn(
        "_cents", F.col("daily_revenue").try_cast("decimal(28,2)")
    )
    rolled = trailing_sum_by_day(gold, "_cents", 7, "revenue_7d")
    return rolled.select("order_date", "daily_revenue", F.col("revenue_7d").cast("double").alias("revenue_7d"))


ROLLING_REVENUE_7D_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}, {DATABASE_GOLD_CTE.strip()}
SELECT order_date, daily_revenue,
       CAST(sum(CAST(daily_revenue AS DECIMAL(28,2))) OVER (ORDER BY CAST(order_date AS DATE)
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DOUBLE) AS revenue_7d
FROM gold
"""


def _month_index(month: Column) -> Column:
    return F.year(F.to_date(month, "yyyy-MM")) * 12 + F.month(F.to_date(month, "yyyy-MM"))


def first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-order month still ordering 0, 1, 2, ... months later.

    Orders are first reduced to distinct (customer, month) pairs, so a heavy
    customer contributes one row per active month.
    """
    silver = database_silver(spark, tables_dir)
    active = silver.select("customer_id", F.substring("order_date", 1, 7).alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    offsets = active.withColumn("cohort_month", cohort).withColumn(
        "month_offset", (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    )
    return offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))


FIRST_ORDER_COHORTS_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()},
a AS (SELECT DISTINCT customer_id, substr(order_date, 1, 7) AS month FROM silver),
c AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM a)
SELECT cohort_month,
       CAST((CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER))
          - (CAST(substr(cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort_month, 6, 2) AS INTEGER)) AS INTEGER) AS month_offset,
       count(*) AS customers
FROM c GROUP BY 1, 2
"""


def orphan_customer_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders whose customer is missing from master data, summarised per customer.

    Orders are aggregated per customer before the anti-join, so the join
    compares one row per customer on each side and a hot customer is no
    hotter than any other.
    """
    silver = database_silver(spark, tables_dir)
    per_customer = silver.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        exact_sum(F.col("amount")).alias("revenue"),
        F.min(F.unix_date(F.to_date("order_date"))).alias("_first_day"),
    )
    known = feeds.customer_master(spark, tables_dir).select("customer_id")
    return per_customer.join(known, "customer_id", "left_anti").select(
        "customer_id", "orders", "revenue",
        F.date_format(F.date_from_unix_date("_first_day"), "yyyy-MM-dd").alias("first_order_date"),
    )


ORPHAN_CUSTOMER_ORDERS_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT customer_id, count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       min(order_date) AS first_order_date
FROM silver WHERE customer_id NOT IN (SELECT customer_id FROM customer_master) GROUP BY customer_id
"""


def _amounts_differ(a: Column, b: Column) -> Column:
    return (a.isNull() != b.isNull()) | (F.abs(a - b) > F.lit(0.005))


def cross_source_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders held by two or more feed silvers whose amounts or order days disagree.

    The three silvers are stacked and pivoted per ``order_id`` with one
    aggregation, so no join between the feeds is needed; days travel as day
    numbers so the aggregation stays hash-based.
    """
    ts = run_timestamp()
    tagged = reduce(
        lambda a, b: a.unionByName(b),
        [
            s(spark, tables_dir, ts).select("order_id", "amount", "order_date", F.lit(tag).alias("feed"))
            for tag, s in (("rdbms", database_silver), ("api", api_silver), ("file", file_silver))
        ],
    )

    def pick(tag: str, value: Column, name: str) -> Column:
        return F.max(F.when(F.col("feed") == tag, value)).alias(name)

    day_no = F.unix_date(F.to_date("order_date"))
    per_order = tagged.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("feeds"),
        *[F.count_if(F.col("feed") == tag).alias(f"_has_{tag}") for tag in ("rdbms", "api", "file")],
        *[pick(tag, F.col("amount"), f"{tag}_amount") for tag in ("rdbms", "api", "file")],
        *[pick(tag, day_no, f"_{tag}_day") for tag in ("rdbms", "api", "file")],
    ).where(F.col("feeds") >= 2)
    per_order = per_order.withColumns(
        {f"{tag}_date": F.date_format(F.date_from_unix_date(F.col(f"_{tag}_day")), "yyyy-MM-dd")
         for tag in ("rdbms", "api", "file")}
    )
    conflict = F.lit(False)
    for x, y in (("rdbms", "api"), ("rdbms", "file"), ("api", "file")):
        both = (F.col(f"_has_{x}") > 0) & (F.col(f"_has_{y}") > 0)
        differ = _amounts_differ(F.col(f"{x}_amount"), F.col(f"{y}_amount")) | (
            F.col(f"{x}_date") != F.col(f"{y}_date")
        )
        conflict = conflict | (both & F.coalesce(differ, F.lit(False)))
    return per_order.where(conflict).select(
        "order_id", "feeds", "rdbms_amount", "api_amount", "file_amount", "rdbms_date", "api_date", "file_date"
    )


CROSS_SOURCE_CONFLICTS_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}, {FILE_SILVER_CTE.strip()}, {API_RECORDS_CTE.strip()}, {API_SILVER_CTE.strip()},
u AS (SELECT coalesce(r.order_id, a.order_id, f.order_id) AS order_id,
             CAST((r.order_id IS NOT NULL)::INT + (a.order_id IS NOT NULL)::INT + (f.order_id IS NOT NULL)::INT AS INTEGER) AS feeds,
             r.order_id IS NOT NULL AS hr, a.order_id IS NOT NULL AS ha, f.order_id IS NOT NULL AS hf,
             r.amount AS rdbms_amount, a.amount AS api_amount, f.amount AS file_amount,
             r.order_date AS rdbms_date, a.order_date AS api_date, f.order_date AS file_date
      FROM silver r FULL OUTER JOIN api_silver a ON r.order_id = a.order_id
      FULL OUTER JOIN file_silver f ON coalesce(r.order_id, a.order_id) = f.order_id)
SELECT order_id, feeds, rdbms_amount, api_amount, file_amount, rdbms_date, api_date, file_date FROM u
WHERE feeds >= 2 AND (
   (hr AND ha AND coalesce((rdbms_amount IS NULL) <> (api_amount IS NULL) OR abs(rdbms_amount - api_amount) > 0.005 OR rdbms_date <> api_date, false))
OR (hr AND hf AND coalesce((rdbms_amount IS NULL) <> (file_amount IS NULL) OR abs(rdbms_amount - file_amount) > 0.005 OR rdbms_date <> file_date, false))
OR (ha AND hf AND coalesce((api_amount IS NULL) <> (file_amount IS NULL) OR abs(api_amount - file_amount) > 0.005 OR api_date <> file_date, false)))
"""

# Preference among feeds when two deliver the same version time: database, API, file.
FEED_PREFERENCE = {"rdbms": 0, "api": 1, "file": 2}


def unified_raw_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three feeds in one raw layout with a common version time and tie-breakers."""
    return unify_feeds(feeds.order_rows(spark, tables_dir), feeds.api_pages(spark, tables_dir), feeds.order_drops(spark, tables_dir))


def multi_source_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily orders and revenue over database, API and file orders merged by ``order_id``.

    The newest version across feeds wins (ties prefer database, then API, then
    file, then the feed's own order).
    """
    silver = merge_feeds(unified_raw_orders(spark, tables_dir), run_timestamp())
    return silver.groupBy("order_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), exact_sum(F.col("amount")).alias("daily_revenue")
    )


MULTI_SOURCE_DAILY_REVENUE_SQL = f"""
WITH {API_RECORDS_CTE.strip()},
u AS (
  SELECT order_id, customer_id, order_ts, amount, updated_at AS vt, 0 AS fr, change_seq AS seq, NULL AS fn, NULL::BIGINT AS ln
  FROM order_rows
  UNION ALL
  SELECT order_id, customer_id, {time_text_sql('order_ts_text')}, amount, updated_at, 1, page_id, NULL, record_no FROM api_records
  UNION ALL
  SELECT order_id, customer_id, {time_text_sql('order_ts')}, {decimal_text_sql('amount')}, landed_at, 2, NULL, file_name, line_no
  FROM order_drops),
s AS (SELECT order_id, {utc_day_sql('order_ts')} AS order_date, {cents_sql('amount')} AS amount FROM u
      WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY vt DESC NULLS LAST, fr, seq DESC NULLS LAST,
                                 fn DESC NULLS LAST, ln DESC NULLS LAST) = 1)
SELECT order_date, count(*) AS orders, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS daily_revenue
FROM s GROUP BY order_date
"""


def approx_daily_distinct_customers(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order day (HyperLogLog++, ~1% standard error)."""
    silver = database_silver(spark, tables_dir)
    return silver.groupBy("order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers")
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of non-NULL amounts per channel.

    The quantile sketch has rank error about ``1/accuracy`` of the group size
    and merges across tasks, so no group is ever sorted whole.
    """
    silver = database_silver(spark, tables_dir, keep=("channel",)).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("channel").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_fulfillment_latency(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile payment-to-shipment hours per payment day.

    Redeliveries repeat an event's time, so the earliest paid and shipped
    times per order are the same with or without them and need no dedup.
    """
    events = feeds.order_events(spark, tables_dir).where(F.col("event_ts").isNotNull())
    per_order = events.where(F.col("event_type").isin("paid", "shipped")).groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "paid", F.col("event_ts"))).alias("paid_ts"),
        F.min(F.when(F.col("event_type") == "shipped", F.col("event_ts"))).alias("shipped_ts"),
    ).where(F.col("paid_ts").isNotNull() & F.col("shipped_ts").isNotNull())
    latency = (F.unix_micros("shipped_ts") - F.unix_micros("paid_ts")) / F.lit(3_600_000_000)
    q = F.percentile_approx(latency, [0.5, 0.95], accuracy)
    return per_order.groupBy(utc_day_text(F.col("paid_ts")).alias("paid_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q")
    ).select("paid_date", "orders", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))


def identity_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (customer_id, email) ties from master data and API records, usable e-mails only."""
    master = feeds.customer_master(spark, tables_dir).select("customer_id", clean_email(F.col("email")).alias("email"))
    api = api_records(feeds.api_pages(spark, tables_dir)).select(
        "customer_id", clean_email(F.col("customer_email")).alias("email")
    )
    return master.unionByName(api).where(F.col("customer_id").isNotNull() & F.col("email").isNotNull()).distinct()


def connected_ids(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every id with the least id connected to it through shared e-mails.

    Each e-mail ties its ids to the least of them, and the components of those
    ties are found in rounds that grow with the logarithm of the longest chain.
    """
    least = links.groupBy("email").agg(F.min("customer_id").alias("least"))
    ties = links.join(least, "email").select("customer_id", "least")
    return connected_components(spark, ties).toDF("customer_id", "label")


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids linked transitively by shared e-mails, in clusters of two or more."""
    labels = connected_ids(spark, identity_links(spark, tables_dir))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size")).where(
        F.col("cluster_size") >= 2
    )
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")

