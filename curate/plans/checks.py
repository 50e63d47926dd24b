"""Data-quality and monitoring jobs over the raw feeds and silver.

Every check is an aggregation that Spark computes in one pass per table, with
map-side partial aggregation before any shuffle, so a hot key (one customer or
one NULL group holding a large share of rows) collapses to one row per task
before it crosses the network.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curate.functions.numbers import exact_sum, is_decimal_text
from curate.functions.times import parse_time_text, utc_day_text, whole_seconds_between
from curate.operators.quality import (
    REQUIRED_COLUMNS,
    column_presence,
    duplicate_key_groups,
    null_counts,
    quality_report,
)
from curate.plans import feeds
from curate.plans.feeds import database_silver
from curate.plans.sql_fragments import (
    DATABASE_GOLD_CTE,
    DATABASE_SILVER_CTE,
    time_text_sql,
    utc_day_sql,
)
from curate.operators.marts import daily_revenue

_UTC = _dt.timezone.utc


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw orders feed has every required column, by exact name; reads no data."""
    return _union(
        [
            column_presence(feeds.order_rows(spark, tables_dir), REQUIRED_COLUMNS, "order_rows"),
            column_presence(feeds.order_drops(spark, tables_dir), REQUIRED_COLUMNS, "order_drops"),
        ]
    )


REQUIRED_COLUMNS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"EXISTS (SELECT 1 FROM information_schema.columns WHERE table_name = '{t}' AND column_name = '{c}') AS present"
    for t in ("order_rows", "order_drops")
    for c in REQUIRED_COLUMNS
)


def duplicate_keys_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business-key values on more than one row, per raw table (NULL keys form one value)."""
    specs = [
        ("order_rows", "order_id", feeds.order_rows(spark, tables_dir)),
        ("order_drops", "order_id", feeds.order_drops(spark, tables_dir)),
        ("customer_master", "customer_id", feeds.customer_master(spark, tables_dir)),
    ]
    return _union(
        [
            duplicate_key_groups(df.select(key), key).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "duplicate_key_groups"
            )
            for name, key, df in specs
        ]
    )


DUPLICATE_KEYS_CHECK_SQL = """
SELECT 'order_rows' AS table_name, 'order_id' AS key_column,
       (SELECT count(*) FROM (SELECT order_id FROM order_rows GROUP BY order_id HAVING count(*) > 1)) AS duplicate_key_groups
UNION ALL
SELECT 'order_drops', 'order_id',
       (SELECT count(*) FROM (SELECT order_id FROM order_drops GROUP BY order_id HAVING count(*) > 1))
UNION ALL
SELECT 'customer_master', 'customer_id',
       (SELECT count(*) FROM (SELECT customer_id FROM customer_master GROUP BY customer_id HAVING count(*) > 1))
"""


def minimum_amount_check(spark: SparkSession, tables_dir: str, minimum: float = 0) -> DataFrame:
    """Rows checked and rows whose stored amount is strictly below ``minimum``."""
    amount = F.col("amount")
    return feeds.order_rows(spark, tables_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_checked"),
        F.count_if(~F.isnan(amount) & (amount < F.lit(minimum))).cast("bigint").alias("below_minimum"),
    )


MINIMUM_AMOUNT_CHECK_SQL = """
SELECT count(*) AS rows_checked, count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) AS below_minimum
FROM order_rows
"""

INPUT_TABLES = ("order_rows", "order_drops", "api_pages", "order_events", "customer_master", "status_rules")


def min_rows_check(spark: SparkSession, tables_dir: str, min_rows: int = 1) -> DataFrame:
    """Row count of every input table and a 0/1 flag for counts below ``min_rows``."""
    frames = [
        getattr(feeds, name)(spark, tables_dir)
        .agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"))
        .select(F.lit(name).alias("table_name"), "total_rows")
        for name in INPUT_TABLES
    ]
    return _union(frames).withColumn(
        "below_min_rows", (F.col("total_rows") < F.lit(min_rows)).cast("bigint")
    )


MIN_ROWS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, CAST(count(*) < 1 AS BIGINT) AS below_min_rows FROM {t}"
    for t in INPUT_TABLES
)

# Expected raw schema of the file-drop feed.
EXPECTED_DROP_SCHEMA = (
    ("order_id", "string"),
    ("customer_id", "string"),
    ("order_ts", "timestamp"),
    ("amount", "double"),
    ("status", "string"),
    ("currency", "string"),
)


def _converts(expected: str, value: Column) -> Column:
    """True where a text value converts to the expected type by the project's rules."""
    if expected == "timestamp":
        return parse_time_text(value).isNotNull()
    if expected == "double":
        return is_decimal_text(value)
    return value.try_cast(expected).isNotNull()


def schema_type_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the file-drop feed with its expected schema, column by column.

    ``state`` is ``ok``, ``missing`` or ``wrong_type``; ``uncastable_values``
    counts non-NULL values that do not convert (0 for ok, NULL for missing).
    All counts come from one scan.
    """
    df = feeds.order_drops(spark, tables_dir)
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    aggs, rows = [], []
    for i, (name, expected) in enumerate(EXPECTED_DROP_SCHEMA):
        found = actual.get(name)
        if found is None:
            rows.append((name, expected, None, "missing", None))
        elif found == expected:
            rows.append((name, expected, found, "ok", 0))
        else:
            col = F.col(f"`{name}`")
            aggs.append(F.count_if(col.isNotNull() & ~_converts(expected, col)).cast("bigint").alias(f"_c{i}"))
            rows.append((name, expected, found, "wrong_type", f"_c{i}"))
    counts = df.agg(*aggs) if aggs else df.limit(1).agg(F.lit(0).alias("_none"))
    columns = [
        F.struct(
            F.lit(n).alias("column_name"),
            F.lit(e).alias("expected_type"),
            F.lit(a).cast("string").alias("actual_type"),
            F.lit(s).alias("state"),
            (F.col(u) if isinstance(u, str) else F.lit(u).cast("bigint")).alias("uncastable_values"),
        )
        for n, e, a, s, u in rows
    ]
    return counts.select(F.explode(F.array(*columns)).alias("c")).select("c.*")


SCHEMA_TYPE_CHECK_SQL = f"""
SELECT 'order_id' AS column_name, 'string' AS expected_type, 'string' AS actual_type, 'ok' AS state, CAST(0 AS BIGINT) AS uncastable_values
UNION ALL SELECT 'customer_id', 'string', 'string', 'ok', 0
UNION ALL SELECT 'order_ts', 'timestamp', 'string', 'wrong_type',
       (SELECT count(*) FROM order_drops WHERE order_ts IS NOT NULL AND {time_text_sql('order_ts')} IS NULL)
UNION ALL SELECT 'amount', 'double', 'string', 'wrong_type',
       (SELECT count(*) FROM order_drops WHERE amount IS NOT NULL
          AND NOT regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
UNION ALL SELECT 'status', 'string', 'string', 'ok', 0
UNION ALL SELECT 'currency', 'string', NULL, 'missing', NULL
"""


def quality_gate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-metric quality report and verdict over relational silver, in one pass."""
    return quality_report(database_silver(spark, tables_dir))


QUALITY_GATE_REPORT_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT count(*) AS total_rows, CAST(0 AS BIGINT) AS missing_required_columns,
       (SELECT count(*) FROM (SELECT order_id FROM silver GROUP BY order_id HAVING count(*) > 1)) AS duplicate_key_groups,
       count(*) FILTER (WHERE amount < 0) AS invalid_amount_rows,
       CAST(count(*) < 1 AS BIGINT) AS below_min_rows,
       count(*) >= 1 AND count(*) FILTER (WHERE amount < 0) = 0
         AND (SELECT count(*) FROM (SELECT order_id FROM silver GROUP BY order_id HAVING count(*) > 1)) = 0 AS passed
FROM silver
"""


def raw_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same report over the raw relational rows, before any cleansing."""
    return quality_report(feeds.order_rows(spark, tables_dir))


RAW_QUALITY_REPORT_SQL = """
WITH d AS (SELECT count(*) AS n FROM (SELECT order_id FROM order_rows GROUP BY order_id HAVING count(*) > 1)),
     r AS (SELECT count(*) AS total_rows, count(*) FILTER (WHERE amount < 0 AND NOT isnan(amount)) AS invalid_amount_rows
           FROM order_rows)
SELECT total_rows, CAST(0 AS BIGINT) AS missing_required_columns, d.n AS duplicate_key_groups, invalid_amount_rows,
       CAST(total_rows < 1 AS BIGINT) AS below_min_rows,
       total_rows >= 1 AND d.n = 0 AND invalid_amount_rows = 0 AS passed
FROM r, d
"""


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every column of the raw order feeds, one scan per table."""
    return _union(
        [
            null_counts(feeds.order_rows(spark, tables_dir), "order_rows"),
            null_counts(feeds.order_drops(spark, tables_dir), "order_drops"),
        ]
    )


_ROW_COLUMNS = ("change_seq", "order_id", "customer_id", "order_ts", "amount", "status", "channel", "updated_at", "note")
_DROP_COLUMNS = ("file_name", "line_no", "order_id", "customer_id", "order_ts", "amount", "status", "landed_at")
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count(*) - count({c}) AS null_count FROM {t}"
    for t, cols in (("order_rows", _ROW_COLUMNS), ("order_drops", _DROP_COLUMNS))
    for c in cols
)


def status_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status values outside the allowed set, per feed and exact value, with row counts.

    Rows are first counted per status (a handful of groups), so the comparison
    with the rule list runs on the aggregated values only.
    """
    allowed = feeds.status_rules(spark, tables_dir).select(F.col("status_code").alias("status"))
    frames = []
    for name in ("order_rows", "order_drops"):
        counts = (
            getattr(feeds, name)(spark, tables_dir)
            .where(F.col("status").isNotNull())
            .groupBy("status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        )
        frames.append(
            counts.join(allowed, "status", "left_anti").select(F.lit(name).alias("table_name"), "status", "row_count")
        )
    return _union(frames)


STATUS_DOMAIN_CHECK_SQL = """
SELECT 'order_rows' AS table_name, status, count(*) AS row_count FROM order_rows
WHERE status IS NOT NULL AND status NOT IN (SELECT status_code FROM status_rules) GROUP BY status
UNION ALL
SELECT 'order_drops', status, count(*) FROM order_drops
WHERE status IS NOT NULL AND status NOT IN (SELECT status_code FROM status_rules) GROUP BY status
"""

# Load window of the order-time rule, and the amount bounds.
ORDER_WINDOW = (_dt.datetime(2025, 11, 1, tzinfo=_UTC), _dt.datetime(2026, 2, 1, tzinfo=_UTC))
AMOUNT_BOUNDS = (0.0, 100000.0)


def amount_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows breaking the range rules, one pass for both rules.

    ``amount_range``: a non-NULL amount must satisfy 0 < amount <= 100000 (NaN
    violates). ``order_window``: order_ts must fall in the load window.
    """
    silver = database_silver(spark, tables_dir)
    amount, ts = F.col("amount"), F.col("order_ts")
    low, high = AMOUNT_BOUNDS
    start, end = ORDER_WINDOW
    amount_ok = ~F.isnan(amount) & (amount > F.lit(low)) & (amount <= F.lit(high))
    ts_ok = (ts >= F.lit(start)) & (ts < F.lit(end))
    wide = silver.agg(
        F.count(amount).alias("a_checked"),
        F.count_if(amount.isNotNull() & ~amount_ok).alias("a_bad"),
        F.count(ts).alias("t_checked"),
        F.count_if(ts.isNotNull() & ~ts_ok).alias("t_bad"),
    )
    rules = F.array(
        F.struct(F.lit("amount_range").alias("rule_name"), F.col("a_checked").alias("checked"), F.col("a_bad").alias("violations")),
        F.struct(F.lit("order_window").alias("rule_name"), F.col("t_checked").alias("checked"), F.col("t_bad").alias("violations")),
    )
    return wide.select(F.explode(rules).alias("r")).select(
        "r.rule_name", F.col("r.checked").cast("bigint").alias("checked"), F.col("r.violations").cast("bigint").alias("violations")
    )


AMOUNT_RANGE_CHECK_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}
SELECT 'amount_range' AS rule_name, count(amount) AS checked,
       count(*) FILTER (WHERE amount IS NOT NULL AND NOT (amount > 0 AND amount <= 100000 AND NOT isnan(amount))) AS violations
FROM silver
UNION ALL
SELECT 'order_window', count(order_ts),
       count(*) FILTER (WHERE order_ts IS NOT NULL AND NOT (order_ts >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
                                                          AND order_ts < TIMESTAMPTZ '2026-02-01 00:00:00+00'))
FROM silver
"""

# Freshness column of each feed.
FRESHNESS_COLUMNS = (
    ("order_rows", "updated_at"),
    ("order_drops", "landed_at"),
    ("api_pages", "fetched_at"),
    ("order_events", "received_at"),
)
FRESHNESS_AS_OF = _dt.datetime(2026, 2, 1, 2, 0, tzinfo=_UTC)
FRESHNESS_MAX_AGE = _dt.timedelta(hours=24)


def freshness_check(
    spark: SparkSession,
    tables_dir: str,
    as_of: _dt.datetime = FRESHNESS_AS_OF,
    max_age: _dt.timedelta = FRESHNESS_MAX_AGE,
) -> DataFrame:
    """Newest data of each feed, its age at ``as_of`` and whether it is stale.

    An empty table has NULL latest and age and counts as stale.
    """
    frames = []
    for name, column in FRESHNESS_COLUMNS:
        latest = getattr(feeds, name)(spark, tables_dir).agg(F.max(column).alias("latest"))
        age = whole_seconds_between(F.lit(as_of).cast("timestamp"), F.col("latest"))
        frames.append(
            latest.select(
                F.lit(name).alias("table_name"),
                "latest",
                age.alias("age_seconds"),
                F.coalesce(age > F.lit(int(max_age.total_seconds())), F.lit(True)).alias("stale"),
            )
        )
    return _union(frames)


FRESHNESS_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, max({c}) AS latest,
       CAST(floor(epoch_us(TIMESTAMPTZ '2026-02-01 02:00:00+00') / 1e6 - epoch_us(max({c})) / 1e6) AS BIGINT) AS age_seconds,
       coalesce(floor(epoch_us(TIMESTAMPTZ '2026-02-01 02:00:00+00') / 1e6 - epoch_us(max({c})) / 1e6) > 86400, true) AS stale
FROM {t}"""
    for t, c in FRESHNESS_COLUMNS
)


def zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and amounts per UTC order day in source, silver and gold, side by side."""
    rows = feeds.order_rows(spark, tables_dir)
    source = (
        rows.where(F.col("order_ts").isNotNull())
        .groupBy(utc_day_text(F.col("order_ts")).alias("order_date"))
        .agg(F.count(F.lit(1)).alias("source_rows"))
    )
    silver = database_silver(spark, tables_dir, rows=rows)
    silver_days = silver.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("silver_rows"), exact_sum(F.col("amount")).alias("silver_amount")
    )
    gold = daily_revenue(silver).withColumnRenamed("daily_revenue", "gold_revenue")
    joined = source.join(silver_days, "order_date", "full_outer").join(gold, "order_date", "full_outer")
    matched = (F.col("silver_amount").isNull() & F.col("gold_revenue").isNull()) | (
        F.abs(F.col("silver_amount") - F.col("gold_revenue")) <= F.lit(0.005)
    )
    return joined.select(
        "order_date",
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("silver_rows", F.lit(0)).cast("bigint").alias("silver_rows"),
        "silver_amount",
        "gold_revenue",
        F.coalesce(matched, F.lit(False)).alias("matched"),
    )


ZONE_RECONCILIATION_SQL = f"""
WITH {DATABASE_SILVER_CTE.strip()}, {DATABASE_GOLD_CTE.strip()},
source AS (SELECT {utc_day_sql('order_ts')} AS order_date, count(*) AS source_rows FROM order_rows
           WHERE order_ts IS NOT NULL GROUP BY 1),
sd AS (SELECT order_date, count(*) AS silver_rows, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS silver_amount
       FROM silver GROUP BY 1)
SELECT coalesce(source.order_date, sd.order_date, gold.order_date) AS order_date,
       coalesce(source_rows, 0) AS source_rows, coalesce(silver_rows, 0) AS silver_rows, silver_amount,
       daily_revenue AS gold_revenue,
       coalesce((silver_amount IS NULL AND daily_revenue IS NULL) OR abs(silver_amount - daily_revenue) <= 0.005, false) AS matched
FROM source FULL OUTER JOIN sd ON source.order_date = sd.order_date
FULL OUTER JOIN gold ON coalesce(source.order_date, sd.order_date) = gold.order_date
"""


def key_skew_profile(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` heaviest ``customer_id`` keys of the relational feed and their share of rows.

    Counting is a partial-aggregated group-by; the top ``k`` is a distributed
    take-ordered, and the table total is a scalar subquery over the counts.
    """
    counts = feeds.order_rows(spark, tables_dir).groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    total = counts.agg(F.sum("row_count")).scalar()
    top = counts.orderBy(F.col("row_count").desc(), F.col("customer_id").asc_nulls_last()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("customer_id").asc_nulls_last()))
    return top.select(
        rank.cast("int").alias("rank_no"),
        "customer_id",
        "row_count",
        (F.col("row_count") / total).alias("share"),
    )


KEY_SKEW_PROFILE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank_no,
       customer_id, row_count, row_count / (SELECT count(*) FROM order_rows) AS share
FROM (SELECT customer_id, count(*) AS row_count FROM order_rows GROUP BY customer_id)
QUALIFY rank_no <= 10
"""


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-drop rows loaded more than once identically (NULLs equal), with their copy count."""
    drops = feeds.order_drops(spark, tables_dir)
    groups = drops.groupBy(*drops.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    return groups.where(F.col("copies") > 1).select("file_name", "line_no", "copies")


EXACT_DUPLICATE_ROWS_SQL = """
SELECT file_name, line_no, count(*) AS copies FROM order_drops
GROUP BY ALL_COLUMNS_PLACEHOLDER HAVING count(*) > 1
""".replace(
    "ALL_COLUMNS_PLACEHOLDER", "file_name, line_no, order_id, customer_id, order_ts, amount, status, landed_at"
)


def _distinct_with_null(column: Column) -> Column:
    """Distinct values of a column, NULL counting as one more value."""
    return F.count_distinct(column) + F.max(column.isNull().cast("int"))


def conflicting_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored versions disagree on amount, status or UTC order day.

    Only orders with several versions can disagree, so the distinct values, which
    take several entries in memory for every row, are counted for those alone.
    """
    rows = feeds.order_rows(spark, tables_dir).where(F.col("order_id").isNotNull())
    several = rows.groupBy("order_id").count().where(F.col("count") > 1).select("order_id")
    per_order = rows.join(several, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        _distinct_with_null(F.col("amount")).cast("bigint").alias("amounts"),
        _distinct_with_null(F.col("status")).cast("bigint").alias("statuses"),
        _distinct_with_null(utc_day_text(F.col("order_ts"))).cast("bigint").alias("days"),
    )
    return per_order.where((F.col("amounts") > 1) | (F.col("statuses") > 1) | (F.col("days") > 1))


CONFLICTING_ORDER_VERSIONS_SQL = f"""
SELECT order_id, count(*) AS versions,
       count(DISTINCT amount) + max(CAST(amount IS NULL AS INTEGER)) AS amounts,
       count(DISTINCT status) + max(CAST(status IS NULL AS INTEGER)) AS statuses,
       count(DISTINCT {utc_day_sql('order_ts')}) + max(CAST(order_ts IS NULL AS INTEGER)) AS days
FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id
HAVING amounts > 1 OR statuses > 1 OR days > 1
"""


def _batch_date(landed_at: Column) -> Column:
    return utc_day_text(landed_at)


def record_count_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches (days of ``landed_at``) whose row count is far from the recent norm.

    The baseline is the median count of up to seven nearest earlier batch days;
    below half of it is ``low``, above twice is ``high``. The window runs over
    the per-day counts, one row per day.
    """
    per_day = feeds.order_drops(spark, tables_dir).groupBy(_batch_date(F.col("landed_at")).alias("batch_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    earlier = Window.orderBy("batch_date").rowsBetween(-7, -1)
    with_base = per_day.withColumn("baseline", F.percentile(F.col("row_count"), 0.5).over(earlier).cast("double"))
    flag = (
        F.when(F.col("baseline").isNull(), "no_baseline")
        .when(F.col("row_count") < 0.5 * F.col("baseline"), "low")
        .when(F.col("row_count") > 2 * F.col("baseline"), "high")
        .otherwise("ok")
    )
    return with_base.withColumn("flag", flag)


RECORD_COUNT_THRESHOLDS_SQL = f"""
WITH d AS (SELECT {utc_day_sql('landed_at')} AS batch_date, count(*) AS row_count FROM order_drops GROUP BY 1),
b AS (SELECT batch_date, row_count,
             CAST(quantile_cont(row_count, 0.5) OVER (ORDER BY batch_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS DOUBLE) AS baseline
      FROM d)
SELECT batch_date, row_count, baseline,
       CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN row_count < 0.5 * baseline THEN 'low'
            WHEN row_count > 2 * baseline THEN 'high' ELSE 'ok' END AS flag
FROM b
"""


def _file_day(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"dt=(\d{4}-\d{2}-\d{2})", 1)


def _cutoff(file_day: Column) -> Column:
    """02:00 UTC on the day after the file's day: when the daily run that loads it starts."""
    day_no = F.unix_date(F.try_to_timestamp(file_day, F.lit("yyyy-MM-dd")).cast("date")).cast("bigint")
    return F.timestamp_micros(day_no * F.lit(86_400_000_000) + F.lit(26 * 3_600_000_000))


def partner_drop_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery quality per file-drop partner: bad values, missing keys, late and re-sent files."""
    drops = feeds.order_drops(spark, tables_dir)
    partner = F.split(F.element_at(F.split(F.col("file_name"), "/"), -1), "-").getItem(0)
    late = F.col("landed_at") > _cutoff(_file_day(F.col("file_name")))
    per_file = drops.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull() | (F.col("order_id") == "")).alias("null_ids"),
        F.count_if(F.col("order_ts").isNotNull() & parse_time_text(F.col("order_ts")).isNull()).alias("bad_ts"),
        F.count_if(F.col("amount").isNotNull() & ~is_decimal_text(F.col("amount"))).alias("bad_amounts"),
        F.max(late.cast("int")).alias("late"),
    )
    return per_file.groupBy(partner.alias("partner")).agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("rows").cast("bigint").alias("row_count"),
        F.sum("null_ids").cast("bigint").alias("null_order_id"),
        F.sum("bad_ts").cast("bigint").alias("bad_order_ts"),
        F.sum("bad_amounts").cast("bigint").alias("bad_amount"),
        F.sum("late").cast("bigint").alias("late_files"),
        F.count_if(F.col("file_name").contains("-resend")).cast("bigint").alias("resent_files"),
    )


def missed_run_cutoff_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after the 02:00 UTC run meant to load them, with how late they were."""
    drops = feeds.order_drops(spark, tables_dir)
    per_file = drops.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).cast("bigint").alias("row_count")
    )
    day = _file_day(F.col("file_name"))
    cutoff = _cutoff(day)
    return (
        per_file.withColumn("file_day", day)
        .withColumn("_cutoff", cutoff)
        .where(F.col("landed_at") > F.col("_cutoff"))
        .select(
            "file_name",
            "file_day",
            "landed_at",
            "row_count",
            F.floor(whole_seconds_between(F.col("landed_at"), F.col("_cutoff")) / 3600).cast("bigint").alias("hours_late"),
        )
    )


MISSED_RUN_CUTOFF_FILES_SQL = """
WITH f AS (SELECT file_name, regexp_extract(file_name, 'dt=(\\d{4}-\\d{2}-\\d{2})', 1) AS file_day,
                  max(landed_at) AS landed_at, count(*) AS row_count FROM order_drops GROUP BY file_name),
c AS (SELECT *, CAST(file_day AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 26 HOUR AS cutoff FROM f)
SELECT file_name, file_day, landed_at, row_count,
       CAST(floor((epoch_us(landed_at) - epoch_us(cutoff)) / 3600e6) AS BIGINT) AS hours_late
FROM c WHERE landed_at > cutoff
"""

LAG_BUCKETS = ("negative", "<1h", "1h-1d", "1d-7d", ">=7d")


def _lag_bucket(arrival: Column, event: Column) -> Column:
    lag = F.unix_micros(arrival) - F.unix_micros(event)
    hour = 3_600_000_000
    return (
        F.when(lag < 0, "negative")
        .when(lag < hour, "<1h")
        .when(lag < 24 * hour, "1h-1d")
        .when(lag < 7 * 24 * hour, "1d-7d")
        .otherwise(">=7d")
    )


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of arrival lag (arrival minus event time) per feed, in five buckets."""
    specs = [
        ("order_drops", feeds.order_drops(spark, tables_dir), F.col("landed_at"), parse_time_text(F.col("order_ts"))),
        ("order_events", feeds.order_events(spark, tables_dir), F.col("received_at"), F.col("event_ts")),
        ("order_rows", feeds.order_rows(spark, tables_dir), F.col("updated_at"), F.col("order_ts")),
    ]
    frames = []
    for name, df, arrival, event in specs:
        frames.append(
            df.select(arrival.alias("_a"), event.alias("_e"))
            .where(F.col("_a").isNotNull() & F.col("_e").isNotNull())
            .groupBy(_lag_bucket(F.col("_a"), F.col("_e")).alias("bucket"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(name).alias("table_name"), "bucket", "row_count")
        )
    return _union(frames)


def _lag_bucket_sql(a: str, e: str) -> str:
    lag = f"(epoch_us({a}) - epoch_us({e}))"
    return (f"CASE WHEN {lag} < 0 THEN 'negative' WHEN {lag} < 3600000000 THEN '<1h' "
            f"WHEN {lag} < 86400000000 THEN '1h-1d' WHEN {lag} < 604800000000 THEN '1d-7d' ELSE '>=7d' END")


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT 'order_drops' AS table_name, {_lag_bucket_sql('landed_at', time_text_sql('order_ts'))} AS bucket, count(*) AS row_count
FROM order_drops WHERE {time_text_sql('order_ts')} IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'order_events', {_lag_bucket_sql('received_at', 'event_ts')}, count(*) FROM order_events WHERE event_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'order_rows', {_lag_bucket_sql('updated_at', 'order_ts')}, count(*) FROM order_rows WHERE order_ts IS NOT NULL GROUP BY 2
"""

PARTNER_DROP_SCORECARD_SQL = f"""
WITH f AS (
  SELECT file_name, count(*) AS rows,
         count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS null_ids,
         count(*) FILTER (WHERE order_ts IS NOT NULL AND {time_text_sql('order_ts')} IS NULL) AS bad_ts,
         count(*) FILTER (WHERE amount IS NOT NULL AND NOT regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_amounts,
         max(CAST(landed_at > CAST(regexp_extract(file_name, 'dt=(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 26 HOUR AS INTEGER)) AS late
  FROM order_drops GROUP BY file_name)
SELECT split_part(split_part(file_name, '/', -1), '-', 1) AS partner, count(*) AS files, sum(rows) AS row_count,
       sum(null_ids) AS null_order_id, sum(bad_ts) AS bad_order_ts, sum(bad_amounts) AS bad_amount,
       sum(late) AS late_files, count(*) FILTER (WHERE file_name LIKE '%-resend%') AS resent_files
FROM f GROUP BY 1
"""

