"""Jobs over landed partner API responses: parsing, health, drift and pagination."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curate.functions.times import parse_time_text, utc_day_text
from curate.operators.cursor import CursorLog
from curate.operators.ordering import last_value_before
from curate.plans import feeds
from curate.plans.sql_fragments import API_RECORDS_CTE, GOOD_BODY_SQL, time_text_sql, utc_day_sql
from curate.session import run_timestamp, scratch_path
from curate.sources.api import (
    api_records,
    classify_pages,
    malformed_pages,
    read_api_payload,
    read_open_records,
    record_field_names,
)


def api_payload_read(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Landed response bodies as a table of typed order records tagged ``api``."""
    return read_api_payload(feeds.api_pages(spark, tables_dir), run_ts or run_timestamp())


API_PAYLOAD_READ_SQL = f"""
WITH {API_RECORDS_CTE.strip()}
SELECT page_id, record_no, schema_version, order_id, customer_id, customer_email, order_ts_text, amount,
       status, channel, updated_at, coupon, lines, 'api' AS source_system
FROM api_records
"""


def api_open_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API records with whatever fields they hold, typed from their values."""
    return read_open_records(spark, feeds.api_pages(spark, tables_dir), run_timestamp(), scratch_path(spark, "api-records"))


def schema_version_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API records of both schema versions in one table; fields a version lacks are NULL."""
    return api_records(feeds.api_pages(spark, tables_dir)).select(
        "page_id", "record_no", "schema_version", "order_id", "customer_id", "amount", "status", "channel", "updated_at"
    )


SCHEMA_VERSION_MERGE_SQL = f"""
WITH {API_RECORDS_CTE.strip()}
SELECT page_id, record_no, schema_version, order_id, customer_id, amount, status, channel, updated_at FROM api_records
"""


def malformed_record_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """200 responses whose body cannot be parsed, kept verbatim in an error table.

    The job writes the error table and the parsed records of the good pages,
    then returns the error table as stored.
    """
    pages = feeds.api_pages(spark, tables_dir)
    root = scratch_path(spark, "api-capture")
    malformed_pages(pages).write.mode("overwrite").parquet(f"{root}/errors")
    api_records(pages).write.mode("overwrite").parquet(f"{root}/records")
    return spark.read.parquet(f"{root}/errors")


MALFORMED_RECORD_CAPTURE_SQL = f"""
SELECT page_id, endpoint, fetched_at, body AS raw_body FROM api_pages
WHERE http_status = 200 AND NOT {GOOD_BODY_SQL}
"""


def api_error_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API health per endpoint and fetch day: pages, errors, malformed, repeated requests, records.

    A page repeats an earlier one when endpoint, request cursor and body are
    equal (NULL cursors equal). Bodies are compared through their SHA-256
    digest, so the shuffle carries 32 bytes per page instead of the body. The
    first page of each request group is found with two partial aggregations
    (per group and day, then per group), so a request repeated millions of
    times is never gathered into one task.
    """
    pages = classify_pages(feeds.api_pages(spark, tables_dir)).select(
        "page_id",
        "endpoint",
        "request_cursor",
        F.sha2(F.col("body"), 256).alias("_digest"),
        utc_day_text(F.col("fetched_at")).alias("fetch_date"),
        "page_state",
        F.when(F.col("page_state") == "good", F.size("_body.data")).alias("_records"),
    )
    request = ["endpoint", "request_cursor", "_digest"]
    per_day = pages.groupBy(*request, "fetch_date").agg(
        F.count(F.lit(1)).alias("_pages"),
        F.min("page_id").alias("_day_first"),
        F.count_if(F.col("page_state") == "error").alias("_errors"),
        F.count_if(F.col("page_state") == "malformed").alias("_malformed"),
        F.sum("_records").alias("_records"),
    )
    first_page = per_day.groupBy(*request).agg(F.min("_day_first").alias("_first")).select(
        *[F.col(c).alias(f"_g{c}") for c in request], "_first"
    )
    same_request = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_g{c}")) for c in request])
    joined = per_day.join(first_page, same_request).select(
        "endpoint", "fetch_date", "_pages", "_errors", "_malformed", "_records",
        (F.col("_pages") - (F.col("_day_first") == F.col("_first")).cast("int")).alias("_repeated"),
    )
    return joined.groupBy("endpoint", "fetch_date").agg(
        F.sum("_pages").cast("bigint").alias("pages"),
        F.sum("_errors").cast("bigint").alias("error_pages"),
        F.sum("_malformed").cast("bigint").alias("malformed_pages"),
        F.sum("_repeated").cast("bigint").alias("repeated_pages"),
        F.coalesce(F.sum("_records"), F.lit(0)).cast("bigint").alias("records"),
    )


API_ERROR_PAGES_SQL = f"""
WITH p AS (
  SELECT *, http_status = 200 AND {GOOD_BODY_SQL} AS good,
         min(page_id) OVER (PARTITION BY endpoint, request_cursor, body) AS first_page
  FROM api_pages)
SELECT endpoint, {utc_day_sql('fetched_at')} AS fetch_date, count(*) AS pages,
       count(*) FILTER (WHERE http_status <> 200) AS error_pages,
       count(*) FILTER (WHERE http_status = 200 AND NOT good) AS malformed_pages,
       count(*) FILTER (WHERE page_id > first_page) AS repeated_pages,
       coalesce(sum(CASE WHEN good THEN json_array_length(CASE WHEN good THEN body END, '$.data') END), 0) AS records
FROM p GROUP BY 1, 2
"""


def api_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records of each schema version carrying each top-level field."""
    fields = record_field_names(feeds.api_pages(spark, tables_dir))
    per_version = fields.groupBy("schema_version").agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    per_field = (
        fields.select("schema_version", F.explode(F.array_distinct("fields")).alias("field"))
        .groupBy("schema_version", "field")
        .agg(F.count(F.lit(1)).cast("bigint").alias("records_with_field"))
    )
    per_version = per_version.withColumnRenamed("schema_version", "_version")
    same = F.col("schema_version").eqNullSafe(F.col("_version"))  # records may lack a version
    return per_field.join(per_version, same).select(
        "schema_version", "field", "records_with_field", "records",
        (F.col("records_with_field") / F.col("records")).alias("share"),
    )


API_SCHEMA_DRIFT_SQL = f"""
WITH {API_RECORDS_CTE.strip()},
k AS (SELECT a.schema_version, unnest(json_keys(e.rec)) AS field
      FROM api_records a JOIN api_elems e ON a.page_id = e.page_id AND a.record_no = e.record_no),
v AS (SELECT schema_version, count(*) AS records FROM api_records GROUP BY 1)
SELECT k.schema_version, field, count(*) AS records_with_field, v.records, count(*) / v.records AS share
FROM k JOIN v ON k.schema_version IS NOT DISTINCT FROM v.schema_version GROUP BY k.schema_version, field, v.records
"""


# Pages per bucket when walking a connector's cursor chain in parallel.
CURSOR_BUCKET_PAGES = 4096


def api_cursor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose request cursor is not the next cursor of the connector's previous good page.

    Each connector is walked in ``page_id`` order; a good page's non-NULL
    ``next_cursor`` becomes the expected cursor of the pages after it. The walk
    is split into page-id buckets, so one busy connector is not a single task.
    """
    pages = classify_pages(feeds.api_pages(spark, tables_dir)).select(
        "page_id",
        "connector",
        "request_cursor",
        F.when(F.col("page_state") == "good", F.col("_body.next_cursor")).alias("_offered"),
    )
    walked = last_value_before(
        pages, ["connector"], F.col("page_id"), F.col("_offered"), "expected_cursor", CURSOR_BUCKET_PAGES
    )
    firsts = pages.groupBy("connector").agg(F.min("page_id").alias("_first_page"))
    return (
        walked.join(firsts, "connector")
        .where((F.col("page_id") > F.col("_first_page")) & ~F.col("request_cursor").eqNullSafe(F.col("expected_cursor")))
        .select("page_id", "connector", "request_cursor", "expected_cursor")
    )


API_CURSOR_GAPS_SQL = f"""
WITH p AS (
  SELECT page_id, connector, request_cursor,
         CASE WHEN http_status = 200 AND {GOOD_BODY_SQL}
              THEN json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.next_cursor') END AS offered
  FROM api_pages),
w AS (SELECT *, last_value(offered IGNORE NULLS) OVER (PARTITION BY connector ORDER BY page_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expected_cursor,
             row_number() OVER (PARTITION BY connector ORDER BY page_id) AS pos
      FROM p)
SELECT page_id, connector, request_cursor, expected_cursor FROM w
WHERE pos > 1 AND request_cursor IS DISTINCT FROM expected_cursor
"""

# Saved cursor of the incremental API load used by the published job.
API_SAVED_CURSOR = _dt.datetime(2025, 12, 16, tzinfo=_dt.timezone.utc)


def api_increment(pages: DataFrame, cursor: _dt.datetime | None) -> DataFrame:
    """Records newer than ``cursor``, one per (order_id, updated_at), latest page winning.

    Adds ``new_cursor``: the greatest ``updated_at`` kept, on every row.
    """
    records = api_records(pages)
    if cursor is not None:
        records = records.where(F.col("updated_at") > F.lit(cursor))
    rank = F.row_number().over(
        Window.partitionBy("order_id", "updated_at").orderBy(F.col("page_id").desc(), F.col("record_no").desc())
    )
    latest = records.withColumn("_rank", rank).where(F.col("_rank") == 1)
    return latest.select(
        "order_id",
        "updated_at",
        "customer_id",
        parse_time_text(F.col("order_ts_text")).alias("order_ts"),
        "amount",
        "status",
        "page_id",
        latest.agg(F.max("updated_at")).scalar().alias("new_cursor"),
    )


def load_api_increment(
    spark: SparkSession,
    pages: DataFrame,
    target: str,
    cursor_log: str,
    initial_cursor: _dt.datetime | None,
) -> DataFrame:
    """Land the records past the saved cursor, then save the new cursor.

    The cursor is read from ``cursor_log`` (an append-only table of saved
    cursors), falling back to ``initial_cursor``. Records are written into a
    partition named after the cursor they start from, replacing it, so a run
    interrupted before the cursor is saved is simply redone: nothing is lost
    and nothing is written twice. Returns the landed records.
    """
    cursors = CursorLog(spark, cursor_log, "timestamp")
    cursor = cursors.saved(initial_cursor)
    batch = api_increment(pages, cursor)
    start = cursor.isoformat() if cursor else "beginning"
    batch.withColumn("from_cursor", F.lit(start)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("from_cursor").parquet(target)
    stored = StructType([*batch.schema.fields, StructField("from_cursor", StringType())])
    landed = spark.read.schema(stored).parquet(target).where(F.col("from_cursor") == start).drop("from_cursor")
    new_cursor = landed.agg(F.max("updated_at")).first()[0]
    if new_cursor is not None:
        cursors.save(new_cursor)
    return landed


def api_pages_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API records newer than the saved cursor, deduplicated, with the advanced cursor."""
    root = scratch_path(spark, "api-incremental")
    return load_api_increment(
        spark, feeds.api_pages(spark, tables_dir), f"{root}/records", f"{root}/cursor", API_SAVED_CURSOR
    )


API_PAGES_INCREMENTAL_SQL = f"""
WITH {API_RECORDS_CTE.strip()},
k AS (SELECT * FROM api_records WHERE updated_at > TIMESTAMPTZ '2025-12-16 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY page_id DESC, record_no DESC) = 1)
SELECT order_id, updated_at, customer_id, {time_text_sql('order_ts_text')} AS order_ts, amount, status, page_id,
       max(updated_at) OVER () AS new_cursor
FROM k
"""


# Every record (no saved cursor), one per (order_id, updated_at), the latest page winning.
API_RECORDS_LATEST_SQL = f"""
WITH {API_RECORDS_CTE.strip()},
k AS (SELECT * FROM api_records
      QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY page_id DESC, record_no DESC) = 1)
SELECT order_id, updated_at, customer_id, {time_text_sql('order_ts_text')} AS order_ts, amount, status, page_id FROM k
"""
