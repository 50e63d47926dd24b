"""Publishing jobs: bronze landing, catalog tables, compression, unions and raw reads."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from curate.functions.numbers import parse_decimal_text
from curate.functions.times import parse_time_text, utc_day_text
from curate.operators.cleanse import SILVER_COLUMNS, SILVER_SCHEMA, stamp_lineage
from curate.operators.cursor import CursorLog
from curate.plans import feeds
from curate.plans.feeds import database_silver
from curate.plans.sql_fragments import API_RECORDS_CTE, decimal_text_sql, time_text_sql
from curate.session import run_timestamp, scratch_path
from curate.sinks.files import overwrite_partitions, read_partitioned, write_compressed
from curate.sources.api import api_records

BRONZE_PARTITIONS = ("source_system", "batch_date")


def bronze_rows(raw: DataFrame, source_system: str, run_ts: _dt.datetime, arrival_column: str) -> DataFrame:
    """Raw rows unchanged plus ``source_system``, ``batch_date`` (UTC day of arrival) and ``ingestion_ts``."""
    stamped = stamp_lineage(raw, source_system, run_ts)
    return stamped.select(
        *raw.columns, "source_system", utc_day_text(F.col(arrival_column)).alias("batch_date"), "ingestion_ts"
    )


def land_bronze(raw: DataFrame, path: str, source_system: str, run_ts: _dt.datetime, arrival_column: str) -> None:
    """Land raw rows in bronze, replacing only the (source, batch day) partitions they belong to.

    Landing the same batch again rewrites the same partitions, so bronze holds
    the same content after one run or several, and other days stay untouched.
    """
    overwrite_partitions(bronze_rows(raw, source_system, run_ts, arrival_column), path, list(BRONZE_PARTITIONS))


def bronze_schema(raw: DataFrame) -> StructType:
    """Schema of a bronze table landed from ``raw``."""
    return StructType(
        [*raw.schema.fields, StructField("source_system", StringType()), StructField("batch_date", StringType()),
         StructField("ingestion_ts", TimestampType())]
    )


def bronze_landing(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """File drops landed in bronze with lineage, partitioned by source and landing day."""
    path = scratch_path(spark, "bronze-orders")
    drops = feeds.order_drops(spark, tables_dir)
    land_bronze(drops, path, "file", run_ts or run_timestamp(), "landed_at")
    return read_partitioned(spark, path, bronze_schema(drops))


def order_sources_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Database, API and file orders in one raw table aligned by column name, duplicates kept."""
    db = feeds.order_rows(spark, tables_dir).select(
        "order_id", "customer_id", "order_ts", "amount", "status", F.lit("rdbms").alias("source_system")
    )
    api = api_records(feeds.api_pages(spark, tables_dir)).select(
        "order_id", "customer_id", parse_time_text(F.col("order_ts_text")).alias("order_ts"), "amount", "status",
        F.lit("api").alias("source_system"),
    )
    files = feeds.order_drops(spark, tables_dir).select(
        "order_id", "customer_id", parse_time_text(F.col("order_ts")).alias("order_ts"),
        parse_decimal_text(F.col("amount")).alias("amount"), "status", F.lit("file").alias("source_system"),
    )
    return db.unionByName(api).unionByName(files)


ORDER_SOURCES_UNION_SQL = f"""
WITH {API_RECORDS_CTE.strip()}
SELECT order_id, customer_id, order_ts, amount, status, 'rdbms' AS source_system FROM order_rows
UNION ALL
SELECT order_id, customer_id, {time_text_sql('order_ts_text')}, amount, status, 'api' FROM api_records
UNION ALL
SELECT order_id, customer_id, {time_text_sql('order_ts')}, {decimal_text_sql('amount')}, status, 'file' FROM order_drops
"""


def save_catalog_table(df: DataFrame, table: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Save ``df`` as a managed table of the session catalog.

    ``mode`` is ``overwrite``, ``append`` or ``error`` (fail if the table
    exists). Parquet storage works in any session; ``hive`` needs a
    Hive-enabled one.
    """
    df.write.format(fmt).mode(mode).saveAsTable(table)


def catalog_table_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver saved as a catalog table, overwritten then appended: every row twice."""
    table = f"silver_orders_{uuid.uuid4().hex[:10]}"
    silver = database_silver(spark, tables_dir).select(*SILVER_COLUMNS)
    staged_path = scratch_path(spark, "catalog-staging")
    silver.write.parquet(staged_path)
    staged = spark.read.schema(SILVER_SCHEMA).parquet(staged_path)
    save_catalog_table(staged, table, "overwrite")
    save_catalog_table(staged, table, "append")
    return spark.table(table)


def register_partitioned_table(
    spark: SparkSession, table: str, path: str, schema: StructType, partition_columns: tuple[str, ...]
) -> None:
    """Expose the Parquet folder at ``path`` as an external catalog table partitioned as given."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION '{path}'"
    )
    refresh_catalog(spark, table)


def refresh_catalog(spark: SparkSession, table: str) -> DataFrame:
    """Register every partition folder now present under the table and drop cached listings."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def compressed_copies(silver: DataFrame, root: str) -> DataFrame:
    """Write silver as Parquet/zstd and ORC/zlib, read both back tagged with their format."""
    copies = []
    for fmt, codec in (("parquet", "zstd"), ("orc", "zlib")):
        path = f"{root}/{fmt}"
        write_compressed(silver, path, fmt, codec)
        copies.append(spark_read(silver.sparkSession, path, fmt).withColumn("fmt", F.lit(fmt)))
    return copies[0].unionByName(copies[1])


def spark_read(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return spark.read.schema(SILVER_SCHEMA).format(fmt).load(path)


def compressed_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written as Parquet with zstd and ORC with zlib, both copies read back."""
    silver = database_silver(spark, tables_dir).select(*SILVER_COLUMNS)
    staged_path = scratch_path(spark, "compressed-staging")
    silver.write.parquet(staged_path)
    return compressed_copies(spark.read.schema(SILVER_SCHEMA).parquet(staged_path), scratch_path(spark, "compressed"))


def relational_read(rows: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The relational table as read: every row and value unchanged, stamped ``rdbms``."""
    return stamp_lineage(rows, "rdbms", run_ts)


def jdbc_orders_read(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """The whole relational orders table with its own types, stamped as the job's default source.

    Against a database, :func:`curate.sources.jdbc.read_table_sliced` reads it
    in parallel ``change_seq`` slices; here the table's stored copy is the source.
    """
    return relational_read(feeds.order_rows(spark, tables_dir), run_ts or run_timestamp())


# Saved cursor of the relational pull: the last change landed before this instant.
RELATIONAL_CURSOR_CUT = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)


def pull_increment(rows: DataFrame, cursor_column: str, low: int, high: int) -> DataFrame:
    """Rows with ``low < cursor <= high``; consecutive ranges together give every row once."""
    return rows.where((F.col(cursor_column) > F.lit(low)) & (F.col(cursor_column) <= F.lit(high)))


def land_increment(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    cursors: CursorLog,
    run_ts: _dt.datetime,
    initial_low: int = 0,
) -> DataFrame:
    """Pull rows past the saved cursor, land them, then save the new cursor.

    Rows land in a partition named after the range's lower bound, replaced on
    rerun; the cursor is saved only after the write commits. Returns the
    landed rows.
    """
    low = int(cursors.saved(initial_low))
    high = rows.agg(F.max("change_seq")).first()[0]
    if high is None or high <= low:
        return relational_read(rows.limit(0), run_ts)
    batch = relational_read(pull_increment(rows, "change_seq", low, high), run_ts).withColumn("from_cursor", F.lit(low))
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("from_cursor").parquet(target)
    landed = spark.read.parquet(target).where(F.col("from_cursor") == low).drop("from_cursor")
    cursors.save(high)
    return landed.select(*rows.columns, "source_system", "ingestion_ts")


def jdbc_incremental_pull(spark: SparkSession, tables_dir: str, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Relational rows changed since the saved cursor (the last change before the cut), landed once."""
    rows = feeds.order_rows(spark, tables_dir)
    root = scratch_path(spark, "relational-pull")
    cursors = CursorLog(spark, f"{root}/cursor")
    low = rows.where(F.col("updated_at") < F.lit(RELATIONAL_CURSOR_CUT)).agg(F.max("change_seq")).first()[0] or 0
    cursors.save(int(low))
    return land_increment(spark, rows, f"{root}/landed", cursors, run_ts or run_timestamp())


JDBC_INCREMENTAL_PULL_SQL = """
SELECT change_seq, order_id, customer_id, order_ts, amount, status, channel, updated_at, note, 'rdbms' AS source_system
FROM order_rows
WHERE change_seq > coalesce((SELECT max(change_seq) FROM order_rows WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'), 0)
"""

JDBC_ORDERS_READ_SQL = """
SELECT change_seq, order_id, customer_id, order_ts, amount, status, channel, updated_at, note, 'rdbms' AS source_system
FROM order_rows
"""

