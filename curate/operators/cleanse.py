"""From raw orders to silver: stamp, standardise, drop incomplete rows, deduplicate.

Silver holds one row per ``order_id`` with eight columns, in this order::

    order_id string, customer_id string, order_ts timestamp, amount double,
    status string, source_system string, ingestion_ts timestamp, order_date string

Keys and statuses are kept exactly as delivered (no trimming or case folding).
Rows missing ``order_id``, ``customer_id`` or ``order_ts`` are dropped *before*
deduplication, so an incomplete later version never displaces a complete one.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curate.functions.numbers import parse_decimal_text, round_cents
from curate.functions.times import parse_time_text, utc_day_text

ORDER_KEY = "order_id"
REQUIRED_KEYS = ("order_id", "customer_id", "order_ts")
STANDARD_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "amount",
    "status",
    "source_system",
    "ingestion_ts",
)
SILVER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("order_ts", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("status", StringType()),
        StructField("source_system", StringType()),
        StructField("ingestion_ts", TimestampType()),
        StructField("order_date", StringType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)


def stamp_lineage(df: DataFrame, source_system: str, run_ts: _dt.datetime) -> DataFrame:
    """Add ``source_system`` and ``ingestion_ts``, replacing columns of those names.

    ``run_ts`` is one instant for the whole run, so every row of a run carries
    the same ingestion time.
    """
    return df.withColumns(
        {
            "source_system": F.lit(source_system),
            "ingestion_ts": F.lit(run_ts).cast("timestamp"),
        }
    )


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def standard_order_ts(df: DataFrame) -> Column:
    """``order_ts`` as an instant: parsed from text feeds, cast from typed ones."""
    if _is_text(df, "order_ts"):
        return parse_time_text(F.col("order_ts"))
    return F.col("order_ts").try_cast("timestamp")


def standard_amount(df: DataFrame) -> Column:
    """``amount`` as a double rounded to cents: read from text feeds, cast from typed ones."""
    if _is_text(df, "amount"):
        return round_cents(parse_decimal_text(F.col("amount")))
    return round_cents(F.col("amount").try_cast("double"))


def standardize_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project to the seven standard columns with standard types, dropping the rest.

    ``keep`` names extra columns to carry along (for example a version column
    needed to deduplicate); they follow the standard columns.
    """
    columns = [
        F.col("order_id").cast("string").alias("order_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        standard_order_ts(df).alias("order_ts"),
        standard_amount(df).alias("amount"),
        F.col("status").cast("string").alias("status")
        if "status" in df.columns
        else F.lit(None).cast("string").alias("status"),
        F.col("source_system").cast("string").alias("source_system"),
        F.col("ingestion_ts").cast("timestamp").alias("ingestion_ts"),
    ]
    return df.select(*columns, *[F.col(c) for c in keep if c not in STANDARD_COLUMNS])


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Another shop's orders under the standard names: ``mapping`` gives its column for each of them.

    Columns outside the mapping are left out. A calendar day as order time is the
    start of that day in UTC.
    """
    mapped = df.select(*[df[f"`{source}`"].alias(standard) for standard, source in mapping.items()])
    if isinstance(mapped.schema["order_ts"].dataType, DateType):
        mapped = mapped.withColumn("order_ts", parse_time_text(F.col("order_ts").cast("string")))
    return mapped


def drop_null_keys(df: DataFrame, keys: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Drop rows where any key is NULL. Empty strings are values and stay."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).isNotNull()
    return df.where(condition)


def latest_per_key(df: DataFrame, key: str | Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first under ``newest_first`` ordering.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    per-partition top-1 before the shuffle, so each key sends at most one row
    per map task across the network.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest_first))
    return df.withColumn("_version_rank", rank).where(F.col("_version_rank") == 1).drop("_version_rank")


def derive_order_date(df: DataFrame) -> DataFrame:
    """Add ``order_date``, the UTC calendar day of ``order_ts`` as ``yyyy-MM-dd``."""
    return df.withColumn("order_date", utc_day_text(F.col("order_ts")))


def cleanse_orders(
    raw: DataFrame,
    newest_first: Sequence[Column],
    *,
    source_system: str | None = None,
    run_ts: _dt.datetime | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The full cleanse from a raw feed to silver.

    Standardise (typed keys, parsed times, amounts rounded to cents), drop rows
    missing a key, keep the newest version of each ``order_id`` under
    ``newest_first`` and add ``order_date``. When ``source_system`` and
    ``run_ts`` are given the rows are stamped first. Columns named in ``keep``
    survive after the silver columns; ordering columns used by ``newest_first``
    must be among them or among the standard columns.
    """
    if source_system is not None:
        raw = stamp_lineage(raw, source_system, run_ts or _dt.datetime.now(_dt.timezone.utc))
    standard = standardize_columns(raw, keep=keep)
    complete = drop_null_keys(standard)
    latest = latest_per_key(complete, ORDER_KEY, newest_first)
    dated = derive_order_date(latest)
    return dated.select(*SILVER_COLUMNS, *[c for c in keep if c not in SILVER_COLUMNS])


def database_newest_first() -> list[Column]:
    """Version order of the relational feed: the greatest change sequence wins."""
    return [F.col("change_seq").desc()]


def file_newest_first() -> list[Column]:
    """Version order of file drops: latest landing, then file name, then line."""
    return [F.col("landed_at").desc(), F.col("file_name").desc(), F.col("line_no").desc()]


def api_newest_first() -> list[Column]:
    """Version order of API records: latest ``updated_at``, then the latest page."""
    return [F.col("updated_at").desc_nulls_last(), F.col("page_id").desc(), F.col("record_no").desc()]
