"""Landed responses of the partner orders API.

A landed page is one row ``page_id, connector, endpoint, fetched_at,
request_cursor, http_status, body``. A good page has status 200 and a body that
is one JSON object with a ``data`` array::

    {"schema_version": 1|2, "data": [record, ...], "next_cursor": "<instant>"|null}

Records carry ``order_id``, ``customer.id``, ``customer.email``, ``order_ts``,
``amount``, ``updated_at`` and ``props.coupon``/``props.lines``; version 2 adds
``status`` and ``channel``.

Decoding goes in two steps, both in the JVM: the body gives the raw text of each
record, then every record is parsed alone. One odd record, such as a bare number,
therefore harms no other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curate.functions.numbers import parse_decimal_text
from curate.functions.times import parse_time_text
from curate.operators.cleanse import stamp_lineage

# Scalars are declared as text: a JSON number or string lands as its text, and
# typing happens afterwards with the project's own parsing rules.
RECORD_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField(
            "customer",
            StructType([StructField("id", StringType()), StructField("email", StringType())]),
        ),
        StructField("order_ts", StringType()),
        StructField("amount", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("updated_at", StringType()),
        StructField(
            "props",
            StructType([StructField("coupon", StringType()), StructField("lines", StringType())]),
        ),
    ]
)
# A response body with each record kept as raw JSON text.
BODY_TYPE = "struct<schema_version:string,data:array<string>,next_cursor:string>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_json_object(text: Column, struct_type: str) -> Column:
    """``text`` read as ``struct_type``, or NULL unless it is exactly one whole JSON value.

    A JSON parser stops after the first value and ignores what follows. Read as a
    list that must end with one more, empty object, text after the value or a
    missing end shows as a list of another length.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{struct_type}>", STRICT_JSON)
    only = F.transform(F.array(listed), lambda values: F.when(F.size(values) == 2, F.get(values, F.lit(0))))
    return F.get(only, F.lit(0))


def decode_body(body: Column) -> Column:
    """The body as a struct, its records as raw text; NULL when the text is not one whole JSON object."""
    return one_json_object(body, BODY_TYPE)


def is_good_body(decoded: Column) -> Column:
    """True for one JSON object with a ``data`` array."""
    return decoded["data"].isNotNull()


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``_body`` (decoded) and ``page_state``: ``good``, ``malformed`` or ``error``.

    ``error`` is any status other than 200; ``malformed`` a 200 page whose body
    is not one JSON object with a data array.
    """
    decoded = pages.withColumn("_body", F.when(F.col("http_status") == 200, decode_body(F.col("body"))))
    state = (
        F.when(F.col("http_status") != 200, F.lit("error"))
        .when(is_good_body(F.col("_body")), F.lit("good"))
        .otherwise(F.lit("malformed"))
    )
    return decoded.withColumn("page_state", state)


def malformed_pages(pages: DataFrame) -> DataFrame:
    """200 pages whose body cannot be parsed, with the raw text for remediation."""
    return (
        classify_pages(pages)
        .where(F.col("page_state") == "malformed")
        .select("page_id", "endpoint", "fetched_at", F.col("body").alias("raw_body"))
    )


def exploded_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` in every good page, with its 1-based position.

    Output: ``page_id, record_no, schema_version, rec`` (the record's JSON text) plus
    the page columns ``connector, endpoint, fetched_at``. A page landed twice yields
    its records twice.

    Each body is parsed once. Error pages and malformed bodies decode to a NULL
    array; the outer explode turns those into one placeholder row without a
    position, which the final filter drops. A plain explode would make Spark
    infer a ``size(data) > 0`` filter and push it below the projection, parsing
    every body a second and third time.
    """
    decoded = pages.select(
        "page_id",
        "connector",
        "endpoint",
        "fetched_at",
        F.when(F.col("http_status") == 200, decode_body(F.col("body"))).alias("_body"),
    )
    return (
        decoded.select(
            "page_id",
            "connector",
            "endpoint",
            "fetched_at",
            F.col("_body.schema_version").try_cast("int").alias("schema_version"),
            F.posexplode_outer(F.col("_body.data")).alias("_pos", "rec"),
        )
        .where(F.col("_pos").isNotNull())
        .withColumn("record_no", (F.col("_pos") + 1).cast("int"))
        .drop("_pos")
    )


API_RECORD_COLUMNS = (
    "page_id",
    "record_no",
    "schema_version",
    "order_id",
    "customer_id",
    "customer_email",
    "order_ts_text",
    "amount",
    "status",
    "channel",
    "updated_at",
    "coupon",
    "lines",
)


def api_records(pages: DataFrame) -> DataFrame:
    """Typed order records from landed pages (error and malformed pages give none).

    ``amount`` is the JSON number, or a quoted number, as a double (else NULL);
    ``updated_at`` is parsed from its ISO text; ``order_ts_text`` stays as sent. A
    record that is not an object gives a row without values.
    """
    rec = F.col("rec")
    parsed = exploded_records(pages).withColumn("rec", F.from_json("rec", RECORD_SCHEMA))
    return parsed.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "record_no",
        "schema_version",
        rec["order_id"].alias("order_id"),
        rec["customer"]["id"].alias("customer_id"),
        rec["customer"]["email"].alias("customer_email"),
        rec["order_ts"].alias("order_ts_text"),
        parse_decimal_text(rec["amount"]).alias("amount"),
        rec["status"].alias("status"),
        rec["channel"].alias("channel"),
        parse_time_text(rec["updated_at"]).alias("updated_at"),
        rec["props"]["coupon"].alias("coupon"),
        rec["props"]["lines"].try_cast("bigint").alias("lines"),
    )


def read_api_payload(pages: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Landed pages to a table of order records tagged ``api`` with the run time."""
    return api_records(pages).withColumns(
        {"source_system": F.lit("api"), "ingestion_ts": F.lit(run_ts).cast("timestamp")}
    )


def api_raw_orders(pages: DataFrame) -> DataFrame:
    """API records in the raw orders layout, ready for the cleanse.

    ``order_ts`` stays text (the cleanse parses it); version columns
    ``updated_at, page_id, record_no`` come along for deduplication.
    """
    return api_records(pages).select(
        "order_id",
        "customer_id",
        F.col("order_ts_text").alias("order_ts"),
        "amount",
        "status",
        "channel",
        "updated_at",
        "page_id",
        "record_no",
    )


def record_field_names(pages: DataFrame) -> DataFrame:
    """One row per record of a good page: ``page_id, record_no, schema_version, fields``.

    ``fields`` lists the record object's top-level keys, including keys whose
    value is null.
    """
    return exploded_records(pages).select(
        "page_id", "record_no", "schema_version", F.json_object_keys("rec").alias("fields")
    )


def read_open_records(spark: SparkSession, pages: DataFrame, run_ts: _dt.datetime, work_path: str) -> DataFrame:
    """API records of any shape: columns and types come from all records together.

    Every field that any record has becomes a column, NULL where a record lacks it.
    Text, or text mixed with anything else, gives a string column, whole numbers
    bigint, other numbers double, objects a struct, and a field that is always null
    a string. ``page_id`` and ``record_no`` tell where a record came from; a field of
    the same name, or of a lineage column's, gets the prefix ``record_``.

    The records are written to ``work_path`` as JSON lines, which Spark reads twice:
    once for the types, over all lines, and once for the values.
    """
    is_object = F.json_object_keys("rec").isNotNull()
    line = F.concat(
        F.lit('{"page_id":'), F.col("page_id").cast("string"), F.lit(',"record_no":'), F.col("record_no").cast("string"),
        F.when(is_object, F.concat(F.lit(',"record":'), F.col("rec"))).otherwise(F.lit("")), F.lit("}"),
    )
    exploded_records(pages).select(line.alias("value")).write.text(work_path)
    landed = spark.read.json(work_path)
    fields = landed.schema["record"].dataType.names if "record" in landed.columns else []
    taken = {"page_id", "record_no", "source_system", "ingestion_ts"}
    columns = [
        F.col("record").getField(name).alias(f"record_{name}" if name.lower() in taken else name) for name in fields
    ]
    keys = [(F.col(name) if name in landed.columns else F.lit(None)).cast(kind).alias(name)
            for name, kind in (("page_id", "bigint"), ("record_no", "int"))]
    return stamp_lineage(landed.select(*keys, *columns), "api", run_ts)
