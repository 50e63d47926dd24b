"""Odd inputs and interrupted histories: long chains, shuffled rows, strange texts and late repeats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from curate.functions.numbers import parse_decimal_text
from curate.functions.times import parse_time_text, utc_day_text
from curate.operators.components import connected_components
from curate.plans.incremental import upsert_latest
from curate.session import scratch_path
from curate.sinks.files import compact_partitions


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(f"c{i:03}", f"c{i + 1:03}") for i in range(150)] + [("x", "x"), (None, "x")], "a string, b string")
    found = dict(map(tuple, connected_components(spark, links).collect()))
    assert found == {**{f"c{i:03}": "c000" for i in range(151)}, "x": "x"}


def test_compaction_of_shuffled_rows_keeps_them_all(spark):
    path = f"{scratch_path(spark, 'compact-test')}/out"
    rows = spark.range(100_000).withColumn("day", (F.col("id") % 3).cast("string")).repartition(7)
    compact_partitions(rows, path, ["day"], 9_000)
    assert spark.read.parquet(path).select("id").distinct().count() == 100_000


def test_odd_time_and_amount_texts(spark):
    row = spark.sql("SELECT '2025-11-01 10:00:00.1234567891234Z' AS t, '12.3\n' AS a").select(
        parse_time_text(F.col("t")).alias("t"), parse_decimal_text(F.col("a")).alias("a")).select(F.unix_micros("t"), "a").first()
    micros = int(dt.datetime(2025, 11, 1, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000) + 123_456
    assert tuple(row) == (micros, None)
    last = spark.sql("SELECT timestamp_micros(253402300799999999) AS t").select(utc_day_text(F.col("t"))).first()[0]
    assert last == "9999-12-31"


def test_upsert_replaces_an_order_stored_on_two_days(spark):
    spark.sql("DROP TABLE IF EXISTS twice")
    columns = "order_id string, change_seq bigint, order_date string"
    spark.createDataFrame([("o", 1, "2025-11-01"), ("o", 2, "2025-11-02")], columns).write.partitionBy("order_date").saveAsTable("twice")
    upsert_latest(spark, "twice", spark.createDataFrame([("o", 1, "2025-11-03")], columns), ["order_id"], ["change_seq"])
    assert spark.table("twice").count() == 2
    upsert_latest(spark, "twice", spark.createDataFrame([("o", 3, "2025-11-03")], columns), ["order_id"], ["change_seq"])
    assert [tuple(r) for r in spark.table("twice").select("change_seq", "order_date").collect()] == [(3, "2025-11-03")]
