"""Comparing stored copies part by part, customers over ranges of days, and orders under other column names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curate.operators import compare
from curate.plans import daily_job
from curate.session import scratch_path
from tests.conftest import data_dir

SCHEMA = StructType().add("id", "long").add("a", "string").add("b", "double").add("day", "string")


def stored(spark, rows, columns=("id", "a", "b")) -> str:
    path = scratch_path(spark, "copy")
    compare.store_copy(spark.createDataFrame(rows, SCHEMA), path, "day", columns)
    return path


def test_only_differing_parts_are_compared(spark):
    rows = [(i, f"t{i}", float(i), f"2025-01-0{i % 5 + 1}") for i in range(50)]
    other = list(reversed(rows))
    one, same = stored(spark, rows), stored(spark, other)
    diff = lambda x, y: {tuple(r)[0]: tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r))[1:]
                         for r in compare.diff_copies(spark, x, y, SCHEMA, "id", "day", ("a", "b")).collect()}
    assert compare.differing_parts(spark, one, same, "day") == [] and diff(one, same) == {}
    changed = [r for r in rows if r[0] != 5] + [(70, None, None, "2025-01-01")]
    changed = [(10, None, 10.0, "2025-01-01") if r[0] == 10 else (11, "t11", 11.0, "2025-01-03") if r[0] == 11 else r for r in changed]
    two = stored(spark, changed)
    assert set(compare.differing_parts(spark, one, two, "day")) == {"2025-01-01", "2025-01-02", "2025-01-03"}
    assert diff(one, two) == {
        5: ("missing", (), "2025-01-01", None), 70: ("extra", (), None, "2025-01-01"), 10: ("changed", ("a",), "2025-01-01", "2025-01-01"),
    }
    assert {k: v[0] for k, v in diff(two, one).items()} == {5: "extra", 70: "missing", 10: "changed"}


def test_a_null_that_changes_its_column_changes_the_summary(spark):
    schema = StructType().add("id", "long").add("a", "string").add("b", "string").add("day", "string")
    sums = [compare.part_summaries(spark.createDataFrame([(1, *v, "d")], schema), "day", ("id", "a", "b")).collect()
            for v in (("x", None), (None, "x"))]
    assert sums[0] != sums[1]


def test_renamed_columns_change_nothing(spark):
    orders = spark.read.parquet(f"{data_dir('sf0.001')}/orders.parquet")
    named = orders.withColumnsRenamed({"o_orderkey": "Nr.", "o_totalprice": "order_id"}).withColumn("amount", F.lit(1))
    mapping = daily_job.SHOP_COLUMNS | {"order_id": "Nr.", "amount": "order_id"}
    results = [daily_job.revenue_of_shop(spark, *args, scratch_path(spark, "shop")) for args in ((orders, daily_job.SHOP_COLUMNS), (named, mapping))]
    assert results[0].count() > 0 and results[0].exceptAll(results[1]).count() == 0 == results[1].exceptAll(results[0]).count()
