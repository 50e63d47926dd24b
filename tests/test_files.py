"""Readers for files without a declared schema, of several schema versions, and with malformed lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from curate.sources.jdbc import whole_table_predicates

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("values", [[5], [1, 2, 3, None], [2**60 + i for i in range(0, 3000, 7)] + [None, None], [None]])
@pytest.mark.parametrize("slices", [1, 3, 8])
def test_table_slices_hold_every_row_once(spark, values, slices):
    table = spark.createDataFrame([(v,) for v in values], "seq bigint").coalesce(1)
    known = [v for v in values if v is not None] or [0]
    parts = whole_table_predicates("seq", min(known), max(known), slices)
    found = table.select(sum(F.coalesce(F.expr(p), F.lit(False)).cast("int") for p in parts).alias("n")).collect()
    assert [r.n for r in found] == [1] * len(values) and len(parts) <= slices + 1


GOOD = {
    '"1","a ""b"", c"': ("1", 'a "b", c'), '"2",': ("2", None), "3,plain": ("3", "plain"), '"4",""': ("4", None),
    '{"id":"5","name":"x"}': ("5", "x"), '{"name":null,"id":6}': ("6", None), ' {} ': (None, None),
}
BAD = ['"1"', '"1","2","3"', "", '{"id":"5","name":"x"', '{"id":"5"} {"id":"6"}', '{"id":"5"},', '{"id"}', "[1]", "{'id':'5'}"]
