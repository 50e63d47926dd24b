"""API responses with odd bodies, odd records and new fields. The bodies are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curate.plans import api_feed
from curate.session import scratch_path
from curate.sources.api import api_records, malformed_pages, read_open_records
from tests.conftest import data_dir

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
GOOD = '{"schema_version":2,"data":[{"order_id":"A","amount":12.5},7,null,{"order_id":"B","amount":{"q":1},"customer":"odd","status":"x"},[1]]}'
BAD = [
    GOOD + " more text", GOOD + GOOD, GOOD + "," + GOOD, GOOD + "]", GOOD + " {", GOOD[:-1], GOOD[:40], "", "null", "[]", "7",
    '{"data":{"order_id":"A"}}', '{"data":null}', "{'data':[]}", '{"data":[{"order_id":"A",}]}', "[" + GOOD + "]",
]


def pages(spark, *bodies: str):
    rows = [(i, "c", "/v2/orders", NOW, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id bigint, connector string, endpoint string, fetched_at timestamp, http_status int, body string")


def test_only_one_whole_object_with_data_is_good(spark):
    landed = pages(spark, GOOD, " \n" + GOOD + "\n", '{"data":[]}', *BAD)
    assert {r.page_id: r.raw_body for r in malformed_pages(landed).collect()} == dict(enumerate(BAD, 3))
    assert {r.page_id for r in api_records(landed).collect()} == {0, 1}


def test_an_odd_record_harms_no_other(spark):
    rows = {r.record_no: (r.order_id, r.amount, r.status) for r in api_records(pages(spark, GOOD)).collect()}
    assert rows == {1: ("A", 12.5, None), 2: (None, None, None), 3: (None, None, None), 4: ("B", None, "x"), 5: (None, None, None)}


def test_types_come_from_all_records(spark):
    bodies = [
        '{"data":[{"n":1,"f":1,"t":"2025-01-01","mix":5,"o":{"a":1},"none":null,"page_id":"p"}, 3]}',
        '{"data":[{"n":20000000000,"f":2.5,"t":"x","mix":"five","o":{"b":"y"},"none":null},{"new":true}]}',
    ]
    loaded = read_open_records(spark, pages(spark, *bodies), NOW, scratch_path(spark, "open"))
    types = dict(loaded.dtypes)
    assert types.pop("o") in ("struct<a:bigint,b:string>", "struct<b:string,a:bigint>")
    assert types == {
        "page_id": "bigint", "record_no": "int", "n": "bigint", "f": "double", "t": "string", "mix": "string", "none": "string",
        "new": "boolean", "record_page_id": "string", "source_system": "string", "ingestion_ts": "timestamp",
    }
    rows = {(r.page_id, r.record_no): r for r in loaded.collect()}
    assert set(rows) == {(0, 1), (0, 2), (1, 1), (1, 2)} and rows[0, 2].n is None and rows[1, 2].new is True
    assert (rows[0, 1].mix, rows[1, 1].mix, rows[1, 1].n, rows[0, 1].f) == ("5", "five", 20000000000, 1.0)
    assert read_open_records(spark, pages(spark), NOW, scratch_path(spark, "open")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_open_load_holds_what_the_declared_schema_reads(spark, scale):
    loaded = api_feed.api_open_schema_load(spark, data_dir(scale))
    assert dict(loaded.dtypes)["props"] == "struct<coupon:string,lines:bigint>"
    columns = ["page_id", "record_no", "order_id", "order_ts", "status", "channel", "customer.id", "customer.email", "props.coupon", "props.lines"]
    declared = api_feed.api_payload_read(spark, data_dir(scale)).select(
        "page_id", "record_no", "order_id", "order_ts_text", "status", "channel", "customer_id", "customer_email", "coupon", "lines"
    )
    opened = loaded.select(*[F.col(c) for c in columns])
    assert opened.exceptAll(declared).count() == 0 and declared.exceptAll(opened).count() == 0
