"""The daily job end to end on hand-built feeds: publish on a pass, quarantine and raise on a failure."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from curate.operators.cleanse import SILVER_SCHEMA
from curate.operators.rules import BusinessRule, apply_business_rules
from curate.plans.batch import QualityGateFailed, run_batch
from curate.operators.marts import GOLD_SCHEMA
from curate.plans.daily_job import ZonePaths
from curate.sinks.files import read_partitioned
from curate.sources.api import api_raw_orders
from curate.operators.cleanse import api_newest_first

RUN = dt.datetime(2026, 1, 2, 3, 0, tzinfo=dt.timezone.utc)

# Three sample orders of one day, delivered as one landed API page.
SAMPLE_BODY = (
    '{"schema_version":2,"data":['
    '{"order_id":"O-1","customer":{"id":"C-10","email":null},"order_ts":"2026-01-01 01:00:00","amount":120.4,'
    '"status":"COMPLETE","channel":"web","updated_at":"2026-01-01T01:00:00Z","props":{"coupon":null,"lines":1}},'
    '{"order_id":"O-2","customer":{"id":"C-20","email":null},"order_ts":"2026-01-01 02:10:00","amount":35.9,'
    '"status":"COMPLETE","channel":"web","updated_at":"2026-01-01T02:10:00Z","props":{"coupon":null,"lines":1}},'
    '{"order_id":"O-3","customer":{"id":"C-10","email":null},"order_ts":"2026-01-01 08:32:00","amount":12.0,'
    '"status":"PENDING","channel":"web","updated_at":"2026-01-01T08:32:00Z","props":{"coupon":null,"lines":1}}],'
    '"next_cursor":null}'
)
PAGES_SCHEMA = (
    "page_id bigint, connector string, endpoint string, fetched_at timestamp, request_cursor string, "
    "http_status int, body string"
)


def _pages(spark, body):
    return spark.createDataFrame([(1, "c1", "/v2/orders", RUN, None, 200, body)], PAGES_SCHEMA)


def _zones():
    return ZonePaths.under(tempfile.mkdtemp(prefix="curate-job-"))


def test_sample_orders_pass_and_publish(spark):
    zones = _zones()
    outcome = run_batch(
        spark, api_raw_orders(_pages(spark, SAMPLE_BODY)), api_newest_first(), source_system="api", run_ts=RUN,
        silver_path=zones.silver, gold_path=zones.gold, quarantine_path=zones.quarantine,
        keep=("updated_at", "page_id", "record_no"),
    )
    assert outcome.passed and outcome.published_days == 1 and outcome.quarantined_rows == 0
    silver = read_partitioned(spark, zones.silver, SILVER_SCHEMA)
    assert silver.count() == 3
    assert {r.ingestion_ts for r in silver.collect()} == {RUN.replace(tzinfo=None)}
    gold = read_partitioned(spark, zones.gold, GOLD_SCHEMA).collect()
    assert [(r.order_date, r.daily_revenue) for r in gold] == [("2026-01-01", 168.3)]


def test_failed_gate_quarantines_whole_batch_and_leaves_zones_alone(spark):
    zones = _zones()
    bad_body = SAMPLE_BODY.replace('"amount":12.0', '"amount":-12.0')
    with pytest.raises(QualityGateFailed) as failure:
        run_batch(
            spark, api_raw_orders(_pages(spark, bad_body)), api_newest_first(), source_system="api", run_ts=RUN,
            silver_path=zones.silver, gold_path=zones.gold, quarantine_path=zones.quarantine,
            keep=("updated_at", "page_id", "record_no"),
        )
    assert failure.value.metrics["invalid_amount_rows"] == 1
    assert read_partitioned(spark, zones.quarantine, SILVER_SCHEMA).count() == 3
    import os

    assert not os.path.exists(zones.silver) and not os.path.exists(zones.gold)


def test_rounding_precedes_the_gate(spark):
    zones = _zones()
    body = SAMPLE_BODY.replace('"amount":12.0', '"amount":-0.004')
    outcome = run_batch(
        spark, api_raw_orders(_pages(spark, body)), api_newest_first(), source_system="api", run_ts=RUN,
        silver_path=zones.silver, gold_path=zones.gold, quarantine_path=zones.quarantine,
        keep=("updated_at", "page_id", "record_no"), raise_on_failure=False,
    )
    assert outcome.passed


def test_business_rules_first_match_and_defaults(spark):
    df = spark.createDataFrame([(1, 500.0), (2, 50.0), (3, None), (4, -5.0)], "id int, amount double")
    rules = [
        BusinessRule("refund", F.col("amount") < 0, {"band": "refund", "review": True}),
        BusinessRule("large", F.col("amount") >= 100, {"band": "large"}),
        BusinessRule("any_amount", F.col("amount") >= 0, {"band": "small"}),
    ]
    out = {r.id: (r.band, r.review, r.rule_name) for r in apply_business_rules(df, rules, {"review": False}).collect()}
    assert out == {
        1: ("large", False, "large"),
        2: ("small", False, "any_amount"),
        3: (None, False, None),
        4: ("refund", True, "refund"),
    }
