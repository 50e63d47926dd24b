"""Approximate and order-free jobs checked against exact answers on real tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curate.plans import analytics, cleansing
from curate.plans.feeds import database_silver, order_events, order_rows
from tests.conftest import data_dir, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_distinct_customers_within_five_percent(spark, folder):
    approx = {r.order_date: r.approx_customers for r in analytics.approx_daily_distinct_customers(spark, folder).collect()}
    exact = {
        r.order_date: r.n
        for r in database_silver(spark, folder).groupBy("order_date").agg(F.count_distinct("customer_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def _rank_ok(values, reported, q, slack):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == reported]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_amount_quantiles_within_one_percent_of_rank(spark, folder):
    silver = database_silver(spark, folder, keep=("channel",)).where(F.col("amount").isNotNull())
    groups = {}
    for r in silver.select("channel", "amount").collect():
        groups.setdefault(r.channel, []).append(r.amount)
    for r in analytics.approx_amount_quantiles(spark, folder).collect():
        values = groups[r.channel]
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, got, q, 0.01)


def test_fulfillment_latency_within_one_percent_of_rank(spark, folder):
    con = duck_for(folder)
    rows = con.sql("""
        WITH e AS (SELECT DISTINCT ON (event_id) * FROM order_events WHERE event_ts IS NOT NULL),
        o AS (SELECT order_id, min(event_ts) FILTER (WHERE event_type = 'paid') AS p,
                     min(event_ts) FILTER (WHERE event_type = 'shipped') AS s FROM e GROUP BY 1)
        SELECT strftime(timezone('UTC', p), '%Y-%m-%d') AS d, (epoch_us(s) - epoch_us(p)) / 3600e6 AS h
        FROM o WHERE p IS NOT NULL AND s IS NOT NULL""").fetchall()
    groups = {}
    for d, h in rows:
        groups.setdefault(d, []).append(h)
    got = analytics.approx_fulfillment_latency(spark, folder).collect()
    assert {r.paid_date for r in got} == set(groups)
    for r in got:
        assert r.orders == len(groups[r.paid_date])
        assert _rank_ok(groups[r.paid_date], r.p50_hours, 0.5, 0.01)
        assert _rank_ok(groups[r.paid_date], r.p95_hours, 0.95, 0.01)


def test_key_dedup_law(spark, folder):
    rows = order_rows(spark, folder)
    out = cleansing.order_key_dedup(spark, folder)
    assert out.count() == rows.select("order_id").distinct().count()
    assert out.exceptAll(rows).count() == 0


def test_identity_clusters_match_union_find(spark, folder):
    links = [(r.customer_id, r.email) for r in analytics.identity_links(spark, folder).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for c, e in links:
        a, b = find(("c", c)), find(("e", e))
        if a != b:
            parent[a] = b
    members = {}
    for c, _ in links:
        members.setdefault(find(("c", c)), set()).add(c)
    expected = {c: (min(m), len(m)) for m in members.values() if len(m) >= 2 for c in m}
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in analytics.customer_identity_clusters(spark, folder).collect()}
    assert got == expected


