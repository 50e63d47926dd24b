"""Daily change feeds, backlogs and the gate of the all-feeds build, on small orders made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from curate.operators.changes import order_states, totals_over_time
from curate.operators.cleanse import latest_per_key
from curate.plans import feeds, order_history
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

ORDERS = "change_seq bigint, order_id string, customer_id string, order_ts timestamp, amount double, status string, updated_at timestamp"
START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
FEED = ["run_ts", "order_id", "op", "changed_columns", "customer_id", "order_ts", "amount", "status"]


def versions(spark, days=6, n=400):
    """Random versions that arrive out of order, some without a customer; a third of them belong to one order."""
    rng, rows = random.Random(4), []
    for seq in rng.sample(range(n), n):
        order = "hot" if rng.random() < 0.33 else f"o{rng.randrange(60)}"
        at = START + dt.timedelta(hours=rng.randrange(24 * days))
        rows.append((seq, order, rng.choice(["c1", "c2", None]), START, rng.choice([1.0, 2.5, None]), rng.choice(["A", "B", None]), at))
    return spark.createDataFrame(rows, ORDERS)


def test_daily_runs_write_the_same_feed_as_the_whole_history(spark, tmp_path):
    rows = versions(spark).withColumn("run", order_history.run_number(F.col("updated_at"))).cache()
    order_history.write_change_history(rows.drop("run"), f"{tmp_path}/whole")
    for run in range(*[int(v) for v in rows.agg(F.min("run"), F.max("run") + 1).first()]):
        complete = rows.where((F.col("run") < run) & F.col("customer_id").isNotNull())
        silver = latest_per_key(complete, "order_id", [F.col("change_seq").desc()])
        for _ in range(2 if run % 3 == 0 else 1):  # a repeated run replaces its own changes
            order_history.write_run_changes(silver, rows.where(F.col("run") == run).drop("run"), f"{tmp_path}/daily", run)
    whole, daily = (order_history.read_change_feed(spark, f"{tmp_path}/{name}") for name in ("whole", "daily"))
    assert_same_rows(rows_of_spark(daily, FEED + ["run_date"]), rows_of_spark(whole, FEED + ["run_date"]))
    newest = latest_per_key(whole, "order_id", [F.col("run_ts").desc()])
    silver = latest_per_key(rows.where("customer_id IS NOT NULL"), "order_id", [F.col("change_seq").desc()])
    assert_same_rows(rows_of_spark(newest, FEED[1:2] + FEED[4:]), rows_of_spark(silver, FEED[1:2] + FEED[4:]))


def test_a_row_changed_at_the_start_of_a_run_waits_for_the_next(spark):
    times = [START + dt.timedelta(hours=h) for h in (1, 2, 25)]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp").select(order_history.run_number(F.col("t")).alias("run"))
    first = (START - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).days
    assert [r.run for r in rows.collect()] == [first, first + 1, first + 1]


def test_backlog_covers_quiet_days_and_amounts_that_are_no_numbers(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "a", "c", START, 5.0, "open", START), (2, "a", "c", START, 7.0, "done", START + 3 * day),
        (3, "b", "c", START, None, "open", START + day), (4, "d", "c", START, math.nan, "done", START + 4 * day),
        (5, "d", "c", START, 1.25, "done", START + 5 * day), (0, "a", "c", START, 9.0, "open", START + 6 * day),
    ]
    states = order_states(spark.createDataFrame(rows, ORDERS), F.datediff("updated_at", F.lit(START.date())))
    got = {(r.period, r.status): (r.orders, r.amount) for r in totals_over_time(states, "status", 6).collect()}
    assert math.isnan(got.pop((4, "done"))[1])
    assert got == {
        (0, "open"): (1, 5.0), (1, "open"): (2, 5.0), (2, "open"): (2, 5.0), (3, "open"): (1, None), (3, "done"): (1, 7.0),
        (4, "open"): (1, None), (5, "open"): (1, None), (5, "done"): (2, 8.25), (6, "open"): (1, None), (6, "done"): (2, 8.25),
    }


def test_history_of_no_orders_is_empty(spark):
    none = spark.createDataFrame([], ORDERS)
    rules = feeds.status_rules(spark, data_dir())
    assert order_history.order_backlog(none, rules).count() == 0
