"""Physical-plan properties that matter at scale: pushdown, pruning, no per-row Python, one parse."""

from __future__ import annotations

from curate.plans import analytics, checks
from curate.plans.feeds import api_pages, database_silver
from curate.sources.api import api_records
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_pushes_filters_prunes_and_stays_in_the_jvm(spark):
    plan = _plan(database_silver(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_ts)]" in plan
    assert "note" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan


def test_api_bodies_and_records_are_parsed_once(spark):
    """One parse takes a body apart, one more reads each record."""
    assert _plan(api_records(api_pages(spark, data_dir()))).count("from_json") == 2


def test_enrichment_broadcasts_a_small_checked_dimension(spark):
    assert "BroadcastHashJoin" in _plan(analytics.customer_enrichment(spark, data_dir()))


def test_cross_feed_pivot_is_hash_aggregated(spark):
    plan = _plan(analytics.cross_source_conflicts(spark, data_dir()))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_status_rules_shuffle_silver_once(spark):
    plan = _plan(analytics.status_rules_apply(spark, data_dir()))
    assert plan.count("hashpartitioning(order_id") == 1


def test_distinct_values_are_counted_for_orders_with_several_versions_only(spark):
    plan = checks.conflicting_order_versions(spark, data_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Expand")[1]
