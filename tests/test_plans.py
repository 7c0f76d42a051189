"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from emporium.operators import bronze as B
from emporium.operators import ingest as I
from emporium.plans.rebuild import RebuildPlan
from emporium.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rebuild(spark, root):
    return RebuildPlan(spark, read_table(spark, root, "events_raw"), today=dt.date(2025, 10, 24))


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    plan = _plan(_rebuild(spark, sf001)["silver_orders"])
    assert "partial_max" in plan
    assert "Window" not in plan


def test_topic_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _rebuild(spark, sf001)["stg_orders"]._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic_name,orders_events)" in plan
    assert "created_at" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_rebuilt_order_fact_needs_no_join(spark, sf001):
    plan = _plan(_rebuild(spark, sf001)["fact_orders"])
    assert "Join" not in plan


def test_marts_reduce_payments_before_joining(spark, sf001):
    plan = _plan(_rebuild(spark, sf001)["customer_lifetime_value"])
    join_at = plan.index("Join")
    assert "partial_sum" in plan[join_at:]


def test_bronze_merge_combines_map_side(spark, sf001):
    merged = B.merge_into_bronze(read_table(spark, sf001, "events_raw"),
                                 I.bronze_envelope(read_table(spark, sf001, "topic_messages")))
    plan = _plan(merged)
    assert "partial_min" in plan and "partial_max" in plan
