"""Product versions, customer cohorts and unique values on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators import constraints as C
from emporium.operators import marts as M
from emporium.operators.history import product_history
from emporium.plans import jobs


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 10, n, 12)


def test_versions_follow_each_other_without_gaps(spark):
    fields = "sku string, product_name string, category string, unit_price decimal(12,2), is_active boolean"
    version = lambda price, sku="S": (sku, "P", None, Decimal(price), True)
    stored = spark.createDataFrame([("p", day(5), *version(1)), ("q", day(1), *version(1))],
                                   f"product_id string, event_timestamp timestamp, {fields}")
    events = spark.createDataFrame(
        [("p", day(9), day(9), "b", *version(3)), ("p", day(7), day(8), "a", *version(1)),  # changes nothing
         ("p", day(3), day(20), "c", *version(2)),  # comes late
         ("p", day(5), day(5), "d", *version(4)), ("p", day(5), day(5), "e", *version(1)),  # one moment: the greater id
         ("p", day(12), day(12), "f", *version(3, None))],
        f"product_id string, event_timestamp timestamp, ingestion_ts timestamp, event_id string, {fields}")
    rows = product_history(events, stored).orderBy("product_id", "valid_from").collect()
    assert [(r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current, r.sku, int(r.unit_price)) for r in rows] == [
        ("p", 3, 5, False, "S", 2), ("p", 5, 9, False, "S", 1), ("p", 9, 12, False, "S", 3), ("p", 12, None, True, None, 3),
        ("q", 1, None, True, "S", 1)]


def test_cohorts_equal_plain_python(spark, sf0001):
    orders = [(r.user_id, r.order_date) for r in jobs.fact_orders(spark, sf0001).collect()]
    monday = lambda d: d - dt.timedelta(days=d.weekday())
    weeks = {}
    for user, date in orders:
        weeks.setdefault(user, set()).add(monday(date))
    want = {}
    for active in weeks.values():
        for week in active:
            key = (min(active), (week - min(active)).days // 7)
            want[key] = want.get(key, 0) + 1
    rows = jobs.customer_retention(spark, sf0001).collect()
    assert {(r.cohort_week, r.weeks_since): r.active_users for r in rows} == want
    assert sum(r.active_users for r in rows if r.weeks_since == 0) == len(weeks)
    assert all(r.retention_pct == 100 for r in rows if r.weeks_since == 0)


def test_all_rows_that_share_a_value_are_marked(spark):
    kind = "k string, v string"
    source = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "2"), ("d", "3"), ("e", None), ("f", None), ("g", "4")], kind)
    stored = spark.createDataFrame([("c", "2"), ("x", "3"), ("y", "9"), ("z", "9")], kind)
    marked = C.mark_shared_values(source, stored, "k", "v").collect()
    assert {r.k for r in marked if r.reason == C.SHARED_VALUE} == {"a", "b", "d"} and len(marked) == 7


def test_merged_silver_shares_no_value(spark, sf0001):
    rows = {r.table_name: r for r in jobs.enforce_silver_unique_keys(spark, sf0001).collect()}
    assert set(rows) == {"products_clean", "orders_clean", "payments_clean", "shipping_clean"}
    assert all(r.row_count >= r.source_rows - r.rejected_rows > 0 for r in rows.values())


def test_converted_and_unconverted_payments_add_up(spark, sf0001):
    paid = jobs.fact_payments(spark, sf0001).where("payment_status = 'SUCCESS'").count()
    row = jobs.revenue_in_reporting_currency(spark, sf0001).selectExpr("sum(converted_payments + unconverted_payments) AS n")
    assert row.first().n == paid > 0


def test_strict_merge_stops_on_a_shared_value(spark, sf0001, monkeypatch):
    monkeypatch.setattr(C, "mark_shared_values", lambda source, *_: source.selectExpr("*", "'shared_value' AS reason"))
    with pytest.raises(C.ConstraintViolation):
        jobs.enforce_silver_unique_keys(spark, sf0001, strict=True)
