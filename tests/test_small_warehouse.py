"""A small hand-worked warehouse: rebuild path, marts, KPIs and the upsert path's rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.operators import marts as M
from emporium.operators import metrics as X
from emporium.plans.rebuild import RebuildPlan
from emporium.plans import upsert as U
from emporium.sources.tables import empty_table
from helpers import bronze_df, bronze_row

# Made-up events for the tests.
_N = iter(range(1, 1000))


def _eid():
    return f"00000000-0000-4000-8000-{next(_N):012d}"


def _order(order_id, user, product, qty, total, status, when):
    return bronze_row("orders_events", {
        "event_id": _eid(), "event_timestamp": when, "order_id": order_id, "user_id": user, "product_id": product,
        "quantity": qty, "unit_price": 10.0, "total_amount": total, "currency": "USD", "order_status": status})


def _payment(payment_id, order_id, user, amount, status):
    return bronze_row("payments_events", {
        "event_id": _eid(), "event_timestamp": "2024-01-07T12:00:00Z", "payment_id": payment_id,
        "order_id": order_id, "user_id": user, "amount": amount, "currency": "USD", "payment_method": "CARD",
        "payment_status": status})


def _user(city, when, arrived):
    return bronze_row("users_events", {
        "event_id": _eid(), "event_timestamp": when, "user_id": "USR-1", "email": "one@example.com",
        "full_name": "User One", "city": city, "is_active": True}, ingestion=arrived)


@pytest.fixture(scope="module")
def plan(spark):
    rows = [
        _user("London", "2024-01-06T10:00:00Z", "2024-01-06T11:30:00Z"),
        _user("Berlin", "2024-01-06T11:00:00Z", "2024-01-06T11:05:00Z"),
        bronze_row("product_catalog_events", {
            "event_id": _eid(), "event_timestamp": "2024-01-01T00:00:00Z", "product_id": "PRD-1", "sku": "SKU-1",
            "product_name": "Widget", "category": "Tools", "unit_price": 10.0, "is_active": True}),
        _order("ORD-1", "USR-1", "PRD-1", 2, 20.0, "PLACED", "2024-01-06T10:00:00Z"),
        _order("ORD-1", "USR-1", "PRD-1", 3, 30.0, "CONFIRMED", "2024-01-06T11:00:00Z"),
        _order("ORD-2", "USR-1", "PRD-2", 1, 5.0, "CANCELLED", "2024-01-07T01:00:00+05:30"),
        _order("ORD-3", "USR-2", "PRD-1", 4, 40.0, "PLACED", "2024-01-07T09:00:00Z"),
        _payment("PAY-1", "ORD-1", "USR-1", 10.0, "SUCCESS"),
        _payment("PAY-2", "ORD-1", "USR-1", 20.0, "SUCCESS"),
        _payment("PAY-3", "ORD-2", "USR-1", 5.0, "SUCCESS"),
        _payment("PAY-4", "ORD-3", "USR-2", 40.0, "FAILED"),
        _payment("PAY-5", "ORD-9", "USR-2", 99.0, "SUCCESS"),
    ]
    return RebuildPlan(spark, bronze_df(spark, rows), today=dt.date(2024, 1, 30))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(plan):
    users = {r["user_id"]: r for r in plan["dim_users"].collect()}
    assert users["USR-1"]["city"] == "Berlin"
    assert users["USR-2"]["email"] == "USR-2@unknown.local" and users["USR-2"]["full_name"] == "USR-2"
    products = {r["product_id"]: r for r in plan["dim_products"].collect()}
    assert products["PRD-1"]["product_name"] == "Widget"
    assert (products["PRD-2"]["sku"], products["PRD-2"]["category"], products["PRD-2"]["unit_price"]) == (
        "SKU-2", "Unknown", Decimal("0.00"))


def test_facts(plan):
    assert _rows(plan["fact_payments"], "payment_id") == [("PAY-1",), ("PAY-2",), ("PAY-3",), ("PAY-4",)]
    orders = {r["order_id"]: r for r in plan["fact_orders"].collect()}
    assert orders["ORD-1"]["quantity"] == 3
    assert orders["ORD-2"]["order_date"] == dt.date(2024, 1, 6)


def test_marts(plan):
    assert _rows(plan["daily_revenue"], "date_day", "revenue", "total_orders", "avg_order_value") == [
        (dt.date(2024, 1, 7), Decimal("35.00"), 2, Decimal("11.666667"))]
    assert _rows(plan["customer_lifetime_value"], "user_id", "lifetime_value", "total_orders",
                 "first_order_date", "last_order_date") == [
        ("USR-1", Decimal("35.00"), 2, dt.date(2024, 1, 6), dt.date(2024, 1, 6)),
        ("USR-2", None, 1, dt.date(2024, 1, 7), dt.date(2024, 1, 7))]
    assert [tuple(r) for r in plan["top_selling_products"].collect()] == [
        ("PRD-1", "Widget", 7, Decimal("70.00")), ("PRD-2", "PRD-2", 1, Decimal("5.00"))]
    assert _rows(plan["conversion_rate"], "user_id", "order_events", "paid_orders", "conversion_rate_pct") == [
        ("USR-1", 2, 3, Decimal("150.00")), ("USR-2", 1, 0, Decimal("0.00"))]


def test_top_customers_puts_non_payers_last(plan):
    top = M.top_customers(plan["customer_lifetime_value"], 10).collect()
    assert [r["user_id"] for r in top] == ["USR-1", "USR-2"]
    first = M.top_customers(plan["customer_lifetime_value"], 10, nulls_first=True).collect()
    assert [r["user_id"] for r in first] == ["USR-2", "USR-1"]


def test_kpis(plan):
    now = dt.datetime(2024, 1, 8)
    day = dt.date(2024, 1, 7)
    assert X.kpi_daily_revenue(plan["fact_payments"], day, now).first()["metric_value"] == Decimal("35.00")
    assert X.kpi_daily_orders(plan["fact_orders"], day, now).first()["metric_value"] == Decimal("1.00")
    assert X.kpi_total_revenue(plan["fact_payments"], now).first()["metric_value"] == Decimal("35.00")


def test_kpis_on_empty_input_give_zero(plan):
    now = dt.datetime(2024, 1, 8)
    none = plan["fact_payments"].limit(0)
    assert X.kpi_daily_revenue(none, dt.date(2024, 1, 7), now).collect()[0]["metric_value"] == Decimal("0.00")
    assert X.kpi_total_revenue(none, now).count() == 1
    assert X.kpi_daily_orders(plan["fact_orders"].limit(0), dt.date(2024, 1, 7), now).first()[1] == Decimal("0.00")


def test_calendar(plan):
    calendar = plan["dim_date"]
    assert calendar.count() == 731
    bounds = calendar.agg({"date_day": "min"}).first()[0], calendar.agg({"date_day": "max"}).first()[0]
    assert bounds == (dt.date(2023, 1, 30), dt.date(2025, 1, 29))
    day7 = calendar.where("date_day = DATE'2024-01-07'").first()
    assert (day7["date_sk"], day7["day_of_week"], day7["is_weekend"], day7["quarter"]) == (20240107, 7, True, 1)


def test_upsert_path_rejects_orders_without_dimension_rows(spark, plan):
    now = dt.datetime(2024, 1, 8)
    silver_tables = U.upsert_silver(spark, plan.bronze, empty_table(spark, "users_clean"),
                                    empty_table(spark, "products_clean"), empty_table(spark, "orders_clean"), now)
    gold = U.upsert_gold(spark, silver_tables, empty_table(spark, "dim_users"), now, dt.date(2024, 1, 7))
    assert _rows(gold.fact_orders, "order_id") == [("ORD-1",)]
    assert _rows(gold.rejected["fact_orders"], "order_id", "reason") == [
        ("ORD-2", "missing_parent"), ("ORD-3", "missing_parent")]
    assert _rows(gold.fact_payments, "payment_id") == [("PAY-1",), ("PAY-2",)]
    assert _rows(gold.rejected["fact_payments"], "payment_id") == [("PAY-3",), ("PAY-4",), ("PAY-5",)]
