"""Placeholder ranking in the rebuilt dimensions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from emporium.operators import gold

# Made-up entities for the tests.
USERS = "user_id string, email string, full_name string, city string, country string, signup_ts timestamp, " \
        "is_active boolean, event_timestamp timestamp"
PRODUCTS = "product_id string, sku string, product_name string, category string, unit_price decimal(12,2), " \
           "is_active boolean, event_timestamp timestamp"
ORDERS = "order_id string, user_id string, product_id string"
T = dt.datetime(2025, 10, 1)


def test_user_placeholders_lose_to_real_profiles(spark):
    users = spark.createDataFrame([
        ("U1", None, "Null Email", None, None, None, False, T),
        ("U2", "U2@unknown.local", "Looks Placeholder", "X", None, None, False, T),
        ("U3", "u3@example.com", "Real", None, None, T, True, T),
    ], USERS)
    orders = spark.createDataFrame([("O1", "U1", "P1"), ("O2", "U2", "P1"), ("O3", "U4", "P1")], ORDERS)
    rows = {r["user_id"]: r for r in gold.dim_users(users, orders).collect()}
    assert rows["U1"]["full_name"] == "Null Email"
    assert rows["U2"]["full_name"] == "Looks Placeholder"
    assert rows["U3"]["full_name"] == "Real"
    assert (rows["U4"]["email"], rows["U4"]["city"], rows["U4"]["is_active"]) == ("U4@unknown.local", None, True)


def test_product_placeholders_lose_to_real_entries(spark):
    products = spark.createDataFrame([
        ("PRD-1", "S1", "Null Category", None, Decimal("1.00"), False, T),
        ("PRD-2", "S2", "Unknown Real", "Unknown", Decimal("0.00"), False, T),
        ("PRD-3", "S3", "Unknown Pricey", "Unknown", Decimal("5.00"), False, T),
    ], PRODUCTS)
    orders = spark.createDataFrame([("O1", "U", "PRD-1"), ("O2", "U", "PRD-2"), ("O3", "U", "PRD-3"),
                                    ("O4", "U", "PRD-PRD-9")], ORDERS)
    rows = {r["product_id"]: r for r in gold.dim_products(products, orders).collect()}
    assert rows["PRD-1"]["product_name"] == "Null Category"
    assert rows["PRD-2"]["product_name"] == "Unknown Real"
    assert rows["PRD-3"]["product_name"] == "Unknown Pricey"
    assert (rows["PRD-PRD-9"]["sku"], rows["PRD-PRD-9"]["category"]) == ("SKU-9", "Unknown")


def test_calendar_weekdays_start_on_monday(spark):
    rows = {r["date_day"]: r for r in gold.dim_date(spark, dt.date(2024, 1, 8), days_each_side=3).collect()}
    assert len(rows) == 7
    assert rows[dt.date(2024, 1, 8)]["day_of_week"] == 1 and not rows[dt.date(2024, 1, 8)]["is_weekend"]
    assert rows[dt.date(2024, 1, 6)]["day_of_week"] == 6 and rows[dt.date(2024, 1, 6)]["is_weekend"]
