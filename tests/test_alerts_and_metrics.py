"""Risk scores, fraud and low-stock alerts, per-minute counts, freshness and serial ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from emporium.functions.money import risk_score
from emporium.operators import alerts as A
from emporium.operators import metrics as X
from emporium.operators import quality as Q
from emporium.operators.merge import assign_ids
from emporium.sources.tables import empty_table, read_table
from helpers import bronze_df, message, messages_df, ts

# Made-up events for the tests.
IDS = [f"aaaaaaaa-bbbb-4ccc-8ddd-{i:012d}" for i in range(20)]


@pytest.mark.parametrize("amount,method,expected", [
    ("1000", "CARD", "50.00"), ("1000", "PAYPAL", "60.00"), ("1000.50", "CARD", "50.03"),
    ("1500", "NET_BANKING", "85.00"), ("1800", "UPI", "90.00"), ("2500", "PAYPAL", "99.90"),
    ("0", "CARD", "0.00"), ("999.99", "UPI", "50.00"),
])
def test_risk_score(spark, amount, method, expected):
    df = spark.createDataFrame([(Decimal(amount), method)], "amount decimal(12,2), method string")
    assert df.select(risk_score(F.col("amount"), F.col("method"))).first()[0] == Decimal(expected)


def _pay(i, amount=..., method="CARD", **extra):
    body = {"event_id": IDS[i], "event_timestamp": "2025-10-25T09:00:00Z", "order_id": f"ORD-{i}",
            "user_id": "USR-1", "payment_method": method, **extra}
    if amount is not ...:
        body["amount"] = amount
    return body


def test_fraud_candidates(spark):
    rows = [
        message("payments_events", _pay(0, 999.99), 0),
        message("payments_events", _pay(1), 1),
        message("payments_events", _pay(2, 1000), 2),
        message("payments_events", _pay(3, "1500.00", "NET_BANKING"), 3),
        message("payments_events", _pay(4, None), 4),
        message("payments_events", _pay(5, "lots"), 5),
        message("payments_events", {**_pay(6, 5000), "event_id": "x"}, 6),
        message("payments_events", {**_pay(7, 5000), "event_timestamp": "yesterday"}, 7),
        message("payments_events", "[1]", 8),
        message("orders_events", _pay(9, 5000), 9),
    ]
    found = {r["event_id"]: r for r in A.fraud_candidates(messages_df(spark, rows)).collect()}
    assert sorted(found) == [IDS[2], IDS[3]]
    assert found[IDS[3]]["risk_score"] == Decimal("85.00")
    assert found[IDS[2]]["reason"] == "Payment above threshold 1000.0"


def test_low_stock_alerts_merge(spark):
    def inv(i, level=..., offset=0, arrival="2025-10-25T10:00:00Z", **extra):
        body = {"event_id": IDS[i], "event_timestamp": "2025-10-25T09:00:00Z", "product_id": "PRD-1",
                "sku": "SKU-1", "warehouse_id": "WH-1", "reorder_level": 20, **extra}
        if level is not ...:
            body["stock_level"] = level
        return message("inventory_events", body, offset, arrival)

    existing = spark.createDataFrame([(
        7, IDS[9], "PRD-9", "SKU-9", 3, 15, None, "Low stock detected for PRD-9: 3", ts("2025-10-01T00:00:00Z"),
        ts("2025-10-01T00:00:00Z"), ts("2025-10-01T00:00:00Z"))], empty_table(spark, "inventory_alerts").schema)
    rows = [
        inv(0, 16, 0), inv(1, 15, 1), inv(2, ..., 2), inv(3, None, 3),
        inv(4, 10, 4, "2025-10-25T10:00:00Z"), inv(4, 5, 5, "2025-10-25T11:00:00Z"),
        inv(9, 2, 6, "2025-10-26T00:00:00Z"),
        inv(5, 4, 7, product_id=None),
    ]
    table = {r["event_id"]: r for r in A.low_stock_alerts(existing, messages_df(spark, rows)).collect()}
    assert sorted(table) == sorted([IDS[1], IDS[2], IDS[4], IDS[9]])
    assert table[IDS[2]]["stock_level"] == 0
    assert table[IDS[4]]["stock_level"] == 5
    assert table[IDS[4]]["alert_message"] == "Low stock detected for PRD-1: 10"
    assert table[IDS[4]]["created_at"] == ts("2025-10-25T10:00:00Z")
    assert table[IDS[4]]["updated_at"] == ts("2025-10-25T11:00:00Z")
    assert table[IDS[9]]["alert_id"] == 7 and table[IDS[9]]["stock_level"] == 2
    assert table[IDS[9]]["alert_message"] == "Low stock detected for PRD-9: 3"
    new_ids = sorted(r["alert_id"] for k, r in table.items() if k != IDS[9])
    assert len(set(new_ids)) == 3 and min(new_ids) > 7


def test_alert_tables_keep_stored_rows_and_unique_ids(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    stored = read_table(spark, sf001, "fraud_alerts")
    table = A.fraud_alerts(stored, messages)
    assert table.count() == table.select("event_id").distinct().count()
    assert table.count() == table.select("alert_id").distinct().count()
    assert table.join(stored, "event_id", "left_semi").count() == stored.count()


def test_shortfall(spark):
    per_minute = spark.createDataFrame([(ts("2025-10-25T10:00:00Z"), 0), (ts("2025-10-25T10:01:00Z"), 360),
                                        (ts("2025-10-25T10:02:00Z"), 700)], "minute_start timestamp, events bigint")
    assert [r["shortfall"] for r in X.throughput_shortfall(per_minute).orderBy("minute_start").collect()] == [
        600, 240, 0]


def test_minutes_without_messages_are_filled(spark):
    rows = [message("orders_events", "{}", 0, "2025-10-25T10:00:05Z"),
            message("orders_events", "{}", 0, "2025-10-25T10:00:05Z"),
            message("dlq_events", "{}", 1, "2025-10-25T10:03:59.999999Z")]
    got = [(r["minute_start"], r["events"]) for r in X.events_per_minute(messages_df(spark, rows))
           .orderBy("minute_start").collect()]
    assert got == [(ts("2025-10-25T10:00:00Z"), 1), (ts("2025-10-25T10:01:00Z"), 0),
                   (ts("2025-10-25T10:02:00Z"), 0), (ts("2025-10-25T10:03:00Z"), 1)]


@pytest.mark.parametrize("minutes,status", [(10, "pass"), (11, "warn"), (30, "warn"), (31, "error")])
def test_freshness(spark, minutes, status):
    newest = ts("2025-10-25T00:00:00Z")
    bronze = bronze_df(spark, [("e", "orders_events", newest, newest.date(), "{}", "1.0", "orders_service",
                                newest, newest, newest)])
    row = Q.source_freshness(bronze, newest + dt.timedelta(minutes=minutes)).first()
    assert row["status"] == status and row["age_seconds"] == minutes * 60


def test_assign_ids_numbers_in_order_without_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    numbered = assign_ids(df.repartition(13), "n", ["k"], 100).collect()
    assert sorted((r["k"], r["n"]) for r in numbered) == [(k, 101 + k) for k in range(5000)]


def test_metric_rows_append_above_existing_ids(spark, sf001):
    series = read_table(spark, sf001, "pipeline_metrics")
    top = series.agg(F.max("metric_id")).first()[0]
    rows = spark.createDataFrame([("a", Decimal("1.00"), ts("2025-11-01T00:00:00Z")),
                                  ("b", Decimal("2.00"), ts("2025-11-01T00:00:00Z"))],
                                 "metric_name string, metric_value decimal(18,2), metric_timestamp timestamp")
    appended = X.append_metrics(series, rows, dt.datetime(2025, 11, 1)).orderBy("metric_id").collect()
    assert [(r["metric_id"], r["metric_name"]) for r in appended] == [(top + 1, "a"), (top + 2, "b")]
