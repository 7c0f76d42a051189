"""Reports over payment histories, on small made-up events, and a stream that lags."""

from __future__ import annotations

from decimal import Decimal

from helpers import message, messages_df, ts

from pyspark.sql import functions as F

from emporium.operators import marts as M
from emporium.streaming import metrics as SM
from emporium.sources.messages import stream_message_files


def _payments(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", ts(at), ts(at), payment, order, Decimal(amount), status)
         for i, (payment, order, amount, status, at) in enumerate(rows)],
        "event_id string, event_timestamp timestamp, ingestion_ts timestamp, payment_id string, order_id string, "
        "amount decimal(12,2), payment_status string")


def test_a_refunded_payment_nets_to_zero(spark):
    events = _payments(spark, [("p1", "o1", "100", "SUCCESS", "2025-10-01T10:00:00Z"),
                               ("p1", "o1", "100", "REFUNDED", "2025-10-03T10:00:00Z"),
                               ("p2", "o2", "7.50", "SUCCESS", "2025-10-03T11:00:00Z"),
                               ("p3", "o3", "9", "REFUNDED", "2025-10-03T11:00:00Z")])
    rows = {str(r.date_day): (r.revenue, r.refunds, r.net_revenue) for r in M.net_daily_revenue(events).collect()}
    assert rows == {"2025-10-01": (100, 0, 100), "2025-10-03": (Decimal("7.5"), 100, Decimal("-92.5"))}


def test_failed_attempts_before_the_first_success(spark):
    payments = _payments(spark, [("p1", "o1", "5", "FAILED", "2025-10-01T10:00:01Z"),
                                 ("p1", "o1", "5", "FAILED", "2025-10-01T10:00:02Z"),
                                 ("p2", "o1", "5", "SUCCESS", "2025-10-01T10:01:00.5Z"),
                                 ("p3", "o1", "5", "FAILED", "2025-10-01T11:00:00Z"),
                                 ("p4", "o2", "5", "FAILED", "2025-10-01T11:00:00Z"),
                                 (None, "o2", "5", "FAILED", "2025-10-01T11:00:00Z"),
                                 ("p5", None, "5", "SUCCESS", "2025-10-01T11:00:00Z")])
    orders = spark.createDataFrame([("o1", "PLACED", ts("2025-10-01T10:00:00Z"))],
                                   "order_id string, order_status string, event_timestamp timestamp")
    rows = {r.order_id: (r.failed_attempts, r.seconds_to_pay)
            for r in M.payment_retry_outcomes(payments, orders).collect()}
    assert rows == {"o1": (1, Decimal("60.5")), "o2": (1, None)}


def test_every_order_and_payment_is_reconciled_once(spark):
    orders = spark.createDataFrame(
        [("o1", "USD", "PLACED", Decimal(10)), ("o2", "USD", "CANCELLED", Decimal(10)), ("o3", "EUR", "PLACED", Decimal(5))],
        "order_id string, currency string, order_status string, total_amount decimal(12,2)")
    payments = spark.createDataFrame(
        [("o1", "USD", "SUCCESS", Decimal(4)), ("o1", "USD", "SUCCESS", Decimal(6)), ("o3", "USD", "SUCCESS", Decimal(5)),
         ("o2", "USD", "FAILED", Decimal(10))],
        "order_id string, currency string, payment_status string, amount decimal(12,2)")
    rows = {(r.order_id, r.currency): r.outcome for r in M.order_payment_reconciliation(orders, payments).collect()}
    assert rows == {("o1", "USD"): "matched", ("o2", "USD"): "unpaid", ("o3", "EUR"): "unpaid", ("o3", "USD"): "no_order"}


def test_revenue_uses_the_latest_rate_before_the_payment(spark):
    payments = spark.createDataFrame(
        [("EUR", "2025-10-04", Decimal("10.00")), ("EUR", "2025-10-01", Decimal("1.00")), ("USD", "2025-10-04", Decimal("1.00"))],
        "currency string, day string, amount decimal(12,2)").selectExpr(
            "'o1' AS order_id", "currency", "to_timestamp(day) AS payment_timestamp", "amount", "'SUCCESS' AS payment_status")
    payments = payments.unionByName(payments.withColumn("order_id", F.lit("no such order")))
    orders = spark.createDataFrame([("o1",)], "order_id string")
    rates = spark.createDataFrame(
        [("EUR", "2025-10-02", Decimal("1.1")), ("EUR", "2025-10-05", Decimal("9")), ("USD", "2025-09-01", Decimal(1))],
        "currency string, day string, rate decimal(14,8)").selectExpr("currency", "to_date(day) AS rate_day", "rate")
    rows = {str(r.date_day): tuple(r)[1:] for r in M.revenue_in_reporting_currency(payments, orders, rates).collect()}
    assert rows == {"2025-10-04": (Decimal("12.00"), 2, 0), "2025-10-01": (Decimal("0.00"), 0, 1)}


def test_a_topic_that_lags_by_days_is_counted(spark, tmp_path):
    first = [message("orders_events", "{}", i, "2025-10-28T10:00:10Z") for i in range(3)]
    late = [message("users_events", "{}", i, "2025-10-26T10:00:10Z") for i in range(5)]
    source, sink = str(tmp_path / "messages"), str(tmp_path / "sink")
    for rows in (first, late + first[:1]):
        messages_df(spark, rows).write.mode("append").parquet(source)
        SM.minute_stream(stream_message_files(spark, source), sink, f"{sink}/progress")
    counts = [r.events for r in SM.counted_minutes(spark, sink).where("events > 0").orderBy("minute_start").collect()]
    assert counts == [5, 3]
