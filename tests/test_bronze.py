"""The bronze merge: first and last delivery per key, replays, batching and lateness."""

from __future__ import annotations

import datetime as dt
import json

from emporium.operators import bronze as B
from emporium.operators import ingest as I
from emporium.sources.tables import read_table
from helpers import bronze_df, message, messages_df, ts

# Made-up events for the tests.
E1 = "11111111-2222-4333-8444-555555555555"


def _payment(status, amount="10.00"):
    return {"event_id": E1, "event_timestamp": "2025-10-25T09:00:00Z", "payment_id": "PAY-1",
            "order_id": "ORD-1", "user_id": "USR-1", "amount": float(amount), "currency": "USD",
            "payment_method": "CARD", "payment_status": status}


def _land(spark, bronze, rows):
    envelopes = I.bronze_envelope(messages_df(spark, rows))
    return B.merge_into_bronze(bronze, envelopes)


def test_same_event_twice_in_a_day_then_next_day(spark):
    empty = bronze_df(spark, [])
    rows = [
        message("payments_events", _payment("PENDING"), 1, "2025-10-25T10:00:00Z", partition=1),
        message("payments_events", _payment("SUCCESS"), 2, "2025-10-25T11:00:00Z", partition=1),
        message("payments_events", _payment("FAILED"), 3, "2025-10-26T08:00:00Z", partition=1),
    ]
    landed = {r["ingestion_date"]: r for r in _land(spark, empty, rows).collect()}
    assert len(landed) == 2
    first_day = landed[dt.date(2025, 10, 25)]
    assert json.loads(first_day["payload"])["payment_status"] == "SUCCESS"
    assert first_day["ingestion_ts"] == ts("2025-10-25T10:00:00Z")
    assert first_day["created_at"] == ts("2025-10-25T10:00:00Z")
    assert first_day["updated_at"] == ts("2025-10-25T11:00:00Z")
    assert json.loads(landed[dt.date(2025, 10, 26)]["payload"])["payment_status"] == "FAILED"


def test_order_within_the_same_arrival_time_is_partition_then_offset(spark):
    empty = bronze_df(spark, [])
    rows = [
        message("payments_events", _payment("SUCCESS"), 5, "2025-10-25T10:00:00Z", partition=2),
        message("payments_events", _payment("PENDING"), 9, "2025-10-25T10:00:00Z", partition=1),
    ]
    (row,) = _land(spark, empty, rows).collect()
    assert json.loads(row["payload"])["payment_status"] == "SUCCESS"


def test_stored_rows_keep_first_columns_and_take_the_last_delivery(spark):
    stored = bronze_df(spark, [(
        E1, "payments_events", ts("2025-10-25T09:00:00Z"), dt.date(2025, 10, 25), json.dumps(_payment("PENDING")),
        "1.0", "payments_service", ts("2025-10-25T01:00:00Z"), ts("2025-10-25T01:00:00Z"),
        ts("2025-10-25T01:00:00Z"),
    )])
    rows = [message("payments_events", _payment("SUCCESS"), 1, "2025-10-25T12:00:00Z")]
    (row,) = _land(spark, stored, rows).collect()
    assert row["ingestion_ts"] == ts("2025-10-25T01:00:00Z")
    assert row["created_at"] == ts("2025-10-25T01:00:00Z")
    assert row["updated_at"] == ts("2025-10-25T12:00:00Z")
    assert json.loads(row["payload"])["payment_status"] == "SUCCESS"


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*B.BRONZE_COLUMNS).collect())


def test_replay_changes_nothing_and_two_batches_equal_one(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    bronze = read_table(spark, sf001, "events_raw")
    once = B.merge_into_bronze(bronze, I.bronze_envelope(messages))
    replayed = B.merge_into_bronze(bronze, I.bronze_envelope(messages.unionByName(messages)))
    cut = ts("2025-10-28T12:00:00Z")
    first = messages.where(messages.arrival_ts < cut)
    second = messages.where(messages.arrival_ts >= cut)
    stepwise = B.merge_into_bronze(B.merge_into_bronze(bronze, I.bronze_envelope(first)),
                                   I.bronze_envelope(second))
    expected = _sorted(once)
    assert _sorted(replayed) == expected
    assert _sorted(stepwise) == expected
    keys = once.groupBy("event_id", "ingestion_date").count()
    assert keys.where("count > 1").count() == 0


def test_lateness_is_strictly_more_than_thirty_minutes(spark):
    base = ts("2025-10-25T10:00:00Z")
    rows = []
    for i, delay in enumerate([dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1),
                               dt.timedelta(minutes=-5)]):
        rows.append((f"e{i}", "orders_events", base, base.date(), "{}", "1.0", "orders_service",
                     base + delay, base + delay, base + delay))
    flagged = {r["event_id"]: r for r in B.flag_late_events(bronze_df(spark, rows)).collect()}
    assert flagged["e0"]["is_late"] is False and flagged["e0"]["delay_seconds"] == 1800.0
    assert flagged["e1"]["is_late"] is True
    assert flagged["e2"]["is_late"] is False and flagged["e2"]["delay_seconds"] == -300.0
