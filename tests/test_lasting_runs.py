"""Runs that build on each other: order of deliveries, restarts and broken runs; all messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from emporium.operators import bronze as B
from emporium.plans import jobs, warehouse
from emporium.sources.store import TableStore
from emporium.sources.tables import MESSAGE_SCHEMA, SCHEMAS, schema_of

UTC = dt.timezone.utc
IDS = [f"00000000-0000-0000-0000-{i:012d}" for i in range(20)]


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-10-{text}:00+00:00")


def message(topic: str, offset: int, arrival: str, event: int, **fields):
    value = {"event_id": IDS[event], "event_timestamp": at(arrival).isoformat().replace("+00:00", "Z"), **fields}
    return (topic, IDS[event].encode(), json.dumps(value).encode(), 0, offset, at(arrival))


def payment(offset: int, arrival: str, event: int, status: str = "SUCCESS", amount: float = 2000.0, order: str = "ORD-1", **more):
    return message("payments_events", offset, arrival, event, **{
        "payment_id": f"PAY-{event}", "order_id": order, "user_id": "USR-1", "amount": amount, "currency": "USD",
        "payment_method": "CARD", "payment_status": status, **more})


def order(offset: int, arrival: str, event: int, name: str, status: str = "PLACED", total: float = 10.005, **more):
    return message("orders_events", offset, arrival, event, **{
        "order_id": name, "user_id": "USR-1", "product_id": "PRD-1", "quantity": 1, "unit_price": 10.0,
        "total_amount": total, "currency": "USD", "order_status": status, **more})


def stock(offset: int, arrival: str, event: int, level: int):
    return message("inventory_events", offset, arrival, event, product_id="PRD-1", sku="SKU-1", stock_level=level,
                   warehouse_id="WH-1", reorder_level=5, movement_type="OUT")


@pytest.fixture
def world(spark, tmp_path):
    """An empty warehouse whose messages arrive in steps; each call adds a file of messages."""
    def make(name: str):
        root = tmp_path / name
        for table in SCHEMAS:
            if table != "topic_messages":
                spark.createDataFrame([], schema_of(table)).coalesce(1).write.parquet(str(root / f"{table}.parquet"))

        def add(rows):
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
                str(root / "topic_messages.parquet"))
        return str(root), add
    return make


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.mark.parametrize("job, first, later", [
    # a replay of the older delivery, and an older one that was never seen before
    ("ingest_messages_to_bronze_stream", [payment(1, "28T10:00", 1, "PENDING"), payment(2, "28T11:00", 1)],
     [payment(1, "28T10:00", 1, "PENDING"), payment(0, "28T09:00", 1, "FAILED")]),
    ("fraud_alert_job", [payment(1, "28T10:00", 1, amount=3000.0), payment(2, "28T11:00", 1, amount=1000.0)],
     [payment(1, "28T10:00", 1, amount=3000.0), payment(0, "28T09:00", 1, amount=1500.0), payment(3, "28T08:00", 2)]),
    ("low_stock_alert_job", [stock(1, "28T10:00", 1, 7), stock(2, "28T11:00", 1, 3)],
     [stock(1, "28T10:00", 1, 7), stock(0, "28T09:00", 1, 9)]),
    ("hourly_sales_stream", [order(1, "28T10:00", 1, "ORD-1"), payment(2, "28T11:00", 2, amount=5.5)],
     [order(1, "28T10:00", 1, "ORD-1"), order(0, "28T09:30", 1, "ORD-1", "CANCELLED"), order(3, "28T10:10", 3, "ORD-2")]),
    ("publish_dead_letters_stream", [payment(1, "28T10:00", 1, "LOST"), ("dlq_events", None, b"{}", 0, 5, at("28T10:00"))],
     [payment(1, "28T10:00", 1, "LOST"), payment(2, "28T10:00", 2, "LOST"), ("dlq_events", None, b"{}", 0, 5, at("28T10:00"))]),
])
def test_a_resumed_stream_equals_one_run(spark, world, tmp_path, job, first, later):
    run = getattr(jobs, job)
    root, add = world("steps")
    add(first)
    before = rows(run(spark, root, sink=str(tmp_path / "sink")))
    add(later)
    resumed = rows(run(spark, root, sink=str(tmp_path / "sink")))
    once, add = world("once")
    add(first + later)
    assert resumed == rows(run(spark, once)) and before
    assert resumed == rows(run(spark, root, sink=str(tmp_path / "sink")))


def test_live_sales_count_the_first_delivery(spark, world):
    root, add = world("sales")
    add([order(1, "28T10:00", 1, "ORD-1"), order(2, "28T10:20", 2, "ORD-2", total=1.0), order(9, "28T12:00", 2, "ORD-2", "CANCELLED"),
         payment(3, "28T10:30", 3, amount=5.5), payment(4, "28T10:30", 4, "FAILED")])
    (row,) = jobs.hourly_sales_stream(spark, root).collect()
    assert (row.placed_orders, str(row.order_value), row.payments, str(row.revenue)) == (2, "11.01", 1, "5.50")


def test_runs_build_on_each_other_and_a_broken_one_changes_nothing(spark, world, tmp_path, monkeypatch):
    root, add = world("runs")
    user = message("users_events", 1, "27T10:00", 5, user_id="USR-1", email="a@example.com", full_name="A B", is_active=True,
                   city="X", country="Y", signup_ts="2025-10-01T00:00:00Z")
    product = message("product_catalog_events", 1, "27T10:00", 6, product_id="PRD-1", sku="SKU-1", product_name="P",
                      category="C", unit_price=10.0, is_active=True)
    add([user, product, order(1, "27T10:00", 1, "ORD-1"), payment(2, "27T11:00", 2), payment(3, "27T11:00", 3, order="ORD-2"),
         payment(7, "27T11:00", 7, "LOST"), order(4, "31T10:00", 4, "ORD-2")])
    folder = str(tmp_path / "warehouse")
    one, two = at("28T00:00"), at("31T00:00") + dt.timedelta(days=1)
    messages = jobs._messages(spark, root)
    run = lambda new, now: warehouse.run_warehouse(
        spark, TableStore.lasting(spark, folder), lambda name: None, new, now, now.date() - dt.timedelta(days=1))
    run(messages.where(F.col("arrival_ts") < F.lit(one)), one)
    store = TableStore.lasting(spark, folder)
    assert [r.payment_id for r in store.read("fact_payments").collect()] == ["PAY-2"]
    keys = {r.user_id: r.user_sk for r in store.read("dim_users").collect()}
    bronze = lambda: TableStore.lasting(spark, folder).read_days("events_raw", schema_of("events_raw"), "ingestion_date")
    first_day = {(f, os.stat(f).st_mtime_ns) for r in bronze().select("_metadata.file_path").distinct().collect()
                 for f in [r.file_path.removeprefix("file:").replace("///", "/")]}
    n_first = bronze().count()

    rest = messages.where(F.col("arrival_ts") >= F.lit(one))
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.X, "append_metrics", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run(rest, two)
    assert TableStore.lasting(spark, folder).read("fact_payments").count() == 1
    assert bronze().count() == n_first > 0

    for _ in range(2):  # the same run again gives the same rows
        run(rest, two)
        store = TableStore.lasting(spark, folder)
        found = {r.payment_id: (r.created_at.replace(tzinfo=UTC), r.updated_at.replace(tzinfo=UTC))
                 for r in store.read("fact_payments").selectExpr("payment_id", "created_at", "updated_at").collect()}
        assert found == {"PAY-2": (one, two), "PAY-3": (two, two)}
    assert {r.user_id: r.user_sk for r in store.read("dim_users").collect()} == keys
    assert store.read("dead_letters").count() == 1
    series = store.read("pipeline_metrics").collect()
    assert len(series) == 6 and len({r.metric_id for r in series}) == 6
    assert bronze().count() == 6 and bronze().columns == B.BRONZE_COLUMNS
    in_use = {r.file_path.removeprefix("file:").replace("///", "/") for r in bronze().select("_metadata.file_path").distinct().collect()}
    # the second run brings another day, and the first day's files stay as they were written
    assert {f for f, _ in first_day} < in_use and all(os.stat(f).st_mtime_ns == written for f, written in first_day)
