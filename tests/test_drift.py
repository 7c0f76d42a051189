"""The report of sent fields against a count in plain Python and on made-up messages."""

from __future__ import annotations

import json
from collections import Counter

from emporium.operators.contracts import CONTRACTS
from emporium.operators.drift import event_field_report
from emporium.plans import jobs
from helpers import message, messages_df, ts


def json_type(value) -> str:
    if isinstance(value, float):
        return "integer" if value == int(value) else "number"
    return {str: "string", bool: "boolean", int: "integer", dict: "object", list: "array", type(None): "null"}[type(value)]


def test_report_equals_plain_python(spark, sf0001):
    objects = {(r.topic, r.partition, r.offset) for r in jobs.decode_messages(spark, sf0001).where("is_object").collect()}
    values = {(r.topic, r.partition, r.offset): bytes(r.value) for r in jobs._messages(spark, sf0001).collect() if r.value}
    want = Counter()
    for key in objects:
        sent = json.loads(values[key])
        version = sent.get("schema_version")
        version = version if isinstance(version, str) else "1.0"
        want.update((key[0], version, name, json_type(value)) for name, value in sent.items())
        want.update((key[0], version, f.name, "missing") for f in CONTRACTS[key[0]] if f.required and f.name not in sent)
    rows = jobs.event_field_report(spark, sf0001).collect()
    assert {(r.topic, r.schema_version, r.field_name, r.json_type): r.messages for r in rows} == want
    assert len(rows) == len(want) and {r.status for r in rows} == {"ok", "undeclared", "violation"}


def test_types_are_judged_by_the_contract(spark):
    # made-up messages: a replay, a null where it is allowed, and a number as text
    first = message("shipping_events", {"shipment_id": "S", "shipped_timestamp": None, "order_id": 1, "a.b": [1]}, 1)
    rows = event_field_report(messages_df(spark, [
        first, first, message("shipping_events", {"shipment_id": "T", "schema_version": 2}, 2, "2025-10-26T10:00:00Z"),
        message("products_unknown", {"x": 1}, 1), message("orders_events", "[1]", 1),
        message("orders_events", {"quantity": 2.0, "unit_price": 1.5}, 3)])).collect()
    found = {(r.topic[:1], r.field_name, r.json_type): (r.status, r.messages) for r in rows}
    assert found["s", "shipment_id", "string"] == ("ok", 2) and found["s", "carrier", "missing"] == ("violation", 2)
    assert found["s", "shipped_timestamp", "null"] == ("ok", 1) and found["s", "a.b", "array"] == ("undeclared", 1)
    assert found["s", "order_id", "integer"] == ("violation", 1) and found["s", "order_id", "missing"] == ("violation", 1)
    assert found["s", "schema_version", "integer"] == ("violation", 1)
    assert found["o", "quantity", "integer"] == found["o", "unit_price", "number"] == ("ok", 1)
    (sent,) = [r for r in rows if r.field_name == "shipment_id"]
    assert (sent.first_seen, sent.last_seen) == (ts("2025-10-25T10:00:00Z"), ts("2025-10-26T10:00:00Z"))
    assert {r.schema_version for r in rows} == {"1.0"} and {r.topic for r in rows} == {"shipping_events", "orders_events"}
