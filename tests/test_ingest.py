"""Decoding, contract checks, time normalisation, envelope and dead letters."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import uuid

import pytest

from emporium.operators import ingest as I
from emporium.operators.contracts import CONTRACTS
from emporium.sources.tables import read_table
from helpers import message, messages_df, ts

# Made-up events for the tests.
EVENT_ID = "3f2b8c1e-9d4a-4e6b-8a7c-1b2c3d4e5f60"
ORDER = {
    "event_id": EVENT_ID, "event_timestamp": "2025-10-25T09:59:00Z", "schema_version": "1.0",
    "order_id": "ORD-1", "user_id": "USR-1", "product_id": "PRD-1", "quantity": 2, "unit_price": 10.0,
    "total_amount": 20.0, "currency": "USD", "order_status": "PLACED",
}
USER = {
    "event_id": EVENT_ID, "event_timestamp": "2025-10-25T09:59:00Z", "user_id": "USR-1",
    "email": "a@example.com", "full_name": "A B", "city": "X", "is_active": True,
}
SHIPMENT = {
    "event_id": EVENT_ID, "event_timestamp": "2025-10-25T09:59:00Z", "shipment_id": "SHP-1",
    "order_id": "ORD-1", "carrier": "DHL", "shipping_status": "PENDING", "estimated_delivery_date": "2025-10-30",
}
PAYMENT = {
    "event_id": EVENT_ID, "event_timestamp": "2025-10-25T09:59:00Z", "payment_id": "PAY-1", "order_id": "ORD-1",
    "user_id": "USR-1", "amount": 12.5, "currency": "USD", "payment_method": "CARD", "payment_status": "SUCCESS",
}


def _with(base, **changes):
    out = dict(base)
    for k, v in changes.items():
        if v is _DROP:
            out.pop(k, None)
        else:
            out[k] = v
    return out


_DROP = object()

REJECTED_BY_CONTRACT = [
    ("orders_events", _with(ORDER, order_id=_DROP)),
    ("orders_events", _with(ORDER, quantity=0)),
    ("orders_events", _with(ORDER, quantity=1.5)),
    ("orders_events", _with(ORDER, quantity="2")),
    ("orders_events", _with(ORDER, quantity=True)),
    ("orders_events", _with(ORDER, currency="GBP")),
    ("orders_events", _with(ORDER, order_status="Pending")),
    ("users_events", _with(USER, city=None)),
    ("orders_events", _with(ORDER, event_id="x")),
    ("payments_events", _with(PAYMENT, amount=1e10)),
    ("payments_events", _with(PAYMENT, amount="12.50")),
    ("payments_events", _with(PAYMENT, payment_method="WIRE")),
    ("shipping_events", _with(SHIPMENT, shipping_status="LOST")),
    ("orders_events", "[1]"),
    ("orders_events", '"just text"'),
    ("payments_events", "null"),
]
ACCEPTED = [
    ("orders_events", _with(ORDER, extra_field={"nested": [1, 2]})),
    ("orders_events", _with(ORDER, quantity=2.0)),
    ("users_events", _with(USER, email="nope")),
    ("users_events", _with(USER, signup_ts="")),
    ("shipping_events", _with(SHIPMENT, delivered_timestamp=None)),
    ("orders_events", _with(ORDER, event_id=EVENT_ID.upper())),
    ("orders_events", _with(ORDER, event_timestamp="2025-10-25T15:29:00+05:30")),
    ("orders_events", _with(ORDER, event_timestamp="2025-10-25 09:59:00")),
    ("orders_events", _with(ORDER, schema_version=_DROP)),
]
UNEXPECTED = [
    ("orders_events", "{bad"),
    ("orders_events", b'\xff\xfe{"event_id": "x"'),
    ("orders_events", ""),
    ("orders_events", None),
    ("orders_events", _with(ORDER, event_timestamp="yesterday")),
    ("orders_events", _with(ORDER, event_timestamp="20251025T101010Z")),
]


def _batch(spark, cases, first_offset=0):
    return messages_df(spark, [message(t, v, first_offset + i) for i, (t, v) in enumerate(cases)])


def test_contract_failures_become_schema_validation_dead_letters(spark):
    dead = {r["offset"]: r for r in I.route_dead_letters(_batch(spark, REJECTED_BY_CONTRACT)).collect()}
    assert sorted(dead) == list(range(len(REJECTED_BY_CONTRACT)))
    for offset, (_, value) in enumerate(REJECTED_BY_CONTRACT):
        row = dead[offset]
        assert row["failure_reason"].startswith("schema_validation:"), row
        if isinstance(value, dict):
            assert row["event_id"] == value.get("event_id")
            assert json.loads(row["payload"]) == value
        else:
            assert row["event_id"] is None
            assert json.loads(row["payload"]) == {"raw": value}
        assert row["event_timestamp"] == ts("2025-10-25T10:00:00Z")


def test_valid_odd_events_are_accepted(spark):
    batch = _batch(spark, ACCEPTED)
    assert I.route_dead_letters(batch).count() == 0
    envelopes = {r["offset"]: r for r in I.bronze_envelope(batch).collect()}
    assert len(envelopes) == len(ACCEPTED)
    assert envelopes[5]["event_id"] == EVENT_ID
    assert envelopes[6]["event_timestamp"] == dt.datetime(2025, 10, 25, 9, 59)
    assert envelopes[8]["schema_version"] == "1.0"
    assert envelopes[0]["source_service"] == "orders_service"
    assert envelopes[0]["ingestion_date"] == dt.date(2025, 10, 25)
    assert json.loads(envelopes[0]["payload"]) == ACCEPTED[0][1]


def test_undecodable_values_and_bad_times_are_unexpected_errors(spark):
    dead = {r["offset"]: r for r in I.route_dead_letters(_batch(spark, UNEXPECTED)).collect()}
    assert sorted(dead) == list(range(len(UNEXPECTED)))
    for row in dead.values():
        assert row["failure_reason"].startswith("unexpected_error:")
        assert row["event_id"] is None
        assert "raw" in json.loads(row["payload"])


def test_decode_flags(spark):
    rows = {r["offset"]: r for r in I.decode_messages(_batch(spark, [
        ("orders_events", ORDER), ("orders_events", "[1]"), ("orders_events", "null"),
        ("orders_events", "  {\"a\": 1}  "), ("orders_events", ""), ("orders_events", None),
        ("orders_events", b"\xff\xfe"), ("orders_events", "{bad"),
    ])).collect()}
    assert [(rows[i]["decoded"], rows[i]["is_object"]) for i in range(8)] == [
        (True, True), (True, False), (True, False), (True, True),
        (False, False), (False, False), (False, False), (False, False),
    ]


def test_every_message_lands_in_exactly_one_output(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    accepted = I.bronze_envelope(messages).select(*I.MESSAGE_KEY)
    rejected = I.route_dead_letters(messages).select(*I.MESSAGE_KEY)
    events = I.distinct_messages(I.event_messages(messages)).select(*I.MESSAGE_KEY)
    assert accepted.intersect(rejected).count() == 0
    assert accepted.union(rejected).distinct().count() == events.count()
    assert accepted.count() + rejected.count() == events.count()


# --- an independent, row-at-a-time check of the same rules, for comparison ------------------------

UUID_RE = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
INSTANT_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def _instant_ok(text):
    if not isinstance(text, str) or not INSTANT_RE.match(text):
        return False
    try:
        dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return True
    except ValueError:
        return False


def _date_ok(text):
    try:
        dt.date.fromisoformat(text)
        return bool(re.match(r"^\d{4}-\d{2}-\d{2}$", text))
    except (ValueError, TypeError):
        return False


def _is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    return isinstance(v, float) and math.isfinite(v) and v == int(v)


def _errors(topic, obj):
    errors = []
    for f in CONTRACTS[topic]:
        if f.name not in obj:
            if f.required:
                errors.append(f.name)
            continue
        v = obj[f.name]
        if v is None:
            if not f.nullable:
                errors.append(f.name)
            continue
        if f.type == "string":
            ok = isinstance(v, str)
        elif f.type == "boolean":
            ok = isinstance(v, bool)
        elif f.type == "integer":
            ok = _is_int(v) and -2**31 <= v <= 2**31 - 1
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if ok and f.enum is not None:
            ok = v in f.enum
        if ok and f.minimum is not None:
            ok = v >= f.minimum
        if ok and f.fmt == "money":
            ok = abs(round(v, 2)) < 1e10
        if ok and f.fmt == "uuid":
            ok = bool(UUID_RE.match(v))
        if ok and f.fmt == "date-time" and v != "":
            ok = _instant_ok(v)
        if ok and f.fmt == "date" and v != "":
            ok = _date_ok(v)
        if not ok:
            errors.append(f.name)
    return errors


def _python_outcome(topic, value):
    if value is None or len(value) == 0:
        return "unexpected_error"
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "unexpected_error"
    if not isinstance(obj, dict) or _errors(topic, obj):
        return "schema_validation"
    if not _instant_ok(obj["event_timestamp"]):
        return "unexpected_error"
    return "accepted"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_outcomes_match_a_row_by_row_check(spark, data_dir, scale):
    messages = read_table(spark, f"{data_dir}/{scale}", "topic_messages")
    events = I.distinct_messages(I.event_messages(messages)).collect()
    expected = {(r["topic"], r["partition"], r["offset"]): _python_outcome(r["topic"], r["value"]) for r in events}
    got = {k: "accepted" for k in map(tuple, I.bronze_envelope(messages).select(*I.MESSAGE_KEY).collect())}
    for r in I.route_dead_letters(messages).collect():
        got[(r["topic"], r["partition"], r["offset"])] = r["failure_reason"].split(":", 1)[0]
    differing = {k: (expected[k], got.get(k)) for k in expected if expected[k] != got.get(k)}
    assert not differing, list(differing.items())[:5]


def test_validation_flags_match_the_row_by_row_check(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    valid = {(r["topic"], r["partition"], r["offset"]): r["valid"]
             for r in I.validate_event_contracts(messages).collect()}
    for r in I.distinct_messages(I.event_messages(messages)).collect():
        try:
            obj = json.loads(r["value"].decode("utf-8"))
        except (AttributeError, UnicodeDecodeError, ValueError):
            continue
        if isinstance(obj, dict):
            key = (r["topic"], r["partition"], r["offset"])
            assert valid[key] == (not _errors(r["topic"], obj)), (key, obj)


def test_event_ids_are_lower_cased_uuids(spark, sf001):
    rows = I.bronze_envelope(read_table(spark, sf001, "topic_messages")).select("event_id").collect()
    for r in rows:
        assert r["event_id"] == str(uuid.UUID(r["event_id"])).lower() or UUID_RE.match(r["event_id"])
        assert r["event_id"] == r["event_id"].lower()


def test_every_broken_rule_is_counted(spark):
    # Made-up payment: the amount is below its minimum and out of range, and the currency is unknown.
    bad = _with(PAYMENT, amount=-1e10, currency="GBP")
    rows = I.validate_event_contracts(_batch(spark, [("payments_events", bad), ("payments_events", PAYMENT)])).collect()
    counts = {r["offset"]: (r["valid"], r["n_errors"]) for r in rows}
    assert counts == {0: (False, 3), 1: (True, 0)}
