"""Builders of small made-up inputs for the tests."""

from __future__ import annotations

import datetime as dt
import json

from emporium.sources.tables import MESSAGE_SCHEMA, schema_of

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A naive UTC datetime from ISO text (the session zone is UTC)."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return value


def message(topic, value, offset, arrival="2025-10-25T10:00:00Z", partition=0, key=None):
    """One raw message; ``value`` may be a dict (encoded as JSON), text, bytes or None."""
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return (topic, key.encode() if isinstance(key, str) else key, value, partition, offset, ts(arrival))


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def bronze_row(topic, payload: dict, ingestion="2025-10-20T10:00:00Z", event_id=None):
    """One bronze row for a made-up payload."""
    event_id = event_id or payload["event_id"]
    event_time = ts(payload["event_timestamp"])
    arrived = ts(ingestion)
    return (event_id, topic, event_time, arrived.date(), json.dumps(payload), "1.0",
            topic.replace("_events", "_service"), arrived, arrived, arrived)


def bronze_df(spark, rows):
    return spark.createDataFrame(rows, schema_of("events_raw"))
