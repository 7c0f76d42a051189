"""Message readers and encoders, and the versioned table store."""

from __future__ import annotations

import datetime as dt
import json

from emporium.operators import ingest as I
from emporium.sources import messages as msg
from emporium.sources.store import TableStore
from emporium.sources.tables import read_table


def test_encoded_rows_keep_nulls_and_microseconds(spark):
    rows = spark.createDataFrame([("e1", None, dt.datetime(2025, 10, 25, 1, 2, 3, 456789))],
                                 "event_id string, note string, at timestamp")
    (message,) = msg.encode_messages(rows, "some_topic").collect()
    assert message["topic"] == "some_topic" and message["key"] == "e1"
    assert json.loads(message["value"]) == {"event_id": "e1", "note": None, "at": "2025-10-25T01:02:03.456789Z"}


def test_a_consumer_reads_only_what_it_has_not_seen(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    topics = ("payments_events",)
    first = msg.read_topic_messages(messages, topics)
    seen = first.limit(100)
    rest = msg.read_topic_messages(messages, topics, seen=seen)
    assert rest.count() == first.count() - 100
    assert rest.join(seen, I.MESSAGE_KEY, "left_semi").count() == 0


def test_store_resolves_the_latest_committed_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.publish("t", spark.range(3))
    store.publish("t", spark.range(5))
    again = TableStore(spark, str(tmp_path / "tables"))
    assert again.read("t").count() == 5
    assert again.row_counts == {} and store.row_counts["t"] == 5
    assert not again.exists("missing")
