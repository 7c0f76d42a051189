"""Dead-letter encoding and counts, topic reads and revenue after landing, checked independently."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

from emporium.operators import deadletters as D
from emporium.operators import ingest as I
from emporium.plans import jobs
from emporium.plans.oracle import DAILY_REVENUE
from emporium.sources.tables import read_table
from oracle_compare import compare


def test_encoded_dead_letters_round_trip(spark, sf001):
    dead = {(r["topic"], r["partition"], r["offset"]): r
            for r in I.route_dead_letters(read_table(spark, sf001, "topic_messages")).collect()}
    encoded = D.encode_dead_letter_messages(I.route_dead_letters(read_table(spark, sf001, "topic_messages")))
    rows = encoded.collect()
    assert len(rows) == len(dead)
    for r in rows:
        source = dead[(r["source_topic"], r["source_partition"], r["source_offset"])]
        value = json.loads(r["value"])
        assert set(value) == {"event_id", "event_timestamp", "source_topic", "failure_reason", "payload"}
        assert r["topic"] == "dlq_events" and r["key"] == source["event_id"] == value["event_id"]
        assert value["event_timestamp"] == source["event_timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%fZ")
        assert value["failure_reason"] == source["failure_reason"]
        assert value["payload"] == json.loads(source["payload"])


def _stored_dead_letters(messages):
    out = []
    seen = set()
    for r in messages:
        key = (r["topic"], r["partition"], r["offset"])
        if r["topic"] != "dlq_events" or key in seen:
            continue
        seen.add(key)
        try:
            obj = json.loads(r["value"].decode("utf-8"))
            when = dt.datetime.fromisoformat(obj["event_timestamp"].replace("Z", "+00:00"))
        except (AttributeError, ValueError, KeyError, TypeError):
            continue
        out.append((obj.get("source_topic"), when.astimezone(dt.timezone.utc).date(),
                    obj.get("failure_reason", "").split(":", 1)[0]))
    return out


def test_dead_letter_counts_match_a_row_by_row_count(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    routed = [(r["source_topic"], r["event_timestamp"].date(), r["failure_reason"].split(":", 1)[0])
              for r in I.route_dead_letters(messages).collect()]
    expected = Counter(routed + _stored_dead_letters(messages.collect()))
    got = {(r["source_topic"], r["failure_date"], r["failure_kind"]): r["dead_letters"]
           for r in jobs.dead_letter_reason_counts(spark, sf001).collect()}
    assert got == dict(expected)
    day = dt.date(2025, 10, 31)
    failed = jobs.kpi_failed_events(spark, sf001).first()
    assert failed["metric_value"] == sum(n for (_, d, _), n in expected.items() if d == day)


def test_topic_reads(spark, sf001):
    messages = read_table(spark, sf001, "topic_messages")
    chosen = jobs.read_topic_messages(spark, sf001)
    expected = messages.where("topic in ('orders_events', 'payments_events')").select(
        *I.MESSAGE_KEY).distinct().count()
    assert chosen.count() == expected
    assert chosen.select(*I.MESSAGE_KEY).distinct().count() == expected
    assert jobs.read_topic_messages(spark, sf001, start="latest").count() == 0


def test_revenue_after_landing_matches_reference_sql_on_the_landed_bronze(spark, sf001, tmp_path):
    revenue = jobs.daily_revenue_from_messages(spark, sf001)
    bronze = jobs.ingest_messages_to_bronze(spark, sf001)
    path = str(tmp_path / "landed")
    bronze.write.parquet(path)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW events_raw AS SELECT * FROM read_parquet('{path}/*.parquet')")
    ok, message = compare(revenue, con, DAILY_REVENUE)
    assert ok, message
    assert bronze.count() > read_table(spark, sf001, "events_raw").count()
