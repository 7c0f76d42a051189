"""Streams equal their batch form for any batch size and after a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporium.operators import alerts as A
from emporium.operators import bronze as B
from emporium.operators import ingest as I
from emporium.operators import metrics as X
from emporium.sources.messages import stream_message_files
from emporium.sources.store import TableStore
from emporium.sources.tables import read_table, table_path
from emporium.streaming import alerts as SA
from emporium.streaming import ingest as SI
from emporium.streaming import metrics as SM
from emporium.streaming.runner import compact_partials, write_batch
from helpers import message, messages_df


def _split_messages(root: str, folder: str, parts: int) -> list[str]:
    """Write the stored messages as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(table_path(root, "topic_messages")).sort_by("arrival_ts")
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def batch_bronze(spark, sf0001):
    messages = read_table(spark, sf0001, "topic_messages")
    return _rows(B.merge_into_bronze(read_table(spark, sf0001, "events_raw"), I.bronze_envelope(messages)),
                 B.BRONZE_COLUMNS)


def test_bronze_stream_in_small_batches_with_a_restart(spark, sf0001, tmp_path, batch_bronze):
    staged = str(tmp_path / "incoming")
    paths = _split_messages(sf0001, str(tmp_path / "all"), 4)
    os.makedirs(staged)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for path in paths[:2]:
        os.link(path, os.path.join(staged, os.path.basename(path)))
    SI.ingest_stream(stream_message_files(spark, staged, max_files_per_trigger=1), sink, checkpoint)
    for path in paths[2:]:
        os.link(path, os.path.join(staged, os.path.basename(path)))
    SI.ingest_stream(stream_message_files(spark, staged, max_files_per_trigger=1), sink, checkpoint)
    # A retried batch rewrites its own output: run batch 1 again by hand.
    SI.process_batch(spark.read.parquet(paths[1]), 1, sink)
    landed = SI.landed_bronze(spark, read_table(spark, sf0001, "events_raw"), sink)
    assert _rows(landed, B.BRONZE_COLUMNS) == batch_bronze
    dead = SI.landed_dead_letters(spark, sink)
    expected = I.route_dead_letters(read_table(spark, sf0001, "topic_messages"))
    cols = [*I.MESSAGE_KEY, "failure_reason"]
    assert _rows(dead, cols) == _rows(expected, cols)


def test_fraud_alert_stream_equals_batch(spark, sf0001, tmp_path):
    paths = _split_messages(sf0001, str(tmp_path / "in"), 3)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    stream = stream_message_files(spark, str(tmp_path / "in"), ["payments_events"], max_files_per_trigger=1)
    SA.fraud_alert_stream(stream, sink, checkpoint)
    stored = read_table(spark, sf0001, "fraud_alerts")
    streamed = SA.fraud_alert_table(spark, stored, sink)
    batch = A.fraud_alerts(stored, read_table(spark, sf0001, "topic_messages"))
    assert _rows(streamed, A.FRAUD_COLUMNS) == _rows(batch, A.FRAUD_COLUMNS)
    assert len(paths) == 3


def test_low_stock_stream_equals_batch(spark, sf0001, tmp_path):
    _split_messages(sf0001, str(tmp_path / "in"), 2)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    stream = stream_message_files(spark, str(tmp_path / "in"), ["inventory_events"], max_files_per_trigger=1)
    SA.low_stock_alert_stream(stream, sink, checkpoint)
    stored = read_table(spark, sf0001, "inventory_alerts")
    streamed = SA.low_stock_alert_table(spark, stored, sink)
    batch = A.low_stock_alerts(stored, read_table(spark, sf0001, "topic_messages"))
    assert _rows(streamed, A.STOCK_COLUMNS) == _rows(batch, A.STOCK_COLUMNS)


def test_minute_counts_stream_with_restart_equals_batch(spark, sf0001, tmp_path):
    paths = _split_messages(sf0001, str(tmp_path / "all"), 3)
    staged = tmp_path / "incoming"
    staged.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    os.link(paths[0], staged / os.path.basename(paths[0]))
    SM.minute_stream(stream_message_files(spark, str(staged)), sink, checkpoint)
    for path in paths[1:]:
        os.link(path, staged / os.path.basename(path))
    SM.minute_stream(stream_message_files(spark, str(staged), max_files_per_trigger=1), sink, checkpoint)
    streamed = SM.counted_minutes(spark, sink)
    batch = X.events_per_minute(read_table(spark, sf0001, "topic_messages"))
    assert _rows(streamed, ["minute_start", "events"]) == _rows(batch, ["minute_start", "events"])


def test_seen_offsets_are_kept_as_ranges(spark, tmp_path):
    # made-up messages: a gap, a replay across batches, and a run that the second batch completes
    seen = lambda offsets, minute: [message("orders_events", "{}", o, f"2025-10-25T10:{minute:02}:30Z") for o in offsets]
    sink, store = str(tmp_path / "sink"), TableStore(spark, str(tmp_path / "tables"))
    batches = [seen([1, 2, 3, 7, 7], 0) + seen([8], 2), seen([2, 3, 4, 5, 6], 0) + seen([12], 2), seen([3, 9], 0)]
    for i, rows in enumerate(batches):
        write_batch(SM.offset_ranges(messages_df(spark, rows)), sink, SM.RANGES, i)
        if i == 1:
            compact_partials(spark, sink, SM.RANGES, SM.RANGE_SCHEMA, SM.united, store)
            kept = sorted((r.minute_start.minute, r.first, r.last) for r in store.read(SM.RANGES).collect())
            assert kept == [(0, 1, 7), (2, 8, 8), (2, 12, 12)]
    for place in (None, store):
        counts = SM.counted_minutes(spark, sink, place).orderBy("minute_start").collect()
        assert [r.events for r in counts] == [8, 0, 2]


def test_metrics_logger_resumes_without_repeating_minutes(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    from emporium.plans import jobs

    sink = str(tmp_path / "logger")
    first = jobs.metrics_logger_job(spark, sf0001, sink=sink)
    rows = first.collect()
    minutes = {r["metric_timestamp"] for r in rows}
    assert len(rows) == 4 * len(minutes)
    assert {r["metric_name"] for r in rows} == {
        "events_processed_per_minute", "lag_monitoring_simulation", "failed_events", "total_revenue"}
    series = read_table(spark, sf0001, "pipeline_metrics")
    top = series.agg(F.max("metric_id")).first()[0]
    again = jobs.metrics_logger_job(spark, sf0001, sink=sink)
    assert again.count() == 0
    per_minute = {r["minute_start"]: r["events"] for r in X.events_per_minute(
        read_table(spark, sf0001, "topic_messages")).collect()}
    logged = {r["metric_timestamp"]: r["metric_value"] for r in rows
              if r["metric_name"] == "events_processed_per_minute"}
    assert logged == {m: n for m, n in per_minute.items()}
    assert top is not None


def test_compaction_then_more_batches_equals_batch(spark, sf0001, tmp_path, batch_bronze):
    from emporium.sources.store import TableStore

    paths = _split_messages(sf0001, str(tmp_path / "all"), 4)
    staged = tmp_path / "incoming"
    staged.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    store = TableStore(spark, str(tmp_path / "tables"))
    stored = read_table(spark, sf0001, "events_raw")
    for path in paths[:2]:
        os.link(path, staged / os.path.basename(path))
    SI.ingest_stream(stream_message_files(spark, str(staged), max_files_per_trigger=1), sink, checkpoint)
    SI.compact_bronze(spark, stored, sink, store)
    for path in paths[2:]:
        os.link(path, staged / os.path.basename(path))
    SI.ingest_stream(stream_message_files(spark, str(staged), max_files_per_trigger=1), sink, checkpoint)
    assert _rows(SI.landed_bronze(spark, stored, sink, store), B.BRONZE_COLUMNS) == batch_bronze
    SI.compact_bronze(spark, stored, sink, store)
    assert _rows(SI.landed_bronze(spark, stored, sink, store), B.BRONZE_COLUMNS) == batch_bronze


def test_stream_counts_late_events_without_dropping_them(spark, sf0001, tmp_path):
    _split_messages(sf0001, str(tmp_path / "in"), 2)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    SI.ingest_stream(stream_message_files(spark, str(tmp_path / "in"), max_files_per_trigger=1), sink, checkpoint)
    envelopes = I.bronze_envelope(read_table(spark, sf0001, "topic_messages"))
    late = (envelopes.ingestion_ts.cast("double") - envelopes.event_timestamp.cast("double")) > 1800
    expected = {r["topic_name"]: (r["n"], r["late"]) for r in envelopes.groupBy("topic_name").agg(
        F.count("*").alias("n"), F.count(F.when(late, 1)).alias("late")).collect()}
    got = {r["topic_name"]: (r["events"], r["late_events"]) for r in SI.landed_late_counts(spark, sink).collect()}
    assert got == expected
