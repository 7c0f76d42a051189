"""Bronze landing as a stream: decode, validate, envelope, dead letters, merge.

Each micro-batch classifies its messages once (cached for the two outputs),
reduces accepted deliveries to one partial bronze row per key and writes the
batch's dead letters; both go to per-batch folders.  The bronze table is the
stored bronze merged with every partial row, which equals landing all
messages at once.  Lateness never drops a message: there is no event-time
watermark on ingest, and late events are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators import bronze as B
from emporium.operators import ingest as I
from emporium.operators.deadletters import encode_dead_letter_messages
from emporium.sources.store import TableStore
from emporium.streaming.runner import compact_partials, read_batches, read_partials, run_to_completion, write_batch

PARTIALS = "bronze_partials"
DEAD_LETTERS = "dead_letters"
DEAD_LETTER_MESSAGES = "dead_letter_messages"
LATE_FLAGS = "late_flags"


def process_batch(batch: DataFrame, batch_id: int, sink: str, late_after_seconds: int = B.LATE_AFTER_SECONDS
                  ) -> None:
    """Land one micro-batch: partial bronze rows, dead letters and late-event flags."""
    classified = I.route(batch).persist()
    try:
        accepted, rejected = I.split_messages(classified)
        write_batch(B.combine(B.deliveries(accepted)), sink, PARTIALS, batch_id)
        write_batch(rejected, sink, DEAD_LETTERS, batch_id)
        write_batch(encode_dead_letter_messages(rejected), sink, DEAD_LETTER_MESSAGES, batch_id)
        late = (F.unix_micros("ingestion_ts") - F.unix_micros("event_timestamp")) > late_after_seconds * 1_000_000
        flags = I.distinct_messages(accepted.select(*I.MESSAGE_KEY, "topic_name", late.alias("is_late")))
        write_batch(flags, sink, LATE_FLAGS, batch_id)
    finally:
        classified.unpersist()


def ingest_stream(messages: DataFrame, sink: str, checkpoint: str) -> None:
    """Run the landing over a message stream until all available input is processed."""
    run_to_completion(messages, lambda df, batch_id: process_batch(df, batch_id, sink), checkpoint)


def _partial_schema(spark: SparkSession) -> StructType:
    order = "struct<stored_first:int,arrival_ts:timestamp,partition:int,offset:bigint>"
    return StructType.fromDDL(
        f"event_id string, ingestion_date date, "
        f"first struct<order:{order},topic_name:string,source_service:string,ingestion_ts:timestamp,"
        f"created_at:timestamp>, "
        f"last struct<order:{order},payload:string,event_timestamp:timestamp,schema_version:string,"
        f"updated_at:timestamp>"
    )


def landed_bronze(spark: SparkSession, stored_bronze: DataFrame, sink: str, store: TableStore | None = None
                  ) -> DataFrame:
    """The bronze table: the bronze stored before the stream began merged with every landed batch.

    With a ``store`` the batches up to the last compaction are read combined.
    """
    parts = read_partials(spark, sink, PARTIALS, _partial_schema(spark), store)
    days = parts.select("ingestion_date").distinct()
    touched = stored_bronze.join(F.broadcast(days), "ingestion_date", "left_semi")
    untouched = stored_bronze.join(F.broadcast(days), "ingestion_date", "left_anti")
    merged = B.finish(B.stored(touched).unionByName(parts.select("event_id", "ingestion_date", "first", "last")))
    return untouched.select(*B.BRONZE_COLUMNS).unionByName(merged.select(*B.BRONZE_COLUMNS))


def compact_bronze(spark: SparkSession, stored_bronze: DataFrame, sink: str, store: TableStore) -> DataFrame:
    """Combine the landed batches in ``store`` and publish the bronze table that they give."""
    compact_partials(spark, sink, PARTIALS, _partial_schema(spark), B.combine, store)
    published = store.publish("events_raw", landed_bronze(spark, stored_bronze, sink, store),
                              partition_by=["ingestion_date", "topic_name"])
    return published.select(*B.BRONZE_COLUMNS)


def landed_dead_letters(spark: SparkSession, sink: str) -> DataFrame:
    """Every dead letter written by the stream, one per source message."""
    schema = StructType.fromDDL(
        "topic string, partition int, offset bigint, event_id string, event_timestamp timestamp, "
        "source_topic string, failure_reason string, payload string"
    )
    return I.distinct_messages(read_batches(spark, sink, DEAD_LETTERS, schema).drop("batch_id"))


def landed_late_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per topic: distinct messages landed by the stream and how many of them arrived late.

    Each batch records a late flag per message, so a message replayed in a
    later batch is still counted once.
    """
    schema = StructType.fromDDL("topic string, partition int, offset bigint, topic_name string, is_late boolean")
    flags = I.distinct_messages(read_batches(spark, sink, LATE_FLAGS, schema).drop("batch_id"))
    return flags.groupBy("topic_name").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(F.col("is_late"), 1)).alias("late_events"))
