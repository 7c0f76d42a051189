"""Dead letters published to their topic as messages arrive.

The topic's content lies in a folder for each micro-batch.  A batch leaves out what an
earlier one has published, so a message that is delivered again, or a batch that is run
again after a stop, never puts a dead letter on the topic twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emporium.functions import json as J
from emporium.functions.times import parse_instant
from emporium.operators import ingest as I
from emporium.operators.deadletters import encode_dead_letter_messages
from emporium.streaming.runner import read_batches, run_stream, write_batch

TOPIC = I.DEAD_LETTER_TOPIC
ORIGIN = ["origin_topic", "origin_partition", "origin_offset"]
SCHEMA = "origin_topic string, origin_partition int, origin_offset bigint, is_new boolean, key binary, value binary"


def publish_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Publish the dead letters of one micro-batch, beside those that came from the topic itself."""
    new = encode_dead_letter_messages(I.route_dead_letters(batch)).select(
        F.col("source_topic").alias(ORIGIN[0]), F.col("source_partition").alias(ORIGIN[1]),
        F.col("source_offset").alias(ORIGIN[2]), F.lit(True).alias("is_new"),
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    known = batch.where(F.col("topic") == TOPIC).dropDuplicates(I.MESSAGE_KEY).select(
        F.col("topic").alias(ORIGIN[0]), F.col("partition").alias(ORIGIN[1]), F.col("offset").alias(ORIGIN[2]),
        F.lit(False).alias("is_new"), "key", "value")
    earlier = read_batches(batch.sparkSession, sink, TOPIC, StructType.fromDDL(SCHEMA)).where(F.col("batch_id") < batch_id).select(*ORIGIN)
    write_batch(new.unionByName(known).join(earlier, ORIGIN, "left_anti"), sink, TOPIC, batch_id)


def publish_dead_letters(messages: DataFrame, sink: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start publishing; with ``every``, such as ``1 minute``, the stream keeps running and waits for new messages."""
    return run_stream(messages, lambda batch, batch_id: publish_batch(batch, batch_id, sink), checkpoint,
                      available_now=every is None, processing_time=every)


def published_dead_letters(spark: SparkSession, sink: str) -> DataFrame:
    """What the topic holds: the origin and key of each dead letter, and what its value says."""
    v = F.col("v")
    rows = read_batches(spark, sink, TOPIC, StructType.fromDDL(SCHEMA)).withColumn("v", J.parse(F.col("value").try_cast("string")))
    return rows.select(*ORIGIN, "is_new", "key", J.text(v, "source_topic").alias("source_topic"),
                       parse_instant(J.text(v, "event_timestamp")).alias("failure_time"),
                       F.substring_index(J.text(v, "failure_reason"), ":", 1).alias("failure_kind"))
