"""Readers of raw broker messages, in batch and as a stream.

A message is ``(topic, key, value, partition, offset, arrival_ts)``.  The
broker is read with Spark's Kafka source (one checkpoint, and so one progress
record, per query); a folder of Parquet message files with the same columns
serves offline runs and tests through the file source.  Both are read with a
declared schema, never inferred.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.ingest import MESSAGE_KEY
from emporium.sources.tables import MESSAGE_SCHEMA


def read_topic_messages(messages: DataFrame, topics: Sequence[str], start: str = "earliest",
                        seen: DataFrame | None = None) -> DataFrame:
    """Distinct messages of ``topics`` from the earliest or latest position.

    ``seen`` holds the messages a consumer has already processed (its own
    progress); from ``earliest`` everything not yet seen is returned.  From
    ``latest`` a first read returns nothing: only messages that arrive after
    the consumer starts are new to it.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    chosen = messages.where(F.col("topic").isin(*topics))
    if start == "latest" and seen is None:
        return chosen.limit(0).select(*MESSAGE_SCHEMA.fieldNames())
    if seen is not None:
        chosen = chosen.join(seen.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_anti")
    return chosen.dropDuplicates(MESSAGE_KEY).select(*MESSAGE_SCHEMA.fieldNames())


def stream_message_files(spark: SparkSession, path: str, topics: Sequence[str] | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of message files (Parquet) with the declared message schema.

    ``path`` is a folder that receives message files; a single local file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    stream = reader.load(path)
    if topics:
        stream = stream.where(F.col("topic").isin(*topics))
    return stream


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 start: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A stream of broker messages in the message shape (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", start)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "topic", "key", "value", "partition", "offset", F.col("timestamp").alias("arrival_ts")
    )


def encode_messages(rows: DataFrame, topic: str, key_col: str = "event_id") -> DataFrame:
    """Rows as keyed JSON messages: nulls kept, times as ISO-8601 UTC text with microseconds."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    return rows.select(
        F.lit(topic).alias("topic"),
        F.col(key_col).cast("string").alias("key"),
        F.to_json(F.struct(*rows.columns), options).alias("value"),
    )


def publish_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Write ``(topic, key, value)`` rows to the broker (needs the Kafka connector)."""
    (messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
