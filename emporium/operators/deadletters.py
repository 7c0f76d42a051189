"""The dead-letter topic: outbound encoding, inbound reading and monitoring counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.times import parse_instant
from emporium.operators.ingest import DEAD_LETTER_TOPIC, MESSAGE_KEY

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def encode_dead_letter_messages(dead_letters: DataFrame) -> DataFrame:
    """Dead letters as keyed JSON messages for the dead-letter topic.

    The value holds exactly ``event_id`` (JSON null when missing),
    ``event_timestamp`` (UTC, microseconds, ``Z``), ``source_topic``,
    ``failure_reason`` and ``payload`` embedded as a JSON object.
    """
    value = F.to_json(
        F.struct(
            F.col("event_id"),
            F.date_format("event_timestamp", TIME_FORMAT).alias("event_timestamp"),
            F.col("source_topic"),
            F.col("failure_reason"),
            J.parse(F.col("payload")).alias("payload"),
        ),
        {"ignoreNullFields": "false"},
    )
    return dead_letters.select(
        F.col("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.lit(DEAD_LETTER_TOPIC).alias("topic"),
        F.col("event_id").alias("key"),
        value.alias("value"),
    )


def stored_dead_letters(messages: DataFrame) -> DataFrame:
    """Dead letters already on the dead-letter topic, one per distinct message.

    Only JSON objects with a readable ``event_timestamp`` (their failure
    time) count.
    """
    dlq = messages.where(F.col("topic") == DEAD_LETTER_TOPIC).dropDuplicates(MESSAGE_KEY)
    v = J.parse(F.col("value").cast("string"))
    parsed = dlq.select(*MESSAGE_KEY, v.alias("_v")).where(J.is_object(F.col("_v")))
    failed_at = parse_instant(J.text(F.col("_v"), "event_timestamp"))
    return parsed.select(
        *MESSAGE_KEY,
        J.text(F.col("_v"), "event_id").alias("event_id"),
        failed_at.alias("event_timestamp"),
        J.text(F.col("_v"), "source_topic").alias("source_topic"),
        J.text(F.col("_v"), "failure_reason").alias("failure_reason"),
    ).where(F.col("event_timestamp").isNotNull())


def all_dead_letters(routed: DataFrame, messages: DataFrame) -> DataFrame:
    """Newly routed dead letters plus the ones already on the dead-letter topic."""
    cols = [*MESSAGE_KEY, "event_id", "event_timestamp", "source_topic", "failure_reason"]
    return routed.select(*cols).unionByName(stored_dead_letters(messages).select(*cols))


def dead_letter_reason_counts(dead_letters: DataFrame) -> DataFrame:
    """Dead letters per source topic, UTC failure day and failure kind."""
    kind = F.substring_index(F.col("failure_reason"), ":", 1)
    return dead_letters.groupBy(
        "source_topic",
        F.to_date("event_timestamp").alias("failure_date"),
        kind.alias("failure_kind"),
    ).agg(F.count(F.lit(1)).alias("dead_letters"))
