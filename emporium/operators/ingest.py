"""From raw broker messages to bronze rows and dead letters.

One pass over the messages decodes the bytes, checks the topic contract and
reads the event time; every message of the six event topics then lands in
exactly one of two outputs: an accepted bronze row or a dead letter.  The
same functions serve batch jobs and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.times import parse_instant
from emporium.operators.contracts import EVENT_TOPICS, with_contract_errors

MESSAGE_KEY = ["topic", "partition", "offset"]
DEAD_LETTER_TOPIC = "dlq_events"
DEFAULT_SCHEMA_VERSION = "1.0"

SCHEMA_VALIDATION = "schema_validation"
UNEXPECTED_ERROR = "unexpected_error"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message: exact replays share (topic, partition, offset)."""
    return messages.dropDuplicates(MESSAGE_KEY)


def event_messages(messages: DataFrame) -> DataFrame:
    """Messages of the six event topics (the dead-letter topic is not ingested)."""
    return messages.where(F.col("topic").isin(*EVENT_TOPICS))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``text``, ``json`` (variant), ``decoded`` and ``is_object``.

    ``decoded`` is true when the value is present, valid UTF-8 and one JSON
    value; an empty value is not decoded.
    """
    text = F.col("value").cast("string")
    utf8_ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    parsed = F.when(utf8_ok, J.parse(text))
    return (
        messages.withColumn("text", text)
        .withColumn("utf8_ok", utf8_ok)
        .withColumn("json", parsed)
        .withColumn("decoded", F.col("json").isNotNull())
        .withColumn("is_object", F.col("decoded") & J.is_object(F.col("json")))
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Per distinct event message: whether it decodes, and whether its root is an object."""
    decoded = decode(distinct_messages(event_messages(messages)))
    return decoded.select(*MESSAGE_KEY, "decoded", "is_object")


def _decode_failure(row_value: Column, utf8_ok: Column) -> Column:
    return (
        F.when(row_value.isNull(), F.lit(f"{UNEXPECTED_ERROR}:value is null"))
        .when(F.length(row_value) == 0, F.lit(f"{UNEXPECTED_ERROR}:value is empty"))
        .when(~utf8_ok, F.lit(f"{UNEXPECTED_ERROR}:value is not utf-8"))
        .otherwise(F.lit(f"{UNEXPECTED_ERROR}:value is not json"))
    )


def classify(messages: DataFrame) -> DataFrame:
    """Decode, check contracts and read event times of event messages.

    Adds ``contract_errors``, ``event_time_text``, ``event_ts`` and
    ``failure_reason`` (NULL for accepted messages).  Messages are not
    deduplicated here: replays carry identical content, and the consumers
    either deduplicate or are insensitive to exact copies.

    Consumers should not filter on ``failure_reason`` directly above this
    projection: the optimizer would push the predicate below it and inline
    the whole check into the filter.  Filter after an aggregation (such as
    the per-message deduplication) or above a cached result instead.
    """
    decoded = decode(event_messages(messages))
    checked = with_contract_errors(decoded)
    time_text = J.text(F.col("json"), "event_timestamp")
    checked = checked.withColumn("event_time_text", F.when(F.col("is_object"), time_text))
    checked = checked.withColumn("event_ts", parse_instant(F.col("event_time_text")))
    reason = (
        F.when(~F.col("decoded"), _decode_failure(F.col("value"), F.col("utf8_ok")))
        .when(F.size("contract_errors") > 0,
              F.concat(F.lit(f"{SCHEMA_VALIDATION}:"), F.element_at("contract_errors", 1)))
        .when(F.col("event_ts").isNull(),
              F.lit(f"{UNEXPECTED_ERROR}:event_timestamp is not an ISO-8601 timestamp"))
    )
    return checked.withColumn("failure_reason", reason)


def validate_event_contracts(messages: DataFrame) -> DataFrame:
    """Per distinct message whose value is a JSON object: valid flag and number of broken rules."""
    checked = with_contract_errors(decode(event_messages(messages)))
    rows = checked.select(*MESSAGE_KEY, "is_object", F.col("contract_error_count").alias("n_errors"))
    return distinct_messages(rows).where("is_object").select(
        *MESSAGE_KEY, (F.col("n_errors") == 0).alias("valid"), "n_errors"
    )


def normalize_event_timestamps(messages: DataFrame) -> DataFrame:
    """Per distinct contract-valid message: event time text and the UTC instant it names."""
    classified = classify(messages).select(
        *MESSAGE_KEY,
        (F.col("decoded") & (F.size("contract_errors") == 0)).alias("_valid"),
        "event_time_text",
        "event_ts",
    )
    return distinct_messages(classified).where("_valid").select(
        *MESSAGE_KEY, "event_time_text", "event_ts", F.col("event_ts").isNotNull().alias("ok")
    )


def envelope_columns() -> list[Column]:
    """Bronze envelope columns of a classified message (see :func:`envelope`)."""
    v = F.col("json")
    return [
        F.lower(J.text(v, "event_id")).alias("event_id"),
        F.col("topic").alias("topic_name"),
        F.col("event_ts").alias("event_timestamp"),
        F.to_date("arrival_ts").alias("ingestion_date"),
        F.col("text").alias("payload"),
        F.coalesce(J.text(v, "schema_version"), F.lit(DEFAULT_SCHEMA_VERSION)).alias("schema_version"),
        F.replace(F.col("topic"), F.lit("_events"), F.lit("_service")).alias("source_service"),
        F.col("arrival_ts").alias("ingestion_ts"),
    ]


def envelope(accepted: DataFrame) -> DataFrame:
    """Bronze envelope of accepted messages (keeps the message key columns).

    The event id is lower-cased, the ingestion time is the arrival time and
    its UTC date partitions bronze; the schema version defaults to ``1.0``
    and the source service is named after the topic.
    """
    return accepted.select(*MESSAGE_KEY, *envelope_columns())


def bronze_envelope(messages: DataFrame) -> DataFrame:
    """Envelope of every distinct accepted message (one row per delivery)."""
    rows = classify(messages).select(*MESSAGE_KEY, *envelope_columns(), "failure_reason")
    return distinct_messages(rows).where(F.col("failure_reason").isNull()).drop("failure_reason")


def dead_letter_columns() -> list[Column]:
    """Dead-letter columns of a classified message (see :func:`dead_letters`)."""
    failed = F.col("failure_reason").isNotNull()
    is_contract_failure = F.col("failure_reason").startswith(f"{SCHEMA_VALIDATION}:")
    object_failure = is_contract_failure & F.col("is_object")
    v = F.col("json")
    event_id = F.when(
        object_failure & (F.schema_of_variant(J.member(v, "event_id")) == "STRING"), J.text(v, "event_id")
    )
    # Accepted messages carry no payload here, so a shuffle of all messages stays narrow.
    payload = F.when(object_failure, F.to_json(v)).when(failed, J.raw_wrapper(F.col("text")))
    return [
        event_id.alias("event_id"),
        F.col("arrival_ts").alias("event_timestamp"),
        F.col("topic").alias("source_topic"),
        F.col("failure_reason"),
        payload.alias("payload"),
    ]


def dead_letters(classified: DataFrame) -> DataFrame:
    """Dead-letter rows of rejected messages.

    The failure time is the arrival time.  Contract failures of JSON objects
    keep the object and its event id text; everything else carries
    ``{"raw": <value text>}`` and no event id.
    """
    return classified.where(F.col("failure_reason").isNotNull()).select(*MESSAGE_KEY, *dead_letter_columns())


def route_dead_letters(messages: DataFrame) -> DataFrame:
    """Dead letters of every distinct message of the six event topics."""
    rows = classify(messages).select(*MESSAGE_KEY, *dead_letter_columns())
    return distinct_messages(rows).where(F.col("failure_reason").isNotNull())


def route(messages: DataFrame) -> DataFrame:
    """Every event message with its outcome: ``failure_reason`` plus an ``envelope`` struct
    (meaningful when accepted) and a ``dead_letter`` struct (meaningful when rejected).

    This is the narrow, fully computed form to cache when both outputs are
    written: the parsed JSON itself is not kept.
    """
    classified = classify(messages)
    return classified.select(
        *MESSAGE_KEY,
        "failure_reason",
        F.struct(*envelope_columns()).alias("envelope"),
        F.struct(*dead_letter_columns()).alias("dead_letter"),
    )


def split_messages(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze deliveries, dead letters) of a :func:`route` result; cache ``routed`` first.

    Accepted deliveries are not deduplicated: the bronze merge is insensitive
    to exact copies.  Dead letters are one row per distinct message.
    """
    accepted = routed.where(F.col("failure_reason").isNull()).select(*MESSAGE_KEY, "envelope.*")
    rejected = routed.where(F.col("failure_reason").isNotNull()).select(*MESSAGE_KEY, "dead_letter.*")
    return accepted, distinct_messages(rejected)
