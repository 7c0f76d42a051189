"""The bronze landing table: merge of deliveries, scans and lateness.

Bronze holds one row per (event_id, ingestion_date).  When an event is
delivered several times on one day, the first delivery fixes ``topic_name``,
``source_service``, ``ingestion_ts`` and ``created_at``; the last one sets
``payload``, ``event_timestamp``, ``schema_version`` and ``updated_at``.
Deliveries are ordered by (arrival_ts, partition, offset); rows already in
bronze come before any new delivery.

The merge is a keyed aggregation (``min``/``max`` of structs that lead with
the ordering key), so Spark combines map-side before the shuffle, exact
replays change nothing, and merging batch by batch equals merging once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.times import seconds_between

BRONZE_KEY = ["event_id", "ingestion_date"]
BRONZE_COLUMNS = [
    "event_id", "topic_name", "event_timestamp", "ingestion_date", "payload",
    "schema_version", "source_service", "ingestion_ts", "created_at", "updated_at",
]
FIRST_COLUMNS = ["topic_name", "source_service", "ingestion_ts", "created_at"]
LAST_COLUMNS = ["payload", "event_timestamp", "schema_version", "updated_at"]

LATE_AFTER_SECONDS = 30 * 60


def deliveries(envelopes: DataFrame) -> DataFrame:
    """Partial bronze rows of new deliveries (see :func:`combine`)."""
    order = F.struct(
        F.lit(1).alias("stored_first"),
        F.col("ingestion_ts").alias("arrival_ts"),
        F.col("partition"),
        F.col("offset"),
    )
    first = F.struct(order.alias("order"), *[
        F.col("ingestion_ts").alias("created_at") if c == "created_at" else F.col(c) for c in FIRST_COLUMNS
    ])
    last = F.struct(order.alias("order"), *[
        F.col("ingestion_ts").alias("updated_at") if c == "updated_at" else F.col(c) for c in LAST_COLUMNS
    ])
    return envelopes.select(*BRONZE_KEY, first.alias("first"), last.alias("last"))


def stored(bronze: DataFrame) -> DataFrame:
    """Partial rows of an existing bronze table; they sort before new deliveries."""
    order = F.struct(
        F.lit(0).alias("stored_first"),
        F.col("ingestion_ts").alias("arrival_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )
    return bronze.select(
        *BRONZE_KEY,
        F.struct(order.alias("order"), *FIRST_COLUMNS).alias("first"),
        F.struct(order.alias("order"), *LAST_COLUMNS).alias("last"),
    )


def combine(partials: DataFrame) -> DataFrame:
    """Reduce partial rows to one per key (associative and idempotent)."""
    return partials.groupBy(*BRONZE_KEY).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def finish(partials: DataFrame) -> DataFrame:
    """Bronze rows from combined partial rows."""
    merged = combine(partials)
    return merged.select(
        "event_id",
        "first.topic_name",
        "last.event_timestamp",
        "ingestion_date",
        "last.payload",
        "last.schema_version",
        "first.source_service",
        "first.ingestion_ts",
        "first.created_at",
        "last.updated_at",
    )


def merge_into_bronze(bronze: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Merge new envelopes into a bronze table and return the whole table.

    Only the ingestion days present in the batch take part in the shuffle;
    the rest of bronze passes through untouched, so a batch costs in
    proportion to its own days, not to the history.
    """
    days = envelopes.select("ingestion_date").distinct()
    untouched = bronze.join(F.broadcast(days), "ingestion_date", "left_anti")
    return untouched.select(*BRONZE_COLUMNS).unionByName(merged_days(bronze, envelopes))


def merged_days(bronze: DataFrame, envelopes: DataFrame) -> DataFrame:
    """The whole bronze rows of the ingestion days for which there are new envelopes, merged with these."""
    days = envelopes.select("ingestion_date").distinct()
    touched = bronze.join(F.broadcast(days), "ingestion_date", "left_semi")
    return finish(stored(touched).unionByName(deliveries(envelopes))).select(*BRONZE_COLUMNS)


def bronze_topic_day_scan(bronze: DataFrame, topic: str, day) -> DataFrame:
    """One topic's bronze rows of one ingestion day (prunes partitions when stored partitioned)."""
    return bronze.where((F.col("topic_name") == topic) & (F.col("ingestion_date") == F.lit(day)))


def flag_late_events(bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Delay from event time to landing; late when strictly over the limit. No row is dropped."""
    delay = seconds_between(F.col("ingestion_ts"), F.col("event_timestamp"))
    late = (F.unix_micros("ingestion_ts") - F.unix_micros("event_timestamp")) > late_after_seconds * 1_000_000
    return bronze.select(
        "event_id", "ingestion_date", "topic_name",
        delay.alias("delay_seconds"), late.alias("is_late"),
    )


def late_event_counts(bronze: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per topic: bronze rows and how many of them landed late."""
    flagged = flag_late_events(bronze, late_after_seconds)
    return flagged.groupBy("topic_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_events"),
    )
