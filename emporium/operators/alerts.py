"""Fraud and low-stock alerts from raw payment and inventory messages.

The alert jobs read their topics directly, without contract validation: any
message whose value is a JSON object can raise an alert.  A message is
skipped when its event id is not a UUID, its event time cannot be read, or
the watched number is JSON null or text that is not a number (an absent
number counts as 0).

Alerts are keyed by event id.  The first qualifying delivery of an event
(by arrival time, partition, offset) fixes the alert's columns; every later
delivery, including deliveries of events alerted long ago, only refreshes
the score or stock level and ``updated_at``.  Deliveries are reduced to
partial rows (first and last per event id) that combine associatively, so a
stream can write one small partial file per batch and the alert table is the
stored alerts merged with all partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.money import MONEY, risk_score
from emporium.functions.times import is_uuid, parse_instant
from emporium.operators.merge import assign_ids, max_id

FRAUD_THRESHOLD = 1000.0
LOW_STOCK_THRESHOLD = 15

FRAUD_COLUMNS = ["alert_id", "event_id", "order_id", "user_id", "amount", "risk_score", "reason",
                 "event_timestamp", "created_at", "updated_at"]
STOCK_COLUMNS = ["alert_id", "event_id", "product_id", "sku", "stock_level", "threshold", "warehouse_id",
                 "alert_message", "event_timestamp", "created_at", "updated_at"]


def _objects(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of ``topic`` whose value is a JSON object, with a readable id and event time."""
    text = F.col("value").cast("string")
    parsed = messages.where(F.col("topic") == topic).select(
        "partition", "offset", "arrival_ts",
        F.when(F.coalesce(F.is_valid_utf8(text), F.lit(False)), J.parse(text)).alias("_v"),
    )
    v = F.col("_v")
    return (
        parsed.where(J.is_object(v))
        .withColumn("_id_type", F.schema_of_variant(J.member(v, "event_id")))
        .withColumn("_event_id", F.when(F.col("_id_type") == "STRING", J.text(v, "event_id")))
        .withColumn("event_timestamp", parse_instant(J.text(v, "event_timestamp")))
        .where(is_uuid(F.col("_event_id")) & F.col("event_timestamp").isNotNull())
        .withColumn("event_id", F.lower("_event_id"))
        .drop("_event_id", "_id_type")
    )


def _with_number(df: DataFrame, name: str, spark_type: str) -> DataFrame:
    """Add ``name``: a JSON number or numeric text cast to ``spark_type``; 0 when absent, NULL otherwise.

    The field's JSON type is computed once, in a column of its own.
    """
    v = F.col("_v")
    typed = df.withColumn("_type", F.schema_of_variant(J.member(v, name)))
    schema = F.col("_type")
    numeric = schema.startswith("DECIMAL") | schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE",
                                                           "FLOAT", "STRING")
    value = F.when(schema.isNull(), F.lit(0).cast(spark_type)).when(numeric, J.get(v, name, spark_type))
    return typed.withColumn(name, value).drop("_type")


def fraud_candidates(messages: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """Payment deliveries that raise a fraud alert (amount at or above the threshold)."""
    objects = _objects(messages, "payments_events")
    v = F.col("_v")
    with_amount = _with_number(objects, "amount", MONEY)
    flagged = with_amount.where(F.col("amount").isNotNull() & (F.col("amount") >= F.lit(threshold)))
    return flagged.select(
        "event_id", "partition", "offset", "arrival_ts",
        J.text(v, "order_id").alias("order_id"),
        J.text(v, "user_id").alias("user_id"),
        "amount",
        risk_score(F.col("amount"), J.text(v, "payment_method"), threshold).alias("risk_score"),
        F.lit(f"Payment above threshold {float(threshold)}").alias("reason"),
        "event_timestamp",
    )


def low_stock_candidates(messages: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Inventory deliveries that raise a low-stock alert (stock at or below the threshold)."""
    objects = _objects(messages, "inventory_events")
    v = F.col("_v")
    with_level = _with_number(objects, "stock_level", "double").withColumn(
        "stock_level", F.col("stock_level").try_cast("int"))
    named = with_level.withColumn("product_id", J.text(v, "product_id")).withColumn("sku", J.text(v, "sku"))
    flagged = named.where(
        F.col("stock_level").isNotNull() & F.col("product_id").isNotNull() & F.col("sku").isNotNull()
        & (F.col("stock_level") <= threshold)
    )
    return flagged.select(
        "event_id", "partition", "offset", "arrival_ts", "product_id", "sku", "stock_level",
        F.lit(threshold).alias("threshold"),
        J.text(v, "warehouse_id").alias("warehouse_id"),
        F.format_string("Low stock detected for %s: %d", F.col("product_id"), F.col("stock_level"))
        .alias("alert_message"),
        "event_timestamp",
    )


FRAUD_FIRST = ["order_id", "user_id", "amount", "risk_score", "reason", "event_timestamp"]
FRAUD_LAST = ["risk_score"]
STOCK_FIRST = ["product_id", "sku", "stock_level", "threshold", "warehouse_id", "alert_message", "event_timestamp"]
STOCK_LAST = ["stock_level"]


def partials(candidates: DataFrame, first_cols: Sequence[str], last_cols: Sequence[str]) -> DataFrame:
    """First and last qualifying delivery per event id (associative partial rows)."""
    order = F.struct(F.col("arrival_ts"), F.col("partition"), F.col("offset"))
    return candidates.groupBy("event_id").agg(
        F.min(F.struct(order.alias("order"), *[F.col(c) for c in first_cols])).alias("first"),
        F.max(F.struct(order.alias("order"), *[F.col(c) for c in last_cols])).alias("last"),
    )


def combine(parts: DataFrame) -> DataFrame:
    """Reduce partial rows from several batches to one per event id."""
    return parts.groupBy("event_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def merge_alerts(existing: DataFrame, parts: DataFrame, columns: Sequence[str], last_cols: Sequence[str]
                 ) -> DataFrame:
    """The whole alert table after applying partial rows to the stored alerts.

    Stored alerts take only the refreshed columns and ``updated_at``; new
    event ids are inserted with ids above every stored id, numbered in order
    of their first delivery.
    """
    combined = combine(parts)
    e = existing.alias("e")
    c = combined.withColumn("_in", F.lit(True)).alias("c")
    joined = e.join(c, F.col("e.event_id") == F.col("c.event_id"), "full_outer")
    in_c = F.coalesce(F.col("c._in"), F.lit(False))
    in_e = F.col("e.event_id").isNotNull()
    out: list[Column] = []
    for name in columns:
        if name == "alert_id":
            expr = F.col("e.alert_id")
        elif name == "event_id":
            expr = F.coalesce(F.col("e.event_id"), F.col("c.event_id"))
        elif name == "created_at":
            expr = F.when(in_e, F.col("e.created_at")).otherwise(F.col("c.first.order.arrival_ts"))
        elif name == "updated_at":
            expr = F.when(in_c, F.col("c.last.order.arrival_ts")).otherwise(F.col("e.updated_at"))
        elif name in last_cols:
            expr = F.when(in_c, F.col(f"c.last.{name}")).otherwise(F.col(f"e.{name}"))
        else:
            expr = F.when(in_e, F.col(f"e.{name}")).otherwise(F.col(f"c.first.{name}"))
        out.append(expr.alias(name))
    out += [
        F.col("c.first.order.partition").alias("_partition"),
        F.col("c.first.order.offset").alias("_offset"),
    ]
    merged = joined.select(*out)
    schema = {f.name: f.dataType for f in existing.schema.fields}
    kept = merged.where(F.col("alert_id").isNotNull())
    new = assign_ids(
        merged.where(F.col("alert_id").isNull()).drop("alert_id"),
        "alert_id", ["created_at", "_partition", "_offset", "event_id"], max_id(existing, "alert_id"),
    )
    result = kept.unionByName(new.select(*merged.columns))
    return result.select(*[F.col(n).cast(schema[n]).alias(n) for n in columns])


def fraud_alerts(existing: DataFrame, messages: DataFrame, threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """The fraud alert table after processing ``messages`` (batch form)."""
    parts = partials(fraud_candidates(messages, threshold), FRAUD_FIRST, FRAUD_LAST)
    return merge_alerts(existing, parts, FRAUD_COLUMNS, FRAUD_LAST)


def low_stock_alerts(existing: DataFrame, messages: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """The low-stock alert table after processing ``messages`` (batch form)."""
    parts = partials(low_stock_candidates(messages, threshold), STOCK_FIRST, STOCK_LAST)
    return merge_alerts(existing, parts, STOCK_COLUMNS, STOCK_LAST)
