"""Current state of each business entity (silver).

Each silver table keeps, per business key, the whole staged row with the
latest event time; ties go to the later ingestion time and then to the
greater event id.  Fields are never merged across versions, so a late old
event cannot override a newer one.

``latest_by_key`` is a keyed ``max`` of a struct that leads with the ranking
columns.  Unlike a ``row_number`` window it aggregates map-side before the
shuffle, so a key with a huge number of versions is reduced in every task
instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKING = ["event_timestamp", "ingestion_ts", "event_id"]


def latest_by_key(df: DataFrame, key: str | Sequence[str], ranking: Sequence[str] = RANKING) -> DataFrame:
    """One row per ``key`` (a column or several): the row that is greatest by ``ranking``."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c not in ranking]
    best = F.max(F.struct(*[F.col(c) for c in ranking], *[F.col(c) for c in others])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in keys])


def silver_orders(stg: DataFrame, with_source_event: bool = False) -> DataFrame:
    latest = latest_by_key(stg, "order_id")
    cols = [
        "order_id", "user_id", "product_id", "quantity", "unit_price", "total_amount",
        "currency", "order_status", F.col("event_timestamp").alias("order_timestamp"),
    ]
    if with_source_event:
        cols.append(F.col("event_id").alias("source_event_id"))
    return latest.select(*cols)


def silver_payments(stg: DataFrame, with_source_event: bool = False) -> DataFrame:
    latest = latest_by_key(stg, "payment_id")
    cols = [
        "payment_id", "order_id", "user_id", "amount", "currency", "payment_method",
        "payment_status", F.col("event_timestamp").alias("payment_timestamp"),
    ]
    if with_source_event:
        cols.append(F.col("event_id").alias("source_event_id"))
    return latest.select(*cols)


def silver_users(stg: DataFrame) -> DataFrame:
    return latest_by_key(stg, "user_id").select(
        "user_id", "email", "full_name", "city", "country", "signup_ts", "is_active", "event_timestamp",
    )


def silver_products(stg: DataFrame) -> DataFrame:
    return latest_by_key(stg, "product_id").select(
        "product_id", "sku", "product_name", "category", "unit_price", "is_active", "event_timestamp",
    )


def silver_shipping(stg: DataFrame, with_source_event: bool = False) -> DataFrame:
    latest = latest_by_key(stg, "shipment_id")
    cols = [
        "shipment_id", "order_id", "carrier", "shipping_status", "estimated_delivery_date",
        "shipped_timestamp", "delivered_timestamp",
    ]
    if with_source_event:
        cols.append(F.col("event_id").alias("source_event_id"))
    return latest.select(*cols)
