"""Typed views of bronze, one per entity topic.

Each view keeps every bronze row of its topic (no deduplication), copies the
envelope columns ``event_id``, ``event_timestamp`` and ``ingestion_ts`` and
reads typed fields from the JSON payload, which is parsed once per row.  A
default applies when a field is absent or JSON null.  Text is kept exactly as
sent.  The topic filter sits directly on the scan, so a bronze table stored
partitioned by topic reads only that topic's files.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.money import MONEY
from emporium.functions.times import blank_to_null, parse_date, parse_instant

ENVELOPE = ["event_id", "event_timestamp", "ingestion_ts"]


def _topic(bronze: DataFrame, topic: str) -> DataFrame:
    rows = bronze.where(F.col("topic_name") == topic)
    return rows.select(*ENVELOPE, J.parse(F.col("payload")).alias("_v"))


def _money(v: Column, name: str) -> Column:
    return F.coalesce(J.get(v, name, MONEY), F.lit(Decimal("0.00")).cast(MONEY))


def stg_orders(bronze: DataFrame) -> DataFrame:
    v = F.col("_v")
    return _topic(bronze, "orders_events").select(
        *ENVELOPE,
        J.text(v, "order_id").alias("order_id"),
        J.text(v, "user_id").alias("user_id"),
        J.text(v, "product_id").alias("product_id"),
        F.coalesce(J.get(v, "quantity", "int"), F.lit(1)).alias("quantity"),
        _money(v, "unit_price").alias("unit_price"),
        _money(v, "total_amount").alias("total_amount"),
        F.coalesce(J.text(v, "currency"), F.lit("USD")).alias("currency"),
        F.coalesce(J.text(v, "order_status"), F.lit("PLACED")).alias("order_status"),
    )


def stg_payments(bronze: DataFrame) -> DataFrame:
    v = F.col("_v")
    return _topic(bronze, "payments_events").select(
        *ENVELOPE,
        J.text(v, "payment_id").alias("payment_id"),
        J.text(v, "order_id").alias("order_id"),
        J.text(v, "user_id").alias("user_id"),
        _money(v, "amount").alias("amount"),
        F.coalesce(J.text(v, "currency"), F.lit("USD")).alias("currency"),
        F.coalesce(J.text(v, "payment_method"), F.lit("CARD")).alias("payment_method"),
        F.coalesce(J.text(v, "payment_status"), F.lit("PENDING")).alias("payment_status"),
    )


def stg_users(bronze: DataFrame) -> DataFrame:
    v = F.col("_v")
    return _topic(bronze, "users_events").select(
        *ENVELOPE,
        J.text(v, "user_id").alias("user_id"),
        J.text(v, "email").alias("email"),
        J.text(v, "full_name").alias("full_name"),
        J.text(v, "city").alias("city"),
        J.text(v, "country").alias("country"),
        parse_instant(blank_to_null(J.text(v, "signup_ts"))).alias("signup_ts"),
        F.coalesce(J.get(v, "is_active", "boolean"), F.lit(False)).alias("is_active"),
    )


def stg_products(bronze: DataFrame) -> DataFrame:
    v = F.col("_v")
    return _topic(bronze, "product_catalog_events").select(
        *ENVELOPE,
        J.text(v, "product_id").alias("product_id"),
        J.text(v, "sku").alias("sku"),
        J.text(v, "product_name").alias("product_name"),
        J.text(v, "category").alias("category"),
        _money(v, "unit_price").alias("unit_price"),
        F.coalesce(J.get(v, "is_active", "boolean"), F.lit(True)).alias("is_active"),
    )


def stg_shipping(bronze: DataFrame) -> DataFrame:
    v = F.col("_v")
    return _topic(bronze, "shipping_events").select(
        *ENVELOPE,
        J.text(v, "shipment_id").alias("shipment_id"),
        J.text(v, "order_id").alias("order_id"),
        J.text(v, "carrier").alias("carrier"),
        J.text(v, "shipping_status").alias("shipping_status"),
        parse_date(blank_to_null(J.text(v, "estimated_delivery_date"))).alias("estimated_delivery_date"),
        parse_instant(blank_to_null(J.text(v, "shipped_timestamp"))).alias("shipped_timestamp"),
        parse_instant(blank_to_null(J.text(v, "delivered_timestamp"))).alias("delivered_timestamp"),
    )


def stg_inventory(bronze: DataFrame) -> DataFrame:
    """Typed inventory events (stock levels per product and warehouse)."""
    v = F.col("_v")
    return _topic(bronze, "inventory_events").select(
        *ENVELOPE,
        J.text(v, "product_id").alias("product_id"),
        J.text(v, "sku").alias("sku"),
        J.text(v, "warehouse_id").alias("warehouse_id"),
        J.get(v, "stock_level", "int").alias("stock_level"),
        J.get(v, "reorder_level", "int").alias("reorder_level"),
    )


STAGING = {
    "stg_orders": stg_orders,
    "stg_payments": stg_payments,
    "stg_users": stg_users,
    "stg_products": stg_products,
    "stg_shipping": stg_shipping,
}
