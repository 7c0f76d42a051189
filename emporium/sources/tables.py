"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps column types
stable from run to run and lets the Parquet reader prune columns and push
filters down to the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

SCHEMAS: dict[str, str] = {
    "topic_messages": (
        "topic string, key binary, value binary, partition int, offset bigint, arrival_ts timestamp"
    ),
    "events_raw": (
        "event_id string, topic_name string, event_timestamp timestamp, ingestion_date date, "
        "payload string, schema_version string, source_service string, ingestion_ts timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "users_clean": (
        "user_id string, email string, full_name string, city string, country string, "
        "signup_ts timestamp, is_active boolean, event_timestamp timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "products_clean": (
        "product_id string, sku string, product_name string, category string, "
        "unit_price decimal(12,2), is_active boolean, event_timestamp timestamp, "
        "created_at timestamp, updated_at timestamp"
    ),
    "orders_clean": (
        "order_id string, user_id string, product_id string, quantity int, "
        "unit_price decimal(12,2), total_amount decimal(12,2), currency string, "
        "order_status string, order_timestamp timestamp, source_event_id string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "payments_clean": (
        "payment_id string, order_id string, user_id string, amount decimal(12,2), "
        "currency string, payment_method string, payment_status string, "
        "payment_timestamp timestamp, source_event_id string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "shipping_clean": (
        "shipment_id string, order_id string, carrier string, shipping_status string, "
        "estimated_delivery_date date, shipped_timestamp timestamp, "
        "delivered_timestamp timestamp, source_event_id string, "
        "created_at timestamp, updated_at timestamp"
    ),
    "dim_users": (
        "user_sk bigint, user_id string, email string, full_name string, city string, "
        "country string, signup_ts timestamp, is_active boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "dim_products": (
        "product_sk bigint, product_id string, sku string, product_name string, "
        "category string, unit_price decimal(12,2), is_active boolean, "
        "created_at timestamp, updated_at timestamp"
    ),
    "fraud_alerts": (
        "alert_id bigint, event_id string, order_id string, user_id string, "
        "amount decimal(12,2), risk_score decimal(5,2), reason string, "
        "event_timestamp timestamp, created_at timestamp, updated_at timestamp"
    ),
    "inventory_alerts": (
        "alert_id bigint, event_id string, product_id string, sku string, "
        "stock_level int, threshold int, warehouse_id string, alert_message string, "
        "event_timestamp timestamp, created_at timestamp, updated_at timestamp"
    ),
    "pipeline_metrics": (
        "metric_id bigint, metric_name string, metric_value decimal(18,2), "
        "metric_timestamp timestamp, created_at timestamp"
    ),
}


#: Raw broker messages, the input of every ingest and streaming job.
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("arrival_ts", TimestampType()),
])


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Columns are selected and cast by name so that files written with
    timezone-aware timestamps or wider decimals still land on the declared
    types.
    """
    df = spark.read.parquet(table_path(root, name))
    if name not in SCHEMAS:
        return df
    schema = schema_of(name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], schema_of(name))
