"""Operational reports: delivery performance of carriers and current stock per warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators import silver, staging


def carrier_delivery_performance(silver_shipping: DataFrame) -> DataFrame:
    """Per carrier (as sent) and week of shipping: shipments, deliveries, speed and lateness.

    Only shipments with a shipped time count.  ``avg_days_to_deliver`` is the
    mean of delivered minus shipped time in days (rounded to 3 decimals) over
    delivered shipments; ``late_deliveries`` are those delivered on a UTC day
    after the estimated delivery date.
    """
    shipped = silver_shipping.where(F.col("shipped_timestamp").isNotNull())
    delivered = F.col("delivered_timestamp").isNotNull()
    days = (F.unix_micros("delivered_timestamp") - F.unix_micros("shipped_timestamp")) / F.lit(86_400_000_000.0)
    late = delivered & (F.to_date("delivered_timestamp") > F.col("estimated_delivery_date"))
    return shipped.groupBy(
        "carrier", F.to_date(F.date_trunc("week", "shipped_timestamp")).alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.round(F.avg(F.when(delivered, days)), 3).alias("avg_days_to_deliver"),
        F.count(F.when(late, 1)).alias("late_deliveries"),
    )


def inventory_stock_by_warehouse(bronze: DataFrame) -> DataFrame:
    """Latest stock level per product and warehouse, flagged when at or below its reorder level."""
    latest = silver.latest_by_key(staging.stg_inventory(bronze), ["product_id", "warehouse_id"])
    return latest.select(
        "product_id", "warehouse_id", "sku", "stock_level", "reorder_level",
        (F.col("stock_level") <= F.col("reorder_level")).alias("needs_reorder"),
        F.col("event_timestamp").alias("as_of"),
    )
