"""Version history of an entity: every version with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRODUCT_FIELDS = ["sku", "product_name", "category", "unit_price", "is_active"]


def product_history(product_events: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Every version of each product, from its stored row and its staged events.

    Versions are dated by event time, so a late event takes its place among the others.  Of
    several at the same time an event goes before the stored row, then the later ingestion,
    then the greater event id.  A version that changes nothing is merged with the one before
    it.  A product's periods follow each other without gaps, and its last one is open.
    """
    fields = F.struct(*PRODUCT_FIELDS)
    stored = products_clean.select(
        "product_id", F.col("event_timestamp").alias("valid_from"),
        F.struct(F.lit(False).alias("is_event"), F.lit(None).cast("timestamp").alias("ingestion_ts"),
                 F.lit(None).cast("string").alias("event_id"), fields.alias("fields")).alias("version"))
    events = product_events.select(
        "product_id", F.col("event_timestamp").alias("valid_from"),
        F.struct(F.lit(True).alias("is_event"), "ingestion_ts", "event_id", fields.alias("fields")).alias("version"))
    versions = (stored.unionByName(events).where(F.col("product_id").isNotNull())
                .groupBy("product_id", "valid_from").agg(F.max("version").alias("version")))
    in_time = Window.partitionBy("product_id").orderBy("valid_from")
    changed = (versions.select("product_id", "valid_from", F.col("version.fields").alias("fields"))
               .withColumn("before", F.lag("fields").over(in_time))
               .where(~F.col("fields").eqNullSafe(F.col("before"))))
    until = F.lead("valid_from").over(in_time)
    return (changed.withColumn("valid_to", until)
            .select("product_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "fields.*"))
