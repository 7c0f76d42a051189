"""Live sales per hour and currency, corrected whenever late events arrive.

Each micro-batch keeps the first delivery of every order and payment event that it brings.
The first of all deliveries decides, so hours add up to the same sums for any batch size, and
an event counts in its own hour however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.functions.money import MONEY, MONEY_SUM
from emporium.operators import ingest as I
from emporium.operators import staging as S
from emporium.sources.store import TableStore
from emporium.streaming.runner import compact_partials, read_partials, run_to_completion, write_batch

TOPICS = ["orders_events", "payments_events"]
FIRST = "first_deliveries"
SCHEMA = ("topic_name string, event_id string, first struct<arrival_ts:timestamp,partition:int,offset:bigint,"
          f"hour_start:timestamp,currency:string,status:string,amount:{MONEY}>")


def first_deliveries(messages: DataFrame) -> DataFrame:
    """The first delivery of each order and payment event, with what sales need of it."""
    first = F.min(F.struct(F.col("ingestion_ts").alias("arrival_ts"), "partition", "offset", "event_timestamp", "payload"))
    events = (I.bronze_envelope(messages).groupBy("topic_name", "event_id").agg(first.alias("first"))
              .select("topic_name", "event_id", "first.*").withColumn("ingestion_ts", F.col("arrival_ts")))
    place = events.select("topic_name", "event_id", "arrival_ts", "partition", "offset")
    typed = [
        staged(events).select(F.lit(topic).alias("topic_name"), "event_id",
                              F.date_trunc("hour", "event_timestamp").alias("hour_start"), "currency",
                              F.col(status).alias("status"), F.col(amount).alias("amount"))
        for topic, staged, status, amount in (("orders_events", S.stg_orders, "order_status", "total_amount"),
                                              ("payments_events", S.stg_payments, "payment_status", "amount"))]
    return place.join(typed[0].unionByName(typed[1]), ["topic_name", "event_id"]).select(
        "topic_name", "event_id",
        F.struct("arrival_ts", "partition", "offset", "hour_start", "currency", "status", "amount").alias("first"))


def combine(parts: DataFrame) -> DataFrame:
    return parts.groupBy("topic_name", "event_id").agg(F.min("first").alias("first"))


def sales_stream(messages: DataFrame, sink: str, checkpoint: str) -> None:
    """Take in all available messages."""
    run_to_completion(messages, lambda batch, batch_id: write_batch(first_deliveries(batch), sink, FIRST, batch_id),
                      checkpoint)


def hourly_sales(spark: SparkSession, sink: str, store: TableStore | None = None) -> DataFrame:
    """Placed orders and successful payments of every hour and currency so far."""
    events = combine(read_partials(spark, sink, FIRST, StructType.fromDDL(SCHEMA), store)).select("topic_name", "first.*")
    placed = (F.col("topic_name") == "orders_events") & (F.col("status") == "PLACED")
    paid = (F.col("topic_name") == "payments_events") & (F.col("status") == "SUCCESS")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast(MONEY_SUM)
    return events.where(placed | paid).groupBy("hour_start", "currency").agg(
        F.count_if(placed).alias("placed_orders"), total(placed).alias("order_value"),
        F.count_if(paid).alias("payments"), total(paid).alias("revenue"))


def compact_sales(spark: SparkSession, sink: str, store: TableStore) -> None:
    """Combine the first deliveries of all batches so far."""
    compact_partials(spark, sink, FIRST, StructType.fromDDL(SCHEMA), combine, store)
