"""Orders over time: when each one reached its stages, and how many stood in each status on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import MONEY_SUM
from emporium.operators.silver import latest_by_key

#: The column of each stage, and the topic and status of the events that begin it.
STAGES = {
    "placed_at": ("order", "PLACED"),
    "confirmed_at": ("order", "CONFIRMED"),
    "paid_at": ("payment", "SUCCESS"),
    "fulfilled_at": ("order", "FULFILLED"),
    "shipped_at": ("shipping", "SHIPPED"),
    "delivered_at": ("shipping", "DELIVERED"),
    "cancelled_at": ("order", "CANCELLED"),
    "refunded_at": ("payment", "REFUNDED"),
}


def order_timeline(order_events: DataFrame, payment_events: DataFrame, shipping_events: DataFrame) -> DataFrame:
    """Per order named by any event: the earliest event of each stage, NULL for stages without one.

    Stages are reported as sent, also when they are out of order.  All three kinds of events go
    through one grouping, which is combined before the shuffle.
    """
    events = None
    for kind, rows in (("order", order_events), ("payment", payment_events), ("shipping", shipping_events)):
        some = rows.select("order_id", F.lit(kind).alias("kind"), F.col(f"{kind}_status").alias("status"), "event_timestamp")
        events = some if events is None else events.unionByName(some)
    return events.where("order_id IS NOT NULL").groupBy("order_id").agg(*[
        F.min(F.when((F.col("kind") == kind) & (F.col("status") == status), F.col("event_timestamp"))).alias(stage)
        for stage, (kind, status) in STAGES.items()])


def daily_order_status(order_events: DataFrame) -> DataFrame:
    """Per day and status: how many orders stood in it at the end of the day, and their value.

    A day counts an order by its latest event up to then; late events count from their event
    time.  Orders are never listed for each day: each change of an order adds to one status and
    takes from another, and the daily totals are running sums of these changes.
    """
    events = order_events.where("order_id IS NOT NULL").withColumn("date_day", F.to_date("event_timestamp"))
    versions = latest_by_key(events, ["order_id", "date_day"]).select("order_id", "date_day", "order_status", "total_amount")
    until = F.lead("date_day").over(Window.partitionBy("order_id").orderBy("date_day"))
    changes = versions.withColumn("until", until).select("order_status", F.explode(F.array(
        F.struct("date_day", F.lit(1).alias("n"), F.col("total_amount").cast(MONEY_SUM).alias("value")),
        F.struct(F.col("until").alias("date_day"), F.lit(-1).alias("n"), (-F.col("total_amount")).cast(MONEY_SUM).alias("value")),
    )).alias("change")).where("change.date_day IS NOT NULL")
    per_day = changes.groupBy("order_status", "change.date_day").agg(F.sum("change.n").alias("n"), F.sum("change.value").alias("value"))

    # from here on there is at most a row for each day and status
    in_time = Window.partitionBy("order_status").orderBy("date_day")
    last_day = F.max("date_day").over(Window.partitionBy())
    following = F.coalesce(F.date_sub(F.lead("date_day").over(in_time), 1), last_day)
    totals = per_day.select("order_status", "date_day", following.alias("following"), F.sum("n").over(in_time).alias("orders"),
                            F.sum("value").over(in_time).cast(MONEY_SUM).alias("order_value"))
    return (totals.where("orders > 0")
            .select(F.explode(F.sequence("date_day", "following")).alias("date_day"), "order_status", "orders", "order_value"))
