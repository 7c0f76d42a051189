"""Pipeline metrics: daily KPIs, per-minute message counts and the metric series.

A metric is a row ``(metric_name, metric_value decimal(18,2),
metric_timestamp)``.  The KPIs are global aggregates, so each always yields
exactly one row (0 on empty input).  The series table is append-only; new rows
get ids above the existing ones.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import METRIC
from emporium.operators.merge import assign_ids, max_id

PAID = "SUCCESS"
TARGET_PER_MINUTE = 600

METRIC_COLUMNS = ["metric_name", "metric_value", "metric_timestamp"]


def _metric(df: DataFrame, name: str, value: Column, at: dt.datetime | Column) -> DataFrame:
    at_col = at if isinstance(at, Column) else F.lit(at).cast("timestamp")
    return df.agg(F.coalesce(value, F.lit(Decimal("0"))).cast(METRIC).alias("metric_value")).select(
        F.lit(name).alias("metric_name"), "metric_value", at_col.alias("metric_timestamp")
    )


def kpi_daily_revenue(fact_payments: DataFrame, today: dt.date, now: dt.datetime) -> DataFrame:
    """Today's revenue from successful payments."""
    todays = fact_payments.where((F.col("payment_status") == PAID) & (F.col("payment_date") == F.lit(today)))
    return _metric(todays, "daily_revenue", F.sum("amount"), now)


def kpi_daily_orders(fact_orders: DataFrame, today: dt.date, now: dt.datetime) -> DataFrame:
    """Orders dated today, of any status."""
    todays = fact_orders.where(F.col("order_date") == F.lit(today))
    return _metric(todays, "daily_orders", F.count(F.lit(1)), now)


def kpi_total_revenue(fact_payments: DataFrame, now: dt.datetime) -> DataFrame:
    """All-time revenue from successful payments."""
    paid = fact_payments.where(F.col("payment_status") == PAID)
    return _metric(paid, "total_revenue", F.sum("amount"), now)


def kpi_failed_events(failures: DataFrame, today: dt.date, now: dt.datetime) -> DataFrame:
    """Dead letters whose failure time (``event_timestamp``) falls on ``today`` (UTC)."""
    todays = failures.where(F.to_date("event_timestamp") == F.lit(today))
    return _metric(todays, "failed_events", F.count(F.lit(1)), now)


def append_metrics(series: DataFrame, rows: DataFrame, created_at: dt.datetime | Column) -> DataFrame:
    """The new series rows, numbered above the existing metric ids.

    Rows are numbered in (metric_timestamp, metric_name) order; the caller
    appends them to the stored series.
    """
    created = created_at if isinstance(created_at, Column) else F.lit(created_at).cast("timestamp")
    start = max_id(series, "metric_id")
    numbered = assign_ids(rows.select(*METRIC_COLUMNS), "metric_id", ["metric_timestamp", "metric_name"], start)
    return numbered.select("metric_id", "metric_name", "metric_value", "metric_timestamp",
                           created.alias("created_at"))


def merge_metrics(series: DataFrame, logged: DataFrame, rows: DataFrame) -> DataFrame:
    """``logged`` brought up to date with ``rows``, and whether each row has ``changed``.

    A metric of the same name and time keeps its id and takes the new value; others get ids
    above those of ``series`` and ``logged``.
    """
    key = ["metric_name", "metric_timestamp"]
    values = rows.select(*key, F.col("metric_value").alias("_value"))
    known = logged.join(values, key, "left").withColumn(
        "changed", F.coalesce(F.col("_value") != F.col("metric_value"), F.lit(False)))
    known = known.withColumn("metric_value", F.coalesce("_value", "metric_value")).drop("_value")
    ids = series.select("metric_id", *METRIC_COLUMNS, "created_at").unionByName(logged)
    new = append_metrics(ids, rows.join(logged.select(*key), key, "left_anti"), F.col("metric_timestamp"))
    return known.unionByName(new.withColumn("changed", F.lit(True)))


def minute_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per clock minute of arrival (minutes without messages absent)."""
    distinct = messages.select("topic", "partition", "offset", "arrival_ts").dropDuplicates(
        ["topic", "partition", "offset"]
    )
    return distinct.groupBy(F.date_trunc("minute", "arrival_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("events")
    )


def fill_minutes(counts: DataFrame) -> DataFrame:
    """Every minute from the first to the last counted one, 0 where none were counted.

    The minute series is generated from the two bounds; its length depends
    on the time span, not on the number of messages.
    """
    bounds = counts.agg(F.min("minute_start").alias("lo"), F.max("minute_start").alias("hi"))
    minutes = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MINUTE"))).alias("minute_start")
    )
    return minutes.join(counts, "minute_start", "left").select(
        "minute_start", F.coalesce("events", F.lit(0)).cast("bigint").alias("events")
    )


def events_per_minute(messages: DataFrame) -> DataFrame:
    """Messages received per clock minute on all topics, including empty minutes."""
    return fill_minutes(minute_counts(messages))


def throughput_shortfall(per_minute: DataFrame, target: int = TARGET_PER_MINUTE) -> DataFrame:
    """How far each minute's count falls below ``target`` messages."""
    return per_minute.select(
        "minute_start", "events",
        F.greatest(F.lit(0), F.lit(target) - F.col("events")).cast("bigint").alias("shortfall"),
    )


def failed_by_minute_end(per_minute: DataFrame, failures: DataFrame) -> DataFrame:
    """Per minute: dead letters of the minute's UTC day that failed before the minute ended.

    Failures are counted per minute first; a running sum per day then gives
    the day-to-date count, so no failure is compared with every minute.
    """
    per_failure_minute = failures.groupBy(
        F.date_trunc("minute", "event_timestamp").alias("minute_start")
    ).agg(F.count(F.lit(1)).alias("_failed"))
    all_minutes = per_minute.select("minute_start").unionByName(
        per_failure_minute.select("minute_start")
    ).distinct()
    joined = all_minutes.join(per_failure_minute, "minute_start", "left").fillna(0, subset=["_failed"])
    day = Window.partitionBy(F.to_date("minute_start")).orderBy("minute_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = joined.withColumn("failed_events", F.sum("_failed").over(day))
    return per_minute.join(running.select("minute_start", "failed_events"), "minute_start", "left")


def metrics_snapshot(per_minute: DataFrame, failures: DataFrame, total_revenue: Column | DataFrame,
                     target: int = TARGET_PER_MINUTE) -> DataFrame:
    """Four metric rows per minute: messages, shortfall, failed events of the day, total revenue."""
    with_failed = failed_by_minute_end(per_minute, failures)
    if isinstance(total_revenue, DataFrame):
        revenue_value = total_revenue.select("metric_value").first()[0]
    else:
        revenue_value = total_revenue
    rows = with_failed.select(
        "minute_start",
        F.col("events").cast(METRIC).alias("events_processed_per_minute"),
        F.greatest(F.lit(0), F.lit(target) - F.col("events")).cast(METRIC).alias("lag_monitoring_simulation"),
        F.coalesce("failed_events", F.lit(0)).cast(METRIC).alias("failed_events"),
        F.lit(revenue_value).cast(METRIC).alias("total_revenue"),
    )
    long = rows.unpivot(
        ["minute_start"],
        ["events_processed_per_minute", "lag_monitoring_simulation", "failed_events", "total_revenue"],
        "metric_name",
        "metric_value",
    )
    return long.select("metric_name", F.col("minute_start").alias("metric_timestamp"), "metric_value")
