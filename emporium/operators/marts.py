"""Reporting marts and their top-k reports.

Payments are reduced per order (or per user) before they meet the order
fact, so every join is one-to-one and the heavy grouping happens map-side.
Currencies are summed as they are, refunds are excluded rather than
subtracted and cancelled orders count, as the marts have always reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.money import MONEY_SUM, mean_half_up, percent_half_up

PAID = "SUCCESS"


def daily_revenue(fact_payments: DataFrame) -> DataFrame:
    """Per payment day with a successful payment: revenue, distinct orders, mean payment."""
    paid = fact_payments.where(F.col("payment_status") == PAID)
    per_day = paid.groupBy(F.col("payment_date").alias("date_day")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("_payments"),
    )
    return per_day.select(
        "date_day", "revenue", "total_orders",
        mean_half_up(F.col("revenue"), F.col("_payments")).alias("avg_order_value"),
    )


def customer_lifetime_value(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Per ordering user: successful payment value on their orders, orders, first and last day.

    Payments are matched through the order, so the payment's own user is
    ignored; a user without successful payments has a NULL value.
    """
    paid_per_order = (
        fact_payments.where(F.col("payment_status") == PAID)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_paid"))
    )
    orders = fact_orders.select("order_id", "user_id", "order_date")
    joined = orders.join(paid_per_order, "order_id", "left")
    return joined.groupBy("user_id").agg(
        F.sum("_paid").cast(MONEY_SUM).alias("lifetime_value"),
        F.count_distinct("order_id").alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_selling_products(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units and gross sales per product over all orders, best sellers first."""
    per_product = fact_orders.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("total_amount").cast(MONEY_SUM).alias("gross_sales"),
    )
    named = per_product.join(dim_products.select("product_id", "product_name"), "product_id")
    return named.select("product_id", "product_name", "units_sold", "gross_sales").orderBy(
        F.col("units_sold").desc(), F.col("product_id").asc()
    )


def conversion_rate(fact_orders: DataFrame, fact_payments: DataFrame) -> DataFrame:
    """Per ordering user: orders, successful payments made by that user, and their ratio in percent."""
    orders = fact_orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("order_events"))
    paid = (
        fact_payments.where(F.col("payment_status") == PAID)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("paid_orders"))
    )
    joined = orders.join(paid, "user_id", "left").fillna(0, subset=["paid_orders"])
    return joined.select(
        "user_id", "order_events", "paid_orders",
        percent_half_up(F.col("paid_orders"), F.col("order_events")).alias("conversion_rate_pct"),
    )


def net_daily_revenue(payment_events: DataFrame) -> DataFrame:
    """Per day: revenue of payments that succeeded, refunds, and their difference.

    ``payment_events`` holds every version of each payment.  A payment counts once on the
    day it first succeeded, and its refund once on the day it was first refunded; refunds
    of payments that never succeeded took in nothing and don't count.
    """
    def first(status: str) -> Column:
        event = F.struct("event_timestamp", "ingestion_ts", "event_id", "amount")
        return F.min(F.when(F.col("payment_status") == status, event))

    payments = (payment_events.where(F.col("payment_id").isNotNull()).groupBy("payment_id")
                .agg(first(PAID).alias("paid"), first("REFUNDED").alias("refunded")).where("paid IS NOT NULL"))
    zero = F.lit(0).cast(MONEY_SUM)
    paid = payments.select(F.to_date("paid.event_timestamp").alias("date_day"),
                           F.col("paid.amount").alias("revenue"), zero.alias("refunds"))
    refunded = payments.where("refunded IS NOT NULL").select(
        F.to_date("refunded.event_timestamp").alias("date_day"), zero.alias("revenue"),
        F.col("refunded.amount").alias("refunds"))
    per_day = paid.unionByName(refunded).groupBy("date_day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("refunds").cast(MONEY_SUM).alias("refunds"))
    return per_day.withColumn("net_revenue", (F.col("revenue") - F.col("refunds")).cast(MONEY_SUM))


def payment_retry_outcomes(payment_events: DataFrame, order_events: DataFrame) -> DataFrame:
    """Per order: failed attempts before the first successful payment, and the time from order to payment.

    Both inputs hold every version of their entity.  An attempt is a payment id; without a
    successful payment every failed attempt counts.
    """
    events = payment_events.where(F.col("order_id").isNotNull())
    status, at = F.col("payment_status"), F.col("event_timestamp")
    # an attempt is failed from its first failure on, so its earliest one decides
    attempts = events.groupBy("order_id", "payment_id").agg(
        F.min(F.when(status == "FAILED", at)).alias("failed_ts"), F.min(F.when(status == PAID, at)).alias("paid_ts"))
    paid = attempts.groupBy("order_id").agg(F.min("paid_ts").alias("first_success_ts"))
    failed = (attempts.where("payment_id IS NOT NULL AND failed_ts IS NOT NULL").join(paid, "order_id")
              .where("first_success_ts IS NULL OR failed_ts < first_success_ts")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("failed_attempts")))
    placed = (order_events.where("order_id IS NOT NULL AND order_status = 'PLACED'").groupBy("order_id")
              .agg(F.min("event_timestamp").alias("placed_ts")))
    micros = (F.unix_micros("first_success_ts") - F.unix_micros("placed_ts")).cast("decimal(20,0)")
    return (paid.join(failed, "order_id", "left").join(placed, "order_id", "left")
            .select("order_id", F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
                    "first_success_ts", (micros / 1_000_000).cast("decimal(18,6)").alias("seconds_to_pay")))


def order_payment_reconciliation(silver_orders: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Per order and currency: what the order costs, what was paid for it, and whether the two agree."""
    paid = (silver_payments.where(F.col("payment_status") == PAID).groupBy("order_id", "currency")
            .agg(F.sum("amount").cast("decimal(22,2)").alias("paid")))
    orders = silver_orders.select("order_id", "currency", "order_status", F.col("total_amount").alias("order_amount"))
    amount, due = F.col("paid"), F.col("order_amount")
    outcome = (F.when(F.col("order_status").isNull() & due.isNull(), "no_order").when(amount.isNull(), "unpaid")
               .when(amount < due, "underpaid").when(amount == due, "matched").otherwise("overpaid"))
    return orders.join(paid, ["order_id", "currency"], "full").select(
        "order_id", "currency", "order_status", "order_amount",
        F.coalesce(amount, F.lit(0)).cast("decimal(22,2)").alias("paid_amount"), outcome.alias("outcome"))


def revenue_in_reporting_currency(silver_payments: DataFrame, fact_orders: DataFrame, exchange_rates: DataFrame
                                  ) -> DataFrame:
    """Daily revenue converted at the latest rate known on the payment's day.

    Payments whose order isn't in the order fact don't count.  The rest are summed per currency and day first; each rate then covers the days until
    the next one, so only daily sums meet the rates.
    """
    daily = (silver_payments.where(F.col("payment_status") == PAID)
             .join(fact_orders.select("order_id"), "order_id", "left_semi")
             .groupBy("currency", F.to_date("payment_timestamp").alias("date_day"))
             .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("payments")))
    rates = exchange_rates.select("currency", "rate_day", "rate").distinct()
    following = F.lead("rate_day").over(Window.partitionBy("currency").orderBy("rate_day"))
    rates = rates.select(F.col("currency").alias("_currency"), "rate_day", "rate", following.alias("_until"))
    known = ((F.col("currency") == F.col("_currency")) & (F.col("date_day") >= F.col("rate_day"))
             & (F.col("_until").isNull() | (F.col("date_day") < F.col("_until"))))
    converted = F.col("rate").isNotNull()
    value = F.col("amount").cast("decimal(20,2)") * F.col("rate").cast("decimal(14,8)")
    return (daily.join(rates, known, "left").groupBy("date_day")
            .agg(F.coalesce(F.round(F.sum(value), 2), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
                 F.coalesce(F.sum(F.when(converted, F.col("payments"))), F.lit(0)).alias("converted_payments"),
                 F.coalesce(F.sum(F.when(~converted, F.col("payments"))), F.lit(0)).alias("unconverted_payments")))


def recent_daily_revenue(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest days of the daily revenue mart, newest first."""
    return mart.orderBy(F.col("date_day").desc()).limit(n)


def top_customers(mart: DataFrame, n: int = 10, nulls_first: bool = False) -> DataFrame:
    """Highest lifetime values; users without successful payments last unless asked otherwise."""
    value = F.col("lifetime_value")
    order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    return mart.orderBy(order, F.col("user_id").asc()).limit(n)


def top_products(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best sellers by units, ties by product id."""
    return mart.orderBy(F.col("units_sold").desc(), F.col("product_id").asc()).limit(n)


def conversion_preview(mart: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of the conversion mart by user id."""
    return mart.orderBy(F.col("user_id").asc()).limit(n)


def recent_metrics(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The latest ``n`` metric rows."""
    return metrics.orderBy(F.col("metric_timestamp").desc(), F.col("metric_id").desc()).limit(n)


def customer_retention(fact_orders: DataFrame) -> DataFrame:
    """Weekly cohorts of users by their first order, and how many of them order again in each later week.

    A user is reduced to the set of weeks with an order before anything is shuffled, so an
    account with a large share of all orders costs no more than the weeks it was active in.
    """
    week = F.to_date(F.date_trunc("week", F.col("order_date")))
    users = (fact_orders.select("user_id", week.alias("week")).groupBy("user_id")
             .agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks")))
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (users.select("cohort_week", F.explode("weeks").alias("week"))
              .groupBy("cohort_week", since.alias("weeks_since")).agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = active.where("weeks_since = 0").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(cohorts, "cohort_week").select(
        "cohort_week", "weeks_since", "active_users", "cohort_users",
        percent_half_up(F.col("active_users"), F.col("cohort_users")).cast("decimal(5,2)").alias("retention_pct"))
