"""Star schema of the rebuild path: dimensions, calendar and facts.

The rebuilt dimensions hold every real entity plus a placeholder for every
user or product that an order names but that never sent events of its own,
so no order is lost for want of a dimension row.  Facts keep only rows whose
parents exist; currency does not reach the facts and cancelled orders stay.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.money import MONEY

PLACEHOLDER_EMAIL_DOMAIN = "@unknown.local"
PLACEHOLDER_CATEGORY = "Unknown"

DIM_USER_COLUMNS = ["user_id", "email", "full_name", "city", "country", "signup_ts", "is_active"]
DIM_PRODUCT_COLUMNS = ["product_id", "sku", "product_name", "category", "unit_price", "is_active"]


def _keep_best(candidates: DataFrame, key: str, ranking: list, columns: list[str]) -> DataFrame:
    """Per key, the candidate with the greatest ranking struct (aggregates map-side)."""
    best = F.max(F.struct(*ranking, *[F.col(c) for c in columns if c != key])).alias("_best")
    return candidates.groupBy(key).agg(best).select(
        *[F.col(key) if c == key else F.col(f"_best.{c}").alias(c) for c in columns]
    )


def dim_users(silver_users: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Real users plus a placeholder per ordering user; real profiles win.

    Per user: a row whose email does not end in ``@unknown.local`` (a NULL
    email counts as real) first, then the latest ``signup_ts`` (NULLs last),
    then the real row.
    """
    real = silver_users.select(*DIM_USER_COLUMNS).withColumn("_real", F.lit(1))
    ordering_users = silver_orders.select("user_id").distinct()
    placeholders = ordering_users.select(
        "user_id",
        F.concat_ws("", F.col("user_id"), F.lit(PLACEHOLDER_EMAIL_DOMAIN)).alias("email"),
        F.col("user_id").alias("full_name"),
        F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("timestamp").alias("signup_ts"),
        F.lit(True).alias("is_active"),
        F.lit(0).alias("_real"),
    )
    candidates = real.unionByName(placeholders)
    email = F.col("email")
    ranking = [
        F.coalesce(~email.endswith(PLACEHOLDER_EMAIL_DOMAIN), F.lit(True)).alias("_r1"),
        F.col("signup_ts").isNotNull().alias("_r2"),
        F.col("signup_ts").alias("_r3"),
        F.col("_real").alias("_r4"),
    ]
    return _keep_best(candidates, "user_id", ranking, DIM_USER_COLUMNS)


def dim_products(silver_products: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Real products plus a placeholder per ordered product; real entries win.

    Per product: a category other than ``Unknown`` (NULL counts as real)
    first, then the higher unit price, then the real row.
    """
    real = silver_products.select(*DIM_PRODUCT_COLUMNS).withColumn("_real", F.lit(1))
    ordered = silver_orders.select("product_id").distinct()
    placeholders = ordered.select(
        "product_id",
        F.concat_ws("", F.lit("SKU-"), F.replace(F.col("product_id"), F.lit("PRD-"), F.lit(""))).alias("sku"),
        F.col("product_id").alias("product_name"),
        F.lit(PLACEHOLDER_CATEGORY).alias("category"),
        F.lit(Decimal("0.00")).cast(MONEY).alias("unit_price"),
        F.lit(True).alias("is_active"),
        F.lit(0).alias("_real"),
    )
    candidates = real.unionByName(placeholders)
    ranking = [
        F.coalesce(F.col("category") != PLACEHOLDER_CATEGORY, F.lit(True)).alias("_r1"),
        F.col("unit_price").isNotNull().alias("_r2"),
        F.col("unit_price").alias("_r3"),
        F.col("_real").alias("_r4"),
    ]
    return _keep_best(candidates, "product_id", ranking, DIM_PRODUCT_COLUMNS)


def dim_date(spark: SparkSession, today: dt.date, days_each_side: int = 365) -> DataFrame:
    """Calendar of ``today`` plus and minus ``days_each_side`` days (731 rows by default)."""
    offsets = spark.range(-days_each_side, days_each_side + 1)
    day = F.date_add(F.lit(today), F.col("id").cast("int"))
    return offsets.select(day.alias("date_day")).select(
        F.date_format("date_day", "yyyyMMdd").cast("int").alias("date_sk"),
        "date_day",
        (F.weekday("date_day") + 1).alias("day_of_week"),
        F.month("date_day").alias("month"),
        F.quarter("date_day").alias("quarter"),
        F.year("date_day").alias("year"),
        (F.weekday("date_day") >= 5).alias("is_weekend"),
    )


FACT_ORDER_COLUMNS = ["order_id", "user_id", "product_id", "order_date", "quantity", "total_amount", "order_status"]
FACT_PAYMENT_COLUMNS = ["payment_id", "order_id", "user_id", "payment_date", "amount", "payment_method", "payment_status"]
FACT_SHIPPING_COLUMNS = ["shipment_id", "order_id", "shipping_status", "carrier", "shipped_date", "delivered_date"]


def fact_order_rows(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "user_id", "product_id",
        F.to_date("order_timestamp").alias("order_date"),
        "quantity", "total_amount", "order_status",
    )


def fact_payment_rows(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id", "order_id", "user_id",
        F.to_date("payment_timestamp").alias("payment_date"),
        "amount", "payment_method", "payment_status",
    )


def fact_shipping_rows(shipping: DataFrame) -> DataFrame:
    return shipping.select(
        "shipment_id", "order_id", "shipping_status", "carrier",
        F.to_date("shipped_timestamp").alias("shipped_date"),
        F.to_date("delivered_timestamp").alias("delivered_date"),
    )


def fact_orders(silver_orders: DataFrame, dim_users: DataFrame | None = None,
                dim_products: DataFrame | None = None) -> DataFrame:
    """Orders whose user and product are in the dimensions.

    When the dimensions were rebuilt from the same silver orders (pass
    ``None``), they hold a row for every non-NULL user and product an order
    names, so membership reduces to a NULL test and the two semi-joins over
    the largest table are skipped.
    """
    orders = silver_orders
    if dim_users is None:
        orders = orders.where(F.col("user_id").isNotNull())
    else:
        orders = orders.join(dim_users.select("user_id"), "user_id", "left_semi")
    if dim_products is None:
        orders = orders.where(F.col("product_id").isNotNull())
    else:
        orders = orders.join(dim_products.select("product_id"), "product_id", "left_semi")
    return fact_order_rows(orders).select(*FACT_ORDER_COLUMNS)


def fact_payments(silver_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Payments whose order is in the order fact; orphans are dropped."""
    paid = silver_payments.join(fact_orders.select("order_id"), "order_id", "left_semi")
    return fact_payment_rows(paid).select(*FACT_PAYMENT_COLUMNS)


def fact_shipping(silver_shipping: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Shipments whose order is in the order fact."""
    shipped = silver_shipping.join(fact_orders.select("order_id"), "order_id", "left_semi")
    return fact_shipping_rows(shipped).select(*FACT_SHIPPING_COLUMNS)
