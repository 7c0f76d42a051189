"""The upsert path: scheduled merges of bronze into silver and of silver into gold.

Unlike the rebuild path, these tables are merged: rows are inserted or
overwritten by key, audit columns record when, surrogate keys never change,
and facts are loaded only under their key rules.  Rejected facts are returned
to the caller and retried on the next run, so a payment that arrives before
its order is loaded once the order is.

Each function is a DataFrame transformation; :func:`upsert_silver` and
:func:`upsert_gold` compose them in schedule order (users and products, then
orders, payments and shipments; then dimensions, calendar and facts).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import constraints as C
from emporium.operators import gold, silver, staging
from emporium.operators.merge import fill_new_ids, insert_if_absent, keyed_upsert
from emporium.sources.tables import empty_table

USER_UPDATES = ["email", "full_name", "city", "country", "signup_ts", "is_active", "event_timestamp"]
PRODUCT_UPDATES = ["sku", "product_name", "category", "unit_price", "is_active", "event_timestamp"]
ORDER_UPDATES = ["user_id", "product_id", "quantity", "unit_price", "total_amount", "currency",
                 "order_status", "order_timestamp", "source_event_id"]
PAYMENT_UPDATES = ["order_id", "user_id", "amount", "currency", "payment_method", "payment_status",
                   "payment_timestamp", "source_event_id"]
SHIPPING_UPDATES = ["order_id", "carrier", "shipping_status", "estimated_delivery_date", "shipped_timestamp",
                    "delivered_timestamp", "source_event_id"]
DIM_USER_UPDATES = ["email", "full_name", "city", "country", "signup_ts", "is_active"]
DIM_PRODUCT_UPDATES = ["sku", "product_name", "category", "unit_price", "is_active"]


def upsert_users_clean(target: DataFrame, bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the latest user event per user into silver users."""
    source = silver.silver_users(staging.stg_users(bronze)).withColumns({
        "email": F.coalesce("email", F.lit("unknown@example.com")),
        "full_name": F.coalesce("full_name", F.lit("Unknown User")),
    })
    return keyed_upsert(target, source, "user_id", USER_UPDATES, now)


def product_rows(bronze: DataFrame) -> DataFrame:
    """The latest product event per product, as silver products take it."""
    return silver.silver_products(staging.stg_products(bronze)).withColumn(
        "product_name", F.coalesce("product_name", F.lit("Unknown Product"))
    )


def order_rows(bronze: DataFrame) -> DataFrame:
    """The latest order event per order, with the event that set it."""
    return silver.silver_orders(staging.stg_orders(bronze), with_source_event=True)


def payment_rows(bronze: DataFrame) -> DataFrame:
    """The latest payment event per payment, with the event that set it."""
    return silver.silver_payments(staging.stg_payments(bronze), with_source_event=True)


def shipping_rows(bronze: DataFrame) -> DataFrame:
    """The latest shipping event per shipment, with default carrier and status."""
    return silver.silver_shipping(staging.stg_shipping(bronze), with_source_event=True).withColumns({
        "carrier": F.coalesce("carrier", F.lit("UNKNOWN")),
        "shipping_status": F.coalesce("shipping_status", F.lit("PENDING")),
    })


def upsert_products_clean(target: DataFrame, bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the latest product event per product into silver products."""
    return keyed_upsert(target, product_rows(bronze), "product_id", PRODUCT_UPDATES, now)


def upsert_orders_clean(target: DataFrame, bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the latest order event per order, recording the event that set it."""
    return keyed_upsert(target, order_rows(bronze), "order_id", ORDER_UPDATES, now)


def upsert_payments_clean(target: DataFrame, bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the latest payment event per payment."""
    return keyed_upsert(target, payment_rows(bronze), "payment_id", PAYMENT_UPDATES, now)


def upsert_shipping_clean(target: DataFrame, bronze: DataFrame, now: dt.datetime) -> DataFrame:
    """Merge the latest shipping event per shipment, with default carrier and status."""
    return keyed_upsert(target, shipping_rows(bronze), "shipment_id", SHIPPING_UPDATES, now)


@dataclass(frozen=True)
class UniqueRule:
    """A silver table whose rows may not share a value beside the key."""

    rows: Callable[[DataFrame], DataFrame]
    key: str
    updates: list[str]
    column: str


UNIQUE_RULES = {
    "products_clean": UniqueRule(product_rows, "product_id", PRODUCT_UPDATES, "sku"),
    "orders_clean": UniqueRule(order_rows, "order_id", ORDER_UPDATES, "source_event_id"),
    "payments_clean": UniqueRule(payment_rows, "payment_id", PAYMENT_UPDATES, "source_event_id"),
    "shipping_clean": UniqueRule(shipping_rows, "shipment_id", SHIPPING_UPDATES, "source_event_id"),
}


def upsert_dim_users(target: DataFrame, users_clean: DataFrame, now: dt.datetime) -> DataFrame:
    """Type-1 merge of silver users into the user dimension; new users get new keys."""
    merged = keyed_upsert(target, users_clean, "user_id", DIM_USER_UPDATES, now)
    return fill_new_ids(merged, target, "user_sk", ["user_id"])


def upsert_dim_products(target: DataFrame, products_clean: DataFrame, now: dt.datetime) -> DataFrame:
    """Type-1 merge of silver products into the product dimension; new products get new keys."""
    merged = keyed_upsert(target, products_clean, "product_id", DIM_PRODUCT_UPDATES, now)
    return fill_new_ids(merged, target, "product_sk", ["product_id"])


def extend_dim_date(spark: SparkSession, target: DataFrame, today: dt.date) -> DataFrame:
    """Add the calendar days around ``today`` that the calendar lacks (it grows, never rolls)."""
    return insert_if_absent(target, gold.dim_date(spark, today), "date_day")


@dataclass
class FactLoad:
    """Result of loading one fact: the merged table and the rows held back."""

    table: DataFrame
    rejected: DataFrame


def _load_fact(target: DataFrame, rows: DataFrame, key: str, parents: dict[str, DataFrame],
               now: dt.datetime, strict: bool) -> FactLoad:
    accepted, rejected = C.enforce_constraints(rows, key, parents)
    if strict:
        C.raise_on_rejects(rejected, key)
    updates = [c for c in rows.columns if c != key]
    return FactLoad(keyed_upsert(target, accepted, key, updates, now), rejected)


def upsert_fact_orders(target: DataFrame, orders_clean: DataFrame, dim_users: DataFrame,
                       dim_products: DataFrame, now: dt.datetime, strict: bool = False) -> FactLoad:
    """Orders whose user and product are in the dimensions, merged into the order fact."""
    rows = gold.fact_order_rows(orders_clean)
    return _load_fact(target, rows, "order_id", {"user_id": dim_users, "product_id": dim_products}, now, strict)


def upsert_fact_payments(target: DataFrame, payments_clean: DataFrame, fact_orders: DataFrame,
                         now: dt.datetime, strict: bool = False) -> FactLoad:
    """Payments whose order is in the order fact, merged into the payment fact."""
    rows = gold.fact_payment_rows(payments_clean)
    return _load_fact(target, rows, "payment_id", {"order_id": fact_orders}, now, strict)


def upsert_fact_shipping(target: DataFrame, shipping_clean: DataFrame, fact_orders: DataFrame,
                         now: dt.datetime, strict: bool = False) -> FactLoad:
    """Shipments whose order is in the order fact, merged into the shipping fact."""
    rows = gold.fact_shipping_rows(shipping_clean)
    return _load_fact(target, rows, "shipment_id", {"order_id": fact_orders}, now, strict)


@dataclass
class SilverTables:
    users_clean: DataFrame
    products_clean: DataFrame
    orders_clean: DataFrame
    payments_clean: DataFrame
    shipping_clean: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return dict(self.__dict__)


def upsert_silver(spark: SparkSession, bronze: DataFrame, users_clean: DataFrame, products_clean: DataFrame,
                  orders_clean: DataFrame, now: dt.datetime, payments_clean: DataFrame | None = None,
                  shipping_clean: DataFrame | None = None) -> SilverTables:
    """All five silver merges, users and products first."""
    return SilverTables(
        users_clean=upsert_users_clean(users_clean, bronze, now),
        products_clean=upsert_products_clean(products_clean, bronze, now),
        orders_clean=upsert_orders_clean(orders_clean, bronze, now),
        payments_clean=upsert_payments_clean(
            payments_clean if payments_clean is not None else empty_table(spark, "payments_clean"), bronze, now),
        shipping_clean=upsert_shipping_clean(
            shipping_clean if shipping_clean is not None else empty_table(spark, "shipping_clean"), bronze, now),
    )


@dataclass
class GoldTables:
    dim_users: DataFrame
    dim_products: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame
    fact_payments: DataFrame
    fact_shipping: DataFrame
    rejected: dict[str, DataFrame] = field(default_factory=dict)

    def as_dict(self) -> dict[str, DataFrame]:
        return {k: v for k, v in self.__dict__.items() if k != "rejected"}


def empty_fact(spark: SparkSession, name: str) -> DataFrame:
    schemas = {
        "fact_orders": "order_id string, user_id string, product_id string, order_date date, quantity int, "
                       "total_amount decimal(12,2), order_status string, created_at timestamp, updated_at timestamp",
        "fact_payments": "payment_id string, order_id string, user_id string, payment_date date, "
                         "amount decimal(12,2), payment_method string, payment_status string, "
                         "created_at timestamp, updated_at timestamp",
        "fact_shipping": "shipment_id string, order_id string, shipping_status string, carrier string, "
                         "shipped_date date, delivered_date date, created_at timestamp, updated_at timestamp",
        "dim_date": "date_sk int, date_day date, day_of_week int, month int, quarter int, year int, "
                    "is_weekend boolean",
    }
    return spark.createDataFrame([], schemas[name])


def upsert_gold(spark: SparkSession, silver_tables: SilverTables, dim_users: DataFrame, now: dt.datetime,
                today: dt.date, dim_products: DataFrame | None = None, dim_date: DataFrame | None = None,
                facts: dict[str, DataFrame] | None = None, strict: bool = False,
                publish: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None) -> GoldTables:
    """Dimensions, calendar and the three facts under their key rules.

    ``publish`` (for instance :meth:`TableStore.publish_all`) materialises
    each wave of tables before the next one reads it: the dimensions, then
    the order fact, then the payment and shipping facts.  Without it the
    result stays one lazy plan.
    """
    facts = facts or {}
    materialise = publish or (lambda tables: tables)
    # The two dimension merges number their new keys with small jobs of their own; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        users = pool.submit(upsert_dim_users, dim_users, silver_tables.users_clean, now)
        products = pool.submit(
            upsert_dim_products, dim_products if dim_products is not None else empty_table(spark, "dim_products"),
            silver_tables.products_clean, now)
        dims = materialise({
            "dim_users": users.result(),
            "dim_products": products.result(),
            "dim_date": extend_dim_date(
                spark, dim_date if dim_date is not None else empty_fact(spark, "dim_date"), today),
        })
    orders = upsert_fact_orders(facts.get("fact_orders", empty_fact(spark, "fact_orders")),
                                silver_tables.orders_clean, dims["dim_users"], dims["dim_products"], now, strict)
    order_fact = materialise({"fact_orders": orders.table, "fact_orders_rejected": orders.rejected})
    payments = upsert_fact_payments(facts.get("fact_payments", empty_fact(spark, "fact_payments")),
                                    silver_tables.payments_clean, order_fact["fact_orders"], now, strict)
    shipping = upsert_fact_shipping(facts.get("fact_shipping", empty_fact(spark, "fact_shipping")),
                                    silver_tables.shipping_clean, order_fact["fact_orders"], now, strict)
    other_facts = materialise({
        "fact_payments": payments.table, "fact_payments_rejected": payments.rejected,
        "fact_shipping": shipping.table, "fact_shipping_rejected": shipping.rejected,
    })
    return GoldTables(
        dim_users=dims["dim_users"], dim_products=dims["dim_products"], dim_date=dims["dim_date"],
        fact_orders=order_fact["fact_orders"], fact_payments=other_facts["fact_payments"],
        fact_shipping=other_facts["fact_shipping"],
        rejected={"fact_orders": order_fact["fact_orders_rejected"],
                  "fact_payments": other_facts["fact_payments_rejected"],
                  "fact_shipping": other_facts["fact_shipping_rejected"]},
    )
