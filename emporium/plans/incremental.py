"""Incremental refresh of silver tables from a new slice of bronze.

The latest version of an entity is a maximum over its versions, and a
maximum can be updated from a previous maximum plus new candidates.  The
stored state therefore keeps, next to each current row, the ranking columns
that made it win (event time, ingestion time, event id).  A refresh stages
only the new bronze rows, lets the stored winners of the touched keys compete
with them under the same ranking, and passes every untouched key through.
A late old event in the slice cannot override a newer stored version, and
the result equals a rebuild over all of bronze.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from emporium.operators import silver, staging

#: Staging view and key of each silver table that can be refreshed incrementally.
ENTITIES: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "orders": (staging.stg_orders, "order_id"),
    "payments": (staging.stg_payments, "payment_id"),
    "users": (staging.stg_users, "user_id"),
    "products": (staging.stg_products, "product_id"),
    "shipping": (staging.stg_shipping, "shipment_id"),
}


def silver_state(entity: str, bronze: DataFrame) -> DataFrame:
    """Current rows of ``entity`` with the ranking columns needed for later refreshes."""
    stage, key = ENTITIES[entity]
    return silver.latest_by_key(stage(bronze), key)


def refresh_state(entity: str, state: DataFrame, increment: DataFrame) -> DataFrame:
    """``state`` refreshed with the events of ``increment`` (bronze rows)."""
    stage, key = ENTITIES[entity]
    new = stage(increment).select(*state.columns)
    touched = new.select(key).distinct()
    kept = state.join(touched, key, "left_anti")
    contenders = state.join(touched, key, "left_semi").unionByName(new)
    return kept.unionByName(silver.latest_by_key(contenders, key).select(*state.columns))


def silver_orders_state(bronze: DataFrame) -> DataFrame:
    """Current orders with their ranking columns."""
    return silver_state("orders", bronze)


def refresh_silver_orders(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Order state refreshed with the order events of ``increment``."""
    return refresh_state("orders", state, increment)


def as_silver_orders(state: DataFrame) -> DataFrame:
    """The silver orders columns of an order state table."""
    return state.withColumnRenamed("event_timestamp", "order_timestamp").select(
        "order_id", "user_id", "product_id", "quantity", "unit_price", "total_amount", "currency",
        "order_status", "order_timestamp",
    )
