"""The rebuild path: staging, silver, gold and marts recomputed from bronze.

``RebuildPlan`` builds each layer lazily from the one below and memoises the
DataFrames, so a job asks only for what it needs and Catalyst plans the
whole chain.  ``publish_all`` materialises every table in dependency order
through a :class:`TableStore`: each table is written as a new version and read
back before the next layer uses it, so silver orders are computed once and
reused by the dimensions and the facts, and a failed run leaves the previous
versions readable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import gold, marts, silver, staging
from emporium.sources.store import TableStore

#: Tables of a full rebuild in waves: each wave depends only on earlier ones.
REBUILD_WAVES = [
    ["silver_users", "silver_products", "silver_orders", "silver_payments", "silver_shipping", "dim_date"],
    ["dim_users", "dim_products", "fact_orders"],
    ["fact_payments", "fact_shipping", "top_selling_products"],
    ["daily_revenue", "customer_lifetime_value", "conversion_rate"],
]

#: Tables of a full rebuild, in the order they are reported.
REBUILD_TABLES = [
    "silver_users", "silver_products", "silver_orders", "silver_payments", "silver_shipping",
    "dim_users", "dim_products", "dim_date", "fact_orders", "fact_payments", "fact_shipping",
    "daily_revenue", "customer_lifetime_value", "top_selling_products", "conversion_rate",
]


class RebuildPlan:
    """Lazily built tables of the rebuild path over one bronze DataFrame."""

    def __init__(self, spark: SparkSession, bronze: DataFrame, today: dt.date | None = None,
                 store: TableStore | None = None):
        self.spark = spark
        self.bronze = bronze
        self.today = today
        self.store = store
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = self._build(name)
            if self.store is not None and name in REBUILD_TABLES:
                df = self.store.publish(name, df)
            self._tables[name] = df
        return self._tables[name]

    def build_wave(self, names: list[str], threads: int = 4) -> None:
        """Build (and publish) tables that do not depend on each other side by side."""
        pending = [n for n in names if n not in self._tables]
        if self.store is None or len(pending) < 2:
            for name in pending:
                self[name]
            return
        built = self.store.publish_all({name: self._build(name) for name in pending}, threads=threads)
        self._tables.update(built)

    def _build(self, name: str) -> DataFrame:
        if name in staging.STAGING:
            return staging.STAGING[name](self.bronze)
        builders = {
            "silver_orders": lambda: silver.silver_orders(self["stg_orders"]),
            "silver_payments": lambda: silver.silver_payments(self["stg_payments"]),
            "silver_users": lambda: silver.silver_users(self["stg_users"]),
            "silver_products": lambda: silver.silver_products(self["stg_products"]),
            "silver_shipping": lambda: silver.silver_shipping(self["stg_shipping"]),
            "dim_users": lambda: gold.dim_users(self["silver_users"], self["silver_orders"]),
            "dim_products": lambda: gold.dim_products(self["silver_products"], self["silver_orders"]),
            "dim_date": lambda: gold.dim_date(self.spark, self._today()),
            # The rebuilt dimensions cover every ordering user and product.
            "fact_orders": lambda: gold.fact_orders(self["silver_orders"]),
            "fact_payments": lambda: gold.fact_payments(self["silver_payments"], self["fact_orders"]),
            "fact_shipping": lambda: gold.fact_shipping(self["silver_shipping"], self["fact_orders"]),
            "daily_revenue": lambda: marts.daily_revenue(self["fact_payments"]),
            "customer_lifetime_value": lambda: marts.customer_lifetime_value(
                self["fact_orders"], self["fact_payments"]),
            "top_selling_products": lambda: marts.top_selling_products(
                self["fact_orders"], self["dim_products"]),
            "conversion_rate": lambda: marts.conversion_rate(self["fact_orders"], self["fact_payments"]),
        }
        if name not in builders:
            raise KeyError(f"unknown rebuild table {name!r}")
        return builders[name]()

    def _today(self) -> dt.date:
        if self.today is None:
            raise ValueError("the calendar needs a 'today' date")
        return self.today

    def publish_staging_views(self) -> None:
        """Register the staging models as temporary views."""
        for name in staging.STAGING:
            self[name].createOrReplaceTempView(name)

    def publish_all(self, threads: int = 4) -> dict[str, DataFrame]:
        """Materialise every rebuild table, wave by wave, up to ``threads`` jobs at a time."""
        self.publish_staging_views()
        for wave in REBUILD_WAVES:
            self.build_wave(wave, threads)
        return {name: self[name] for name in REBUILD_TABLES}
