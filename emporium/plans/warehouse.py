"""Scheduled runs on one lasting warehouse: each builds on what the run before it stored."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import bronze as B
from emporium.operators import ingest as I
from emporium.operators import metrics as X
from emporium.plans import upsert as U
from emporium.sources.store import TableStore
from emporium.sources.tables import SCHEMAS, empty_table, schema_of

FACTS = ("fact_orders", "fact_payments", "fact_shipping")


def run_warehouse(spark: SparkSession, store: TableStore, first: Callable[[str], DataFrame | None], messages: DataFrame,
                  now: dt.datetime, today: dt.date) -> None:
    """Land ``messages``, merge silver and gold into the stored tables, append the KPIs, then switch to the result.

    ``store`` is a lasting one; a table that it lacks begins as ``first`` gives it, or empty.
    Silver payments and shipments keep every row, so facts that were rejected for a missing
    order come up again in each run, and ``recovered_facts`` lists the rejects of the last run
    that this one has accepted.  A run that breaks off leaves all tables as they were.
    """
    def stored(name: str) -> DataFrame:
        if store.exists(name):
            return store.read(name)
        table = first(name)
        if table is not None:
            return table
        return empty_table(spark, name) if name in SCHEMAS else U.empty_fact(spark, name)

    routed = store.publish("routed_messages", I.route(messages))
    accepted, rejected = I.split_messages(routed)
    letters = [store.read("dead_letters")] if store.exists("dead_letters") else []
    for earlier in letters:
        rejected = earlier.unionByName(rejected.join(earlier.select(*I.MESSAGE_KEY), I.MESSAGE_KEY, "left_anti"))
    store.publish("dead_letters", rejected)
    if store.exists("events_raw_days"):
        landed = B.merged_days(store.read_days("events_raw", schema_of("events_raw"), "ingestion_date"), accepted)
    else:
        landed = B.merge_into_bronze(stored("events_raw"), accepted)
    bronze = store.publish_days("events_raw", landed, "ingestion_date", ["topic_name"])

    silver = U.upsert_silver(spark, bronze, *[stored(n) for n in ("users_clean", "products_clean", "orders_clean")], now,
                             stored("payments_clean"), stored("shipping_clean"))
    silver = U.SilverTables(**store.publish_all(silver.as_dict()))
    waiting = {n: store.read(f"{n}_rejected") for n in FACTS if store.exists(f"{n}_rejected")}
    gold = U.upsert_gold(spark, silver, stored("dim_users"), now, today, stored("dim_products"), stored("dim_date"),
                         {n: stored(n) for n in FACTS}, publish=store.publish_all)
    tables = gold.as_dict()
    recovered = [rows.join(tables[n], rows.columns[0], "left_semi")
                 .select(F.lit(n).alias("table_name"), F.col(rows.columns[0]).alias("row_key"), F.lit(now).alias("accepted_at"))
                 for n, rows in waiting.items()]
    for i, rows in enumerate(recovered):
        recovered[0] = rows if i == 0 else recovered[0].unionByName(rows)
    if recovered:
        store.publish("recovered_facts", recovered[0])

    kpis = X.kpi_daily_revenue(tables["fact_payments"], today, now).unionByName(
        X.kpi_daily_orders(tables["fact_orders"], today, now))
    series = stored("pipeline_metrics")
    store.publish("pipeline_metrics", series.unionByName(X.append_metrics(series, kpis, now)))
    store.switch()
