"""Rejected payments are retried on the next run and accepted once their order exists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emporium.plans import jobs
from emporium.plans import upsert as U
from emporium.sources.tables import read_table

NOW = dt.datetime(2025, 10, 25)


def _accepted(spark, root, bronze):
    silver_tables = U.upsert_silver(spark, bronze, read_table(spark, root, "users_clean"),
                                    read_table(spark, root, "products_clean"), read_table(spark, root, "orders_clean"),
                                    NOW)
    gold = U.upsert_gold(spark, silver_tables, read_table(spark, root, "dim_users"), NOW, dt.date(2025, 10, 24))
    return {r["payment_id"] for r in gold.fact_payments.select("payment_id").collect()}


def test_two_runs(spark, sf001):
    bronze = read_table(spark, sf001, "events_raw")
    first = _accepted(spark, sf001, bronze.where(F.col("ingestion_date") <= F.lit(dt.date(2025, 10, 15))))
    second = _accepted(spark, sf001, bronze)
    result = jobs.retry_rejected_facts(spark, sf001).collect()
    by_id = {r["payment_id"]: r["accepted_in_run"] for r in result}
    assert len(by_id) == len(result)
    assert {p for p, run in by_id.items() if run == 1} == first
    assert {p for p, run in by_id.items() if run == 2} == second - first
    assert first - second <= set(by_id)
