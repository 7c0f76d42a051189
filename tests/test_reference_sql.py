"""Every job with reference SQL returns exactly the rows of its DuckDB query."""

from __future__ import annotations

import pytest

from emporium.plans import jobs
from emporium.plans.oracle import ORACLE_SQL
from oracle_compare import compare, duckdb_connection


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_connection(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    ok, message = compare(getattr(jobs, name)(spark, sf001), duck, ORACLE_SQL[name])
    assert ok, message


@pytest.mark.parametrize("name", ["stg_users", "stg_shipping", "daily_revenue", "events_per_minute",
                                  "carrier_delivery_performance", "kpi_daily_orders"])
def test_reference_sql_does_not_depend_on_the_session_time_zone(spark, sf001, name):
    duck = duckdb_connection(sf001, time_zone="Asia/Kolkata")
    ok, message = compare(getattr(jobs, name)(spark, sf001), duck, ORACLE_SQL[name])
    assert ok, message


def test_rebuild_on_the_smallest_tables(spark, sf0001):
    duck = duckdb_connection(sf0001)
    for name in ("daily_revenue", "customer_lifetime_value", "conversion_rate", "dim_users", "dim_products"):
        ok, message = compare(getattr(jobs, name)(spark, sf0001), duck, ORACLE_SQL[name])
        assert ok, f"{name}: {message}"


@pytest.mark.parametrize("name", ["silver_orders", "silver_users", "dim_users", "dim_products", "fact_payments",
                                  "daily_revenue", "customer_lifetime_value", "conversion_rate",
                                  "upsert_users_clean", "upsert_fact_orders", "check_unique", "flag_late_events",
                                  "events_per_minute", "order_timeline", "daily_order_status",
                                  "erase_closed_accounts"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/odd"
    ok, message = compare(getattr(jobs, name)(spark, root), duckdb_connection(root), ORACLE_SQL[name])
    assert ok, message
