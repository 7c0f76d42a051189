"""Type-1 merges, stable surrogate keys, key rules and reruns of the upsert path."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from emporium.operators import constraints as C
from emporium.operators.merge import keyed_upsert
from emporium.plans import upsert as U
from emporium.sources.tables import read_table

NOW = dt.datetime(2025, 10, 25)
LATER = dt.datetime(2025, 10, 26)


def test_keyed_upsert_overwrites_listed_columns_and_keeps_created_at(spark):
    target = spark.createDataFrame(
        [("k1", "old", "keep", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1)),
         ("k2", "old2", "keep2", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2))],
        "k string, a string, b string, created_at timestamp, updated_at timestamp")
    source = spark.createDataFrame([("k1", None, "ignored"), ("k3", "new", "new_b")], "k string, a string, b string")
    rows = {r["k"]: r for r in keyed_upsert(target, source, "k", ["a"], NOW).collect()}
    assert (rows["k1"]["a"], rows["k1"]["b"], rows["k1"]["created_at"], rows["k1"]["updated_at"]) == (
        None, "keep", dt.datetime(2025, 1, 1), NOW)
    assert rows["k2"]["updated_at"] == dt.datetime(2025, 1, 2)
    assert (rows["k3"]["a"], rows["k3"]["b"], rows["k3"]["created_at"]) == ("new", "new_b", NOW)


def _without_updated(df, key):
    return sorted(tuple(r) for r in df.drop("updated_at").orderBy(key).collect())


def test_second_silver_run_changes_only_updated_at(spark, sf001):
    bronze = read_table(spark, sf001, "events_raw")
    first = U.upsert_users_clean(read_table(spark, sf001, "users_clean"), bronze, NOW)
    second = U.upsert_users_clean(first, bronze, LATER)
    assert _without_updated(first, "user_id") == _without_updated(second, "user_id")
    assert first.count() == first.select("user_id").distinct().count()


def test_surrogate_keys_are_stable_and_new_ones_are_above(spark, sf001):
    dims = read_table(spark, sf001, "dim_users")
    users = read_table(spark, sf001, "users_clean")
    merged = U.upsert_dim_users(dims, users, NOW)
    old = {r["user_id"]: r["user_sk"] for r in dims.collect()}
    new = {r["user_id"]: r["user_sk"] for r in merged.collect()}
    assert all(new[u] == sk for u, sk in old.items())
    top = max(old.values())
    assert all(sk > top for u, sk in new.items() if u not in old)
    assert len(set(new.values())) == len(new)
    again = {r["user_id"]: r["user_sk"] for r in U.upsert_dim_users(merged, users, LATER).collect()}
    assert again == new


def test_constraint_reasons_in_rule_order(spark):
    candidates = spark.createDataFrame(
        [(None, "O1"), ("P1", "O1"), ("P1", "O1"), ("P2", None), ("P3", "O9"), ("P4", "O1")],
        "payment_id string, order_id string")
    parents = spark.createDataFrame([("O1",)], "order_id string")
    accepted, rejected = C.enforce_constraints(candidates, "payment_id", {"order_id": parents})
    assert [r["payment_id"] for r in accepted.collect()] == ["P4"]
    assert sorted((r["payment_id"] or "", r["reason"]) for r in rejected.collect()) == [
        ("", "null_key"), ("P1", "duplicate_key"), ("P1", "duplicate_key"), ("P2", "missing_parent"),
        ("P3", "missing_parent")]


def test_strict_mode_raises(spark):
    candidates = spark.createDataFrame([("P1", "O9")], "payment_id string, order_id string")
    parents = spark.createDataFrame([("O1",)], "order_id string")
    _, rejected = C.enforce_constraints(candidates, "payment_id", {"order_id": parents})
    try:
        C.raise_on_rejects(rejected, "payment")
    except C.ConstraintViolation as e:
        assert "1 payment rows rejected" in str(e)
    else:
        raise AssertionError("expected a ConstraintViolation")


def test_upsert_payments_then_facts_accept_only_known_orders(spark, sf001):
    bronze = read_table(spark, sf001, "events_raw")
    silver_tables = U.upsert_silver(spark, bronze, read_table(spark, sf001, "users_clean"),
                                    read_table(spark, sf001, "products_clean"),
                                    read_table(spark, sf001, "orders_clean"), NOW)
    gold = U.upsert_gold(spark, silver_tables, read_table(spark, sf001, "dim_users"), NOW, dt.date(2025, 10, 24))
    orders = gold.fact_orders.select("order_id")
    assert gold.fact_payments.join(orders, "order_id", "left_anti").count() == 0
    assert gold.fact_shipping.join(orders, "order_id", "left_anti").count() == 0
    payments = silver_tables.payments_clean.count()
    assert gold.fact_payments.count() + gold.rejected["fact_payments"].count() == payments
    assert gold.dim_date.count() == 731
    assert gold.fact_orders.where(F.col("created_at") != F.lit(NOW)).count() == 0


def test_incremental_refresh_equals_a_rebuild_for_every_entity(spark, sf001):
    import datetime as dt_

    from emporium.plans import incremental as Inc

    bronze = read_table(spark, sf001, "events_raw")
    cut = F.lit(dt_.date(2025, 10, 12))
    for entity in Inc.ENTITIES:
        state = Inc.silver_state(entity, bronze.where(F.col("ingestion_date") <= cut))
        refreshed = Inc.refresh_state(entity, state, bronze.where(F.col("ingestion_date") > cut))
        rebuilt = Inc.silver_state(entity, bronze)
        cols = rebuilt.columns
        assert Counter(map(tuple, refreshed.select(*cols).collect())) == Counter(map(tuple, rebuilt.collect())), entity
