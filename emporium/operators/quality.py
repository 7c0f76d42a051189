"""Declarative data-quality checks.

Each check returns the offending rows (an empty result passes), so it can be
inspected directly or counted in a report.  ``quality_report`` runs a list of
declared checks and gives one row per check with its failure count: checks on
the same column share one grouping of that column, relationship checks are
anti-joins, and the counts are combined with ``unionByName``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.contracts import ORDER_STATUSES, PAYMENT_STATUSES

WARN_AFTER_SECONDS = 10 * 60
ERROR_AFTER_SECONDS = 30 * 60


def check_not_null(df: DataFrame, column: str, report: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``column`` is NULL (optionally only the ``report`` columns)."""
    bad = df.where(F.col(column).isNull())
    return bad.select(*report) if report else bad


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with their counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values of ``column`` outside ``values`` with counts; NULL is accepted."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_records"))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``field`` of ``parent``."""
    parents = parent.select(F.col(field).alias(column))
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def source_freshness(bronze: DataFrame, now: dt.datetime, warn_after: int = WARN_AFTER_SECONDS,
                     error_after: int = ERROR_AFTER_SECONDS) -> DataFrame:
    """Age of the newest landed row, graded ``pass``, ``warn`` or ``error``."""
    newest = bronze.agg(F.max("ingestion_ts").alias("max_loaded_at"))
    age_micros = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("max_loaded_at")
    status = (
        F.when(age_micros > error_after * 1_000_000, "error")
        .when(age_micros > warn_after * 1_000_000, "warn")
        .otherwise("pass")
    )
    return newest.select(
        "max_loaded_at",
        (age_micros / F.lit(1_000_000.0)).alias("age_seconds"),
        status.alias("status"),
    )


@dataclass(frozen=True)
class Check:
    kind: str  # not_null, unique, accepted_values or relationships
    model: str
    column: str
    values: tuple[str, ...] = ()
    parent: str | None = None
    parent_field: str | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.model}_{self.column}"

    def failures(self, tables: dict[str, DataFrame]) -> DataFrame:
        df = tables[self.model]
        if self.kind == "not_null":
            return check_not_null(df, self.column)
        if self.kind == "unique":
            return check_unique(df, self.column)
        if self.kind == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        if self.kind == "relationships":
            return check_relationships(df, self.column, tables[self.parent], self.parent_field)
        raise ValueError(f"unknown check kind {self.kind!r}")


def declared_checks() -> list[Check]:
    """The 29 declared checks on the staging views and the rebuilt gold tables."""
    checks: list[Check] = []
    for model in ("stg_orders", "stg_payments", "stg_users", "stg_products", "stg_shipping"):
        checks.append(Check("not_null", model, "event_id"))
        checks.append(Check("unique", model, "event_id"))
        if model == "stg_orders":
            checks.append(Check("accepted_values", model, "order_status", ORDER_STATUSES))
        if model == "stg_payments":
            checks.append(Check("accepted_values", model, "payment_status", PAYMENT_STATUSES))
        if model == "stg_users":
            checks.append(Check("not_null", model, "email"))
    for model, column in (("dim_users", "user_id"), ("dim_products", "product_id"), ("dim_date", "date_day"),
                          ("fact_orders", "order_id"), ("fact_payments", "payment_id"),
                          ("fact_shipping", "shipment_id")):
        checks.append(Check("not_null", model, column))
        checks.append(Check("unique", model, column))
        if model == "fact_orders":
            checks.append(Check("relationships", model, "user_id", parent="dim_users", parent_field="user_id"))
            checks.append(Check("relationships", model, "product_id", parent="dim_products",
                                parent_field="product_id"))
        if model in ("fact_payments", "fact_shipping"):
            checks.append(Check("relationships", model, "order_id", parent="fact_orders", parent_field="order_id"))
    return checks


def _column_failures(df: DataFrame, column: str, checks: Sequence[Check]) -> DataFrame:
    """Failures of the not-null, unique and accepted-values checks of one column, in one pass.

    Grouping by the column gives the NULL group (not-null failures), the
    values seen more than once (uniqueness failures) and the distinct values
    outside the accepted list, all from the same per-value counts.
    """
    counts = df.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    present = F.col("_value").isNotNull()
    measures = []
    for check in checks:
        if check.kind == "not_null":
            failed = F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0))
        elif check.kind == "unique":
            failed = F.count(F.when(present & (F.col("_n") > 1), 1))
        else:
            failed = F.count(F.when(present & ~F.col("_value").isin(*check.values), 1))
        measures.append(failed.cast("bigint").alias(check.name))
    wide = counts.agg(*measures)
    return wide.unpivot([], [c.name for c in checks], "check_name", "failures")


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """One row per check: failures, should_warn and should_error (both true when failures > 0).

    Checks on the same column of the same table share one grouping; each
    relationship check is one anti-join.
    """
    checks = list(checks or declared_checks())
    by_column: dict[tuple[str, str], list[Check]] = {}
    parts = []
    for check in checks:
        if check.kind == "relationships":
            counted = check.failures(tables).agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(check.name).alias("check_name"), "failures")
            parts.append(counted)
        else:
            by_column.setdefault((check.model, check.column), []).append(check)
    for (model, column), column_checks in by_column.items():
        parts.append(_column_failures(tables[model], column, column_checks))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    order = F.create_map(*[x for i, c in enumerate(checks) for x in (F.lit(c.name), F.lit(i))])
    failed = F.col("failures") > 0
    return rows.select("check_name", "failures", failed.alias("should_warn"), failed.alias("should_error")) \
        .orderBy(F.element_at(order, F.col("check_name")))
