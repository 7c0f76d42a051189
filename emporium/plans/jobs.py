"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, root)``, where ``root`` is the folder holding the
warehouse tables as ``<name>.parquet``; scheduling parameters are keyword
arguments whose defaults are those of the scheduled run over the current
snapshot (gold run at midnight after 2025-10-24).  Jobs that own a stored
table publish it as a new version in a :class:`TableStore` under the
session's checkpoint folder and return it read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import bronze as B
from emporium.operators import constraints as C
from emporium.operators import deadletters as D
from emporium.operators import drift as Dr
from emporium.operators import history as H
from emporium.operators import ingest as I
from emporium.operators import lifecycle as L
from emporium.operators import marts as M
from emporium.operators import metrics as X
from emporium.operators import operations as Ops
from emporium.operators import privacy as P
from emporium.operators import quality as Q
from emporium.operators import staging as S
from emporium.functions.money import risk_score
from emporium.operators.contracts import ORDER_STATUSES
from emporium.operators.merge import keyed_upsert
from emporium.plans import incremental as Inc
from emporium.plans import upsert as U
from emporium.plans.rebuild import REBUILD_TABLES, RebuildPlan
from emporium.plans.warehouse import run_warehouse
from emporium.session import configure
from emporium.sources import messages as msg
from emporium.sources.store import TableStore
from emporium.sources.tables import empty_table, read_table, table_path
from emporium.streaming import alerts as SA
from emporium.streaming import deadletters as SD
from emporium.streaming import ingest as SI
from emporium.streaming import metrics as SM
from emporium.streaming import sales as SS

UTC = dt.timezone.utc

#: Reporting day and run time of the scheduled gold run.
REPORT_DAY = dt.date(2025, 10, 24)
RUN_AT = dt.datetime(2025, 10, 25, 0, 0, tzinfo=UTC)
#: Day and time at which the message-side monitoring is reported.
MONITOR_DAY = dt.date(2025, 10, 31)
MONITOR_AT = dt.datetime(2025, 11, 1, 0, 0, tzinfo=UTC)
#: Time at which bronze freshness is checked.
FRESHNESS_AT = dt.datetime(2025, 10, 25, 0, 20, tzinfo=UTC)


def _start(spark: SparkSession) -> TableStore:
    configure(spark)
    return TableStore.for_session(spark)


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "events_raw")


def _plan(spark: SparkSession, root: str, today: dt.date = REPORT_DAY) -> RebuildPlan:
    return RebuildPlan(spark, _bronze(spark, root), today=today)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_messages")


# --- staging, silver, gold and marts of the rebuild path -----------------------------------------

def _rebuilt(name: str, spark: SparkSession, root: str, publish: bool = True) -> DataFrame:
    store = _start(spark)
    df = _plan(spark, root)[name]
    return store.publish(name, df) if publish else df


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed order events of bronze (a view: not stored)."""
    return _rebuilt("stg_orders", spark, root, publish=False)


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment events of bronze (a view)."""
    return _rebuilt("stg_payments", spark, root, publish=False)


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    """Typed user events of bronze (a view)."""
    return _rebuilt("stg_users", spark, root, publish=False)


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Typed product catalog events of bronze (a view)."""
    return _rebuilt("stg_products", spark, root, publish=False)


def stg_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Typed shipping events of bronze (a view)."""
    return _rebuilt("stg_shipping", spark, root, publish=False)


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each order, replacing the stored silver orders."""
    return _rebuilt("silver_orders", spark, root)


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each payment."""
    return _rebuilt("silver_payments", spark, root)


def silver_users(spark: SparkSession, root: str) -> DataFrame:
    """Current profile of each user."""
    return _rebuilt("silver_users", spark, root)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Current catalog entry of each product."""
    return _rebuilt("silver_products", spark, root)


def silver_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each shipment."""
    return _rebuilt("silver_shipping", spark, root)


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """User dimension with placeholders for ordering users without a profile."""
    return _rebuilt("dim_users", spark, root)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension with placeholders for ordered products without a catalog entry."""
    return _rebuilt("dim_products", spark, root)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact of the rebuild."""
    return _rebuilt("fact_orders", spark, root)


def fact_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment fact of the rebuild (orphan payments dropped)."""
    return _rebuilt("fact_payments", spark, root)


def fact_shipping(spark: SparkSession, root: str) -> DataFrame:
    """Shipping fact of the rebuild."""
    return _rebuilt("fact_shipping", spark, root)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue mart per day of successful payments."""
    return _rebuilt("daily_revenue", spark, root)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime-value mart per ordering user."""
    return _rebuilt("customer_lifetime_value", spark, root)


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    """Best-seller mart over all orders."""
    stored = _rebuilt("top_selling_products", spark, root)
    return stored.orderBy(F.col("units_sold").desc(), "product_id")  # files don't keep the order


def conversion_rate(spark: SparkSession, root: str) -> DataFrame:
    """Conversion mart per ordering user."""
    return _rebuilt("conversion_rate", spark, root)


def recent_daily_revenue(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten latest days of the revenue mart."""
    return M.recent_daily_revenue(daily_revenue(spark, root), n)


def top_customers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten customers of highest lifetime value, non-payers last."""
    return M.top_customers(customer_lifetime_value(spark, root), n)


def top_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ten best sellers by units."""
    return M.top_products(top_selling_products(spark, root), n)


def conversion_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ten rows of the conversion mart by user id."""
    return M.conversion_preview(conversion_rate(spark, root), n)


def recent_metrics(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The latest rows of the stored metric series."""
    configure(spark)
    return M.recent_metrics(read_table(spark, root, "pipeline_metrics"), n)


def full_rebuild_from_bronze(spark: SparkSession, root: str, today: dt.date = REPORT_DAY) -> DataFrame:
    """Rebuild every silver, gold and mart table from bronze and report their sizes."""
    store = _start(spark)
    plan = RebuildPlan(spark, _bronze(spark, root), today=today, store=store)
    plan.publish_all()
    return _observed_counts(spark, store, REBUILD_TABLES)


def _counts(tables: dict[str, DataFrame]) -> DataFrame:
    counts = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _observed_counts(spark: SparkSession, store: TableStore, names) -> DataFrame:
    """Row counts of published tables, as observed while they were written."""
    return spark.createDataFrame([(n, store.row_counts[n]) for n in names], "table_name string, row_count bigint")


# --- KPIs and health checks ------------------------------------------------------------------------

def kpi_daily_revenue(spark: SparkSession, root: str, today: dt.date = REPORT_DAY,
                      now: dt.datetime = RUN_AT) -> DataFrame:
    """Today's revenue metric, appended to the metric series."""
    store = _start(spark)
    row = X.kpi_daily_revenue(_plan(spark, root)["fact_payments"], today, now)
    _append_metric_rows(spark, root, store, row, now)
    return row


def kpi_daily_orders(spark: SparkSession, root: str, today: dt.date = REPORT_DAY,
                     now: dt.datetime = RUN_AT) -> DataFrame:
    """Today's order count metric, appended to the metric series."""
    store = _start(spark)
    row = X.kpi_daily_orders(_plan(spark, root)["fact_orders"], today, now)
    _append_metric_rows(spark, root, store, row, now)
    return row


def kpi_total_revenue(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """All-time revenue metric."""
    configure(spark)
    return X.kpi_total_revenue(_plan(spark, root)["fact_payments"], now)


def kpi_failed_events(spark: SparkSession, root: str, today: dt.date = MONITOR_DAY,
                      now: dt.datetime = MONITOR_AT) -> DataFrame:
    """Dead letters of the day metric: routed now plus those already on the dead-letter topic."""
    configure(spark)
    messages = _messages(spark, root)
    failures = D.all_dead_letters(I.route_dead_letters(messages), messages)
    return X.kpi_failed_events(failures, today, now)


def _append_metric_rows(spark: SparkSession, root: str, store: TableStore, rows: DataFrame,
                        created_at: dt.datetime) -> DataFrame:
    series = read_table(spark, root, "pipeline_metrics")
    appended = X.append_metrics(series, rows, created_at)
    return store.publish("pipeline_metrics", series.unionByName(appended))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of bronze, both alert tables and the rebuilt order fact."""
    configure(spark)
    return _counts({
        "events_raw": _bronze(spark, root),
        "fraud_alerts": read_table(spark, root, "fraud_alerts"),
        "inventory_alerts": read_table(spark, root, "inventory_alerts"),
        "fact_orders": _plan(spark, root)["fact_orders"],
    })


def check_source_freshness(spark: SparkSession, root: str, now: dt.datetime = FRESHNESS_AT) -> DataFrame:
    """Age of the newest bronze row, graded pass, warn or error."""
    configure(spark)
    return Q.source_freshness(_bronze(spark, root), now)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Staged user events without an email."""
    configure(spark)
    return Q.check_not_null(_plan(spark, root)["stg_users"], "email", ["event_id", "ingestion_ts", "user_id"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Event ids occurring more than once among staged order events."""
    configure(spark)
    return Q.check_unique(_plan(spark, root)["stg_orders"], "event_id")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses outside the accepted list, with counts."""
    configure(spark)
    return Q.check_accepted_values(_plan(spark, root)["stg_orders"], "order_status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Current payments whose order is not among the current orders."""
    configure(spark)
    plan = _plan(spark, root)
    orphans = Q.check_relationships(plan["silver_payments"], "order_id", plan["silver_orders"], "order_id")
    return orphans.select("payment_id", "order_id")


def run_quality_checks(spark: SparkSession, root: str, today: dt.date = REPORT_DAY) -> DataFrame:
    """The 29 declared checks on the staging views and rebuilt gold tables."""
    store = _start(spark)
    plan = RebuildPlan(spark, _bronze(spark, root), today=today, store=store)
    plan.build_wave(["silver_users", "silver_products", "silver_orders", "silver_payments", "silver_shipping",
                     "dim_date"])
    plan.build_wave(["dim_users", "dim_products", "fact_orders"])
    plan.build_wave(["fact_payments", "fact_shipping"])
    names = [*S.STAGING, "dim_users", "dim_products", "dim_date", "fact_orders", "fact_payments", "fact_shipping"]
    return Q.quality_report({name: plan[name] for name in names})


# --- bronze: lateness, scans, risk ---------------------------------------------------------------

def bronze_topic_day_scan(spark: SparkSession, root: str, topic: str = "payments_events",
                          day: dt.date = dt.date(2025, 10, 20)) -> DataFrame:
    """One topic's bronze rows of one ingestion day."""
    configure(spark)
    return B.bronze_topic_day_scan(_bronze(spark, root), topic, day)


def flag_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows with their landing delay and late flag."""
    configure(spark)
    return B.flag_late_events(_bronze(spark, root))


def late_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: landed events and late ones."""
    configure(spark)
    return B.late_event_counts(_bronze(spark, root))


def payment_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Risk score of every landed payment event."""
    configure(spark)
    staged = _plan(spark, root)["stg_payments"]
    return staged.select(
        "event_id", "ingestion_ts", "amount", "payment_method",
        risk_score(F.col("amount"), F.col("payment_method")).alias("risk_score"),
    )


# --- messages: decoding, contracts, dead letters ---------------------------------------------------

def read_topic_messages(spark: SparkSession, root: str, topics: tuple[str, ...] = ("orders_events", "payments_events"),
                        start: str = "earliest") -> DataFrame:
    """Distinct messages of the chosen topics."""
    configure(spark)
    return msg.read_topic_messages(_messages(spark, root), topics, start)


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each event message decodes as UTF-8 JSON, and to an object."""
    configure(spark)
    return I.decode_messages(_messages(spark, root))


def validate_event_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contract check of every event message that is a JSON object."""
    configure(spark)
    return I.validate_event_contracts(_messages(spark, root))


def normalize_event_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Event time text and UTC instant of every contract-valid message."""
    configure(spark)
    return I.normalize_event_timestamps(_messages(spark, root))


def bronze_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Bronze envelope of every accepted message."""
    configure(spark)
    return I.bronze_envelope(_messages(spark, root))


def route_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters of every rejected event message."""
    configure(spark)
    return I.route_dead_letters(_messages(spark, root))


def encode_dead_letter_messages(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters encoded as messages of the dead-letter topic."""
    configure(spark)
    return D.encode_dead_letter_messages(I.route_dead_letters(_messages(spark, root)))


def dead_letter_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Dead letters per source topic, failure day and kind."""
    configure(spark)
    messages = _messages(spark, root)
    return D.dead_letter_reason_counts(D.all_dead_letters(I.route_dead_letters(messages), messages))


def ingest_messages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land the pending messages in bronze and write their dead letters."""
    store = _start(spark)
    return _ingest(spark, root, store)


def _ingest(spark: SparkSession, root: str, store: TableStore) -> DataFrame:
    messages = _messages(spark, root)
    classified = I.route(messages).persist()
    accepted, rejected = I.split_messages(classified)
    store.publish("dead_letters", rejected)
    merged = B.merge_into_bronze(_bronze(spark, root), accepted)
    bronze = store.publish("events_raw", merged, partition_by=["ingestion_date", "topic_name"])
    classified.unpersist()
    return bronze.select(*B.BRONZE_COLUMNS)


def daily_revenue_from_messages(spark: SparkSession, root: str) -> DataFrame:
    """Land pending messages, then rebuild silver, dimensions, facts and the revenue mart."""
    store = _start(spark)
    bronze = _ingest(spark, root, store)
    plan = RebuildPlan(spark, bronze, store=store)
    plan.build_wave(["silver_users", "silver_products", "silver_orders", "silver_payments"])
    plan.build_wave(["dim_users", "dim_products", "fact_orders"])
    return plan["daily_revenue"]


# --- monitoring ------------------------------------------------------------------------------------

def events_per_minute(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Messages per clock minute on all topics, empty minutes included, counted by a stream.

    Pass the same ``sink`` folder again to resume a stopped run from its checkpoint.
    """
    store = _start(spark)
    sink = sink or store.path("minute_stream")
    per_minute = SM.events_per_minute_stream(spark, _message_stream(spark, root), sink, f"{sink}/_checkpoint")
    return store.publish("events_per_minute", per_minute)


def throughput_shortfall(spark: SparkSession, root: str, target: int = X.TARGET_PER_MINUTE) -> DataFrame:
    """Per minute: messages and the shortfall against the target rate."""
    configure(spark)
    return X.throughput_shortfall(X.events_per_minute(_messages(spark, root)), target)


# --- upsert path -----------------------------------------------------------------------------------

def _stored_silver(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in ("users_clean", "products_clean", "orders_clean")}


def _silver_run(spark: SparkSession, root: str, now: dt.datetime, bronze: DataFrame | None = None) -> U.SilverTables:
    stored = _stored_silver(spark, root)
    return U.upsert_silver(spark, bronze if bronze is not None else _bronze(spark, root),
                           stored["users_clean"], stored["products_clean"], stored["orders_clean"], now)


def upsert_users_clean(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Merge the latest user events into the stored silver users."""
    store = _start(spark)
    merged = U.upsert_users_clean(read_table(spark, root, "users_clean"), _bronze(spark, root), now)
    return store.publish("users_clean", merged)


def upsert_products_clean(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Merge the latest product events into the stored silver products."""
    store = _start(spark)
    merged = U.upsert_products_clean(read_table(spark, root, "products_clean"), _bronze(spark, root), now)
    return store.publish("products_clean", merged)


def upsert_orders_clean(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Merge the latest order events into the stored silver orders."""
    store = _start(spark)
    merged = U.upsert_orders_clean(read_table(spark, root, "orders_clean"), _bronze(spark, root), now)
    return store.publish("orders_clean", merged)


def upsert_payments_clean(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Load the latest payment events into a new silver payments table."""
    store = _start(spark)
    merged = U.upsert_payments_clean(empty_table(spark, "payments_clean"), _bronze(spark, root), now)
    return store.publish("payments_clean", merged)


def upsert_shipping_clean(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Load the latest shipping events into a new silver shipping table."""
    store = _start(spark)
    merged = U.upsert_shipping_clean(empty_table(spark, "shipping_clean"), _bronze(spark, root), now)
    return store.publish("shipping_clean", merged)


def upsert_dim_users(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Merge the stored silver users into the stored user dimension."""
    store = _start(spark)
    merged = U.upsert_dim_users(read_table(spark, root, "dim_users"), read_table(spark, root, "users_clean"), now)
    return store.publish("dim_users", merged)


def upsert_dim_products(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Load the stored silver products into a new product dimension."""
    store = _start(spark)
    merged = U.upsert_dim_products(empty_table(spark, "dim_products"), read_table(spark, root, "products_clean"),
                                   now)
    return store.publish("dim_products", merged)


def _gold_run(spark: SparkSession, root: str, store: TableStore, now: dt.datetime, today: dt.date,
              bronze: DataFrame | None = None, strict: bool = False) -> U.GoldTables:
    silver_tables = _silver_run(spark, root, now, bronze)
    published = U.SilverTables(**store.publish_all(silver_tables.as_dict()))
    return U.upsert_gold(spark, published, read_table(spark, root, "dim_users"), now, today, strict=strict,
                         publish=store.publish_all)


def _order_load(spark: SparkSession, root: str, store: TableStore, now: dt.datetime, children: tuple[str, ...] = (),
                bronze: DataFrame | None = None, strict: bool = False) -> dict[str, DataFrame]:
    """The order fact with its rejects, and the silver tables named in ``children``.

    Each table is written once and read back by the steps that need it.
    """
    silver_tables = _silver_run(spark, root, now, bronze).as_dict()
    stored = store.publish_all({n: silver_tables[n] for n in ("users_clean", "products_clean", "orders_clean", *children)})
    # the key rules ask which users the dimension will hold, not for their surrogate keys
    users = read_table(spark, root, "dim_users").select("user_id").union(stored["users_clean"].select("user_id")).distinct()
    load = U.upsert_fact_orders(U.empty_fact(spark, "fact_orders"), stored["orders_clean"], users,
                                stored["products_clean"], now, strict)
    return stored | store.publish_all({"fact_orders": load.table, "fact_orders_rejected": load.rejected})


def upsert_fact_orders(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                       strict: bool = False) -> DataFrame:
    """Load current orders into the order fact under its key rules; rejects are kept."""
    return _order_load(spark, root, _start(spark), now, strict=strict)["fact_orders"]


def _payment_load(spark: SparkSession, root: str, store: TableStore, now: dt.datetime, bronze: DataFrame | None = None,
                  strict: bool = False) -> tuple[U.FactLoad, DataFrame]:
    stored = _order_load(spark, root, store, now, ("payments_clean",), bronze)
    payments = U.upsert_fact_payments(U.empty_fact(spark, "fact_payments"), stored["payments_clean"],
                                      stored["fact_orders"], now, strict)
    return payments, stored["payments_clean"]


def upsert_fact_payments(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                         strict: bool = False) -> DataFrame:
    """Load current payments into the payment fact; payments without an order are kept for retry."""
    store = _start(spark)
    load, _ = _payment_load(spark, root, store, now, strict=strict)
    return store.publish_all({"fact_payments": load.table, "fact_payments_rejected": load.rejected})["fact_payments"]


def enforce_fact_constraints(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                             strict: bool = False) -> DataFrame:
    """Payments due for the payment fact that break a key rule, with the first rule broken."""
    load, _ = _payment_load(spark, root, _start(spark), now, strict=strict)
    return load.rejected.select("payment_id", "order_id", "reason")


def upsert_fact_shipping(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                         strict: bool = False) -> DataFrame:
    """Load current shipments into the shipping fact; orphans are kept for retry."""
    store = _start(spark)
    stored = _order_load(spark, root, store, now, ("shipping_clean",))
    load = U.upsert_fact_shipping(U.empty_fact(spark, "fact_shipping"), stored["shipping_clean"],
                                  stored["fact_orders"], now, strict)
    return store.publish_all({"fact_shipping": load.table, "fact_shipping_rejected": load.rejected})["fact_shipping"]


def upsert_silver_from_bronze(spark: SparkSession, root: str, now: dt.datetime = RUN_AT) -> DataFrame:
    """Scheduled silver merge: write the five silver tables and report their sizes."""
    store = _start(spark)
    silver_tables = _silver_run(spark, root, now)
    tables = silver_tables.as_dict()
    parents = ("users_clean", "products_clean")
    store.publish_all({name: df for name, df in tables.items() if name in parents})
    store.publish_all({name: df for name, df in tables.items() if name not in parents})
    return _observed_counts(spark, store, list(tables))


def upsert_gold_from_silver(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                            today: dt.date = REPORT_DAY) -> DataFrame:
    """Scheduled gold merge: dimensions, calendar, facts, rejects kept, daily KPIs appended."""
    store = _start(spark)
    gold_tables = _gold_run(spark, root, store, now, today)
    published = gold_tables.as_dict()
    kpis = X.kpi_daily_revenue(published["fact_payments"], today, now).unionByName(
        X.kpi_daily_orders(published["fact_orders"], today, now))
    _append_metric_rows(spark, root, store, kpis, now)
    return _observed_counts(spark, store, list(published))


def enforce_silver_unique_keys(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                               strict: bool = False) -> DataFrame:
    """Merge silver so that no SKU and no source event belongs to two rows; offenders are set aside with a reason.

    ``strict`` fails the run before a table is written if any row is rejected.
    """
    store = _start(spark)
    bronze, stored = _bronze(spark, root), _stored_silver(spark, root)
    targets = {n: stored[n] if n in stored else empty_table(spark, n) for n in U.UNIQUE_RULES}
    checked = store.publish_all({f"{n}_checked": C.mark_shared_values(rule.rows(bronze), targets[n], rule.key, rule.column)
                                 for n, rule in U.UNIQUE_RULES.items()})
    rejected = {n: checked[f"{n}_checked"].where("reason IS NOT NULL") for n in targets}
    if strict:
        for name, rows in rejected.items():
            C.raise_on_rejects(rows, name)
    store.publish_all({f"{n}_rejected": rows for n, rows in rejected.items()})
    store.publish_all({n: keyed_upsert(targets[n], checked[f"{n}_checked"].where("reason IS NULL").drop("reason"),
                                       rule.key, rule.updates, now) for n, rule in U.UNIQUE_RULES.items()})
    counts = store.row_counts
    return spark.createDataFrame([(n, counts[f"{n}_checked"], counts[f"{n}_rejected"], counts[n]) for n in targets],
                                 "table_name string, source_rows bigint, rejected_rows bigint, row_count bigint")


def erase_closed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Erase the personal data of closed accounts from bronze, silver and the user dimension; returns all profiles."""
    store = _start(spark)
    bronze, users, dim = _bronze(spark, root), read_table(spark, root, "users_clean"), read_table(spark, root, "dim_users")
    closed = store.publish("closed_accounts", P.closed_accounts(_plan(spark, root)["silver_users"], users))
    tables = store.publish_all({"events_raw": P.erase_events(bronze, closed), "users_clean": P.erase_profiles(users, closed),
                                "dim_users": P.erase_profiles(dim, closed)}, {"events_raw": ["ingestion_date", "topic_name"]})
    record = F.concat_ws(" ", "event_id", F.date_format("ingestion_date", "yyyy-MM-dd"))
    profiles = {"events_raw": (S.stg_users(tables["events_raw"].withColumn("event_id", record)), "event_id"),
                "users_clean": (tables["users_clean"], "user_id"), "dim_users": (tables["dim_users"], "user_sk")}
    found = None
    for name, (rows, key) in profiles.items():
        some = P.mark_erased(rows, closed).select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("record_id"),
                                                  "user_id", "erased", *P.ERASED)
        found = some if found is None else found.unionByName(some)
    return found


#: When the two runs over the pending messages take place; the first takes those that have arrived by then.
SCHEDULED_RUNS = (dt.datetime(2025, 10, 28, tzinfo=UTC), dt.datetime(2025, 11, 1, tzinfo=UTC))


def successive_warehouse_runs(spark: SparkSession, root: str, runs: tuple[dt.datetime, ...] = SCHEDULED_RUNS,
                              warehouse: str | None = None) -> DataFrame:
    """Scheduled runs on one warehouse, each on what the one before it stored; returns the payment fact.

    Each run lands the messages that arrived since the one before, the last all that are left.
    Pass the same ``warehouse`` folder again to go on with its tables.
    """
    configure(spark)
    warehouse = warehouse or TableStore.for_session(spark).path("lasting")
    given = ("events_raw", "users_clean", "products_clean", "orders_clean", "dim_users", "pipeline_metrics")
    first = lambda name: read_table(spark, root, name) if name in given else None
    arrived, messages = F.col("arrival_ts"), _messages(spark, root)
    for i, now in enumerate(runs):
        new = messages if i == 0 else messages.where(arrived >= F.lit(runs[i - 1]))
        new = new if i == len(runs) - 1 else new.where(arrived < F.lit(now))
        run_warehouse(spark, TableStore.lasting(spark, warehouse), first, new, now, now.date() - dt.timedelta(days=1))
    return TableStore.lasting(spark, warehouse).read("fact_payments")


def retry_rejected_facts(spark: SparkSession, root: str, now: dt.datetime = RUN_AT,
                         first_run_through: dt.date = dt.date(2025, 10, 15)) -> DataFrame:
    """Two payment-fact runs: rejects of the first run are retried and accepted once their order lands."""
    store = _start(spark)
    bronze = _bronze(spark, root)
    first, _ = _payment_load(spark, root, store, now, bronze=bronze.where(F.col("ingestion_date") <= F.lit(first_run_through)))
    run1 = store.publish("fact_payments", first.table)
    store.publish("fact_payments_rejected", first.rejected)
    second, payments_clean = _payment_load(spark, root, store, now, bronze=bronze)
    # The second run merges every payment it accepts, the retried rejects of the first run
    # among them; payments accepted by the first run stay (a merge never deletes).
    merged = keyed_upsert(run1, second.table, "payment_id",
                          [c for c in second.table.columns if c not in ("payment_id", "created_at", "updated_at")],
                          now)
    run2 = store.publish("fact_payments", merged)
    store.publish("fact_payments_rejected", second.rejected.join(run2.select("payment_id"), "payment_id", "left_anti"))
    final_orders = payments_clean.select("payment_id", F.col("order_id").alias("_order_run2"))
    return (
        run2.join(run1.select("payment_id", F.lit(1).alias("_first")), "payment_id", "left")
        .join(final_orders, "payment_id", "left")
        .select(
            "payment_id",
            F.coalesce("_order_run2", "order_id").alias("order_id"),
            F.coalesce("_first", F.lit(2)).cast("int").alias("accepted_in_run"),
        )
    )


def incremental_silver_orders(spark: SparkSession, root: str,
                              state_through: dt.date = dt.date(2025, 10, 19)) -> DataFrame:
    """Silver orders refreshed from a new bronze slice by recomputing only the touched orders."""
    store = _start(spark)
    bronze = _bronze(spark, root)
    state = store.publish(
        "silver_orders", Inc.silver_orders_state(bronze.where(F.col("ingestion_date") <= F.lit(state_through))))
    increment = bronze.where(F.col("ingestion_date") > F.lit(state_through))
    refreshed = store.publish("silver_orders", Inc.refresh_silver_orders(state, increment))
    return Inc.as_silver_orders(refreshed)


# --- streams ---------------------------------------------------------------------------------------

def _message_stream(spark: SparkSession, root: str, topics=None, max_files_per_trigger: int | None = None):
    return msg.stream_message_files(spark, table_path(root, "topic_messages"), topics, max_files_per_trigger)


def ingest_messages_to_bronze_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                     sink: str | None = None) -> DataFrame:
    """Land the messages as a stream (bronze and dead-letter sinks per batch) and return bronze.

    Pass the same ``sink`` folder again to resume a stopped run from its
    checkpoint; each run ends by compacting the landed batches into a new
    bronze version kept under the sink.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("bronze_stream")
    store = TableStore(spark, f"{sink}/tables")
    SI.ingest_stream(_message_stream(spark, root, None, max_files_per_trigger), sink, f"{sink}/_checkpoint")
    bronze = SI.compact_bronze(spark, _bronze(spark, root), sink, store)
    store.publish("dead_letters", SI.landed_dead_letters(spark, sink))
    return bronze.select(*B.BRONZE_COLUMNS)


def fraud_alert_job(spark: SparkSession, root: str, threshold: float = 1000.0, sink: str | None = None
                    ) -> DataFrame:
    """Stream payment messages into fraud alerts merged with the stored alert table.

    Pass the same ``sink`` folder again to resume a stopped run from its
    checkpoint; each run ends by compacting its batches into a new alert
    table version kept under the sink.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("fraud_alert_stream")
    store = TableStore(spark, f"{sink}/tables")
    SA.fraud_alert_stream(_message_stream(spark, root, ["payments_events"]), sink, f"{sink}/_checkpoint",
                          threshold)
    SA.compact_alerts(spark, sink, SA.FRAUD_PARTIAL_SCHEMA, store)
    table = SA.fraud_alert_table(spark, read_table(spark, root, "fraud_alerts"), sink, store)
    return store.publish("fraud_alerts", table)


def low_stock_alert_job(spark: SparkSession, root: str, threshold: int = 15, sink: str | None = None
                        ) -> DataFrame:
    """Stream inventory messages into low-stock alerts merged with the stored alert table.

    Pass the same ``sink`` folder again to resume a stopped run from its
    checkpoint; each run ends by compacting its batches into a new alert
    table version kept under the sink.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("low_stock_alert_stream")
    store = TableStore(spark, f"{sink}/tables")
    SA.low_stock_alert_stream(_message_stream(spark, root, ["inventory_events"]), sink, f"{sink}/_checkpoint",
                              threshold)
    SA.compact_alerts(spark, sink, SA.STOCK_PARTIAL_SCHEMA, store)
    table = SA.low_stock_alert_table(spark, read_table(spark, root, "inventory_alerts"), sink, store)
    return store.publish("inventory_alerts", table)


def publish_dead_letters_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                                sink: str | None = None) -> DataFrame:
    """Publish every rejected message to the dead-letter topic as a stream; returns what the topic holds.

    Pass the same ``sink`` folder again to resume a stopped run from its checkpoint.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("dead_letter_stream")
    messages = _message_stream(spark, root, None, max_files_per_trigger)
    SD.publish_dead_letters(messages, sink, f"{sink}/_checkpoint").awaitTermination()
    return SD.published_dead_letters(spark, sink)


def hourly_sales_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None,
                        sink: str | None = None) -> DataFrame:
    """Sales per hour and currency from a stream of order and payment messages, late events included.

    Pass the same ``sink`` folder again to resume a stopped run from its checkpoint.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("sales_stream")
    store = TableStore(spark, f"{sink}/tables")
    SS.sales_stream(_message_stream(spark, root, SS.TOPICS, max_files_per_trigger), sink, f"{sink}/_checkpoint")
    SS.compact_sales(spark, sink, store)
    return store.publish("hourly_sales", SS.hourly_sales(spark, sink, store))


def metrics_logger_job(spark: SparkSession, root: str, now: dt.datetime = RUN_AT, sink: str | None = None
                       ) -> DataFrame:
    """Per minute of messages: four metric rows, appended to the metric series.

    Pass the same ``sink`` folder again to resume a stopped run from its
    checkpoint.  A minute that was still open then is corrected in place, with its
    id, and only new and corrected rows are returned.
    """
    configure(spark)
    sink = sink or TableStore.for_session(spark).path("metrics_logger")
    store = TableStore(spark, f"{sink}/tables")
    per_minute = SM.events_per_minute_stream(spark, _message_stream(spark, root), f"{sink}/minutes",
                                             f"{sink}/minutes/_checkpoint")
    messages = _messages(spark, root)
    failures = D.all_dead_letters(I.route_dead_letters(messages), messages)
    revenue = X.kpi_total_revenue(_plan(spark, root)["fact_payments"], now)
    rows = X.metrics_snapshot(per_minute, failures, revenue)
    stored = read_table(spark, root, "pipeline_metrics")
    # one write holds all that this logger has logged, so a run that breaks off repeats nothing
    logged = store.read("logged_metrics") if store.exists("logged_metrics") else \
        empty_table(spark, "pipeline_metrics").withColumn("changed", F.lit(True))
    merged = store.publish("logged_metrics", X.merge_metrics(stored, logged.drop("changed"), rows))
    store.publish("pipeline_metrics", stored.unionByName(merged.drop("changed")))
    return merged.where("changed").select("metric_name", "metric_timestamp", "metric_value")


# --- operational reports ---------------------------------------------------------------------------

def carrier_delivery_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per carrier and shipping week: shipments, deliveries, days to deliver, late deliveries."""
    configure(spark)
    return Ops.carrier_delivery_performance(_plan(spark, root)["silver_shipping"])


def net_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per day: revenue of successful payments, refunds and net revenue, from all payment events."""
    configure(spark)
    return M.net_daily_revenue(_plan(spark, root)["stg_payments"])


def payment_retry_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per order: failed payment attempts before the first success, and the time to pay."""
    configure(spark)
    plan = _plan(spark, root)
    return M.payment_retry_outcomes(plan["stg_payments"], plan["stg_orders"])


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What each order costs against what was paid for it."""
    configure(spark)
    plan = _plan(spark, root)
    return M.order_payment_reconciliation(plan["silver_orders"], plan["silver_payments"])


def revenue_in_reporting_currency(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue of all currencies in the reporting currency."""
    configure(spark)
    plan = _plan(spark, root)
    return M.revenue_in_reporting_currency(plan["silver_payments"], plan["fact_orders"],
                                           read_table(spark, root, "exchange_rates"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of customers by first order, and how many order again in each later week."""
    configure(spark)
    return M.customer_retention(_plan(spark, root)["fact_orders"])


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each catalog entry with the period in which it was valid."""
    configure(spark)
    return H.product_history(_plan(spark, root)["stg_products"], read_table(spark, root, "products_clean"))


def order_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When each order was placed, confirmed, paid, fulfilled, shipped, delivered, cancelled and refunded."""
    configure(spark)
    plan = _plan(spark, root)
    return L.order_timeline(plan["stg_orders"], plan["stg_payments"], plan["stg_shipping"])


def daily_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders and their value in each status at the end of every day."""
    configure(spark)
    return L.daily_order_status(_plan(spark, root)["stg_orders"])


def event_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields and JSON types that producers send, against their contracts."""
    configure(spark)
    return Dr.event_field_report(_messages(spark, root))


def inventory_stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per product and warehouse with a reorder flag."""
    configure(spark)
    return Ops.inventory_stock_by_warehouse(_bronze(spark, root))
