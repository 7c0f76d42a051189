"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each constant is a complete query over the stored tables registered as
views under their own names (``events_raw``, ``topic_messages``,
``pipeline_metrics``, ...).  They restate the rules of the jobs in plain SQL,
row-number windows and all, and the test suite compares each job with its
query.  Shared layers (staging, silver, dimensions, facts) are written once
as CTE fragments and composed below.
"""

from __future__ import annotations

ISO_INSTANT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"


def _text(field: str) -> str:
    return f"json_extract_string(payload, '$.{field}')"


def _money(field: str) -> str:
    return f"coalesce(CAST(round(CAST({_text(field)} AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)), 0)"


def _instant(expr: str) -> str:
    # Text without an offset names a UTC time, whatever the session's time zone.
    utc_text = f"CASE WHEN regexp_matches({expr}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {expr} ELSE {expr} || 'Z' END"
    return f"CASE WHEN regexp_full_match({expr}, '{ISO_INSTANT}') THEN TRY_CAST({utc_text} AS TIMESTAMPTZ) END"


def _date(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{ISO_DATE}') THEN TRY_CAST({expr} AS DATE) END"


def _utc_date(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


STAGING = f"""
stg_orders AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    {_text('order_id')} AS order_id, {_text('user_id')} AS user_id, {_text('product_id')} AS product_id,
    coalesce(CAST(CAST({_text('quantity')} AS DOUBLE) AS INTEGER), 1) AS quantity,
    {_money('unit_price')} AS unit_price, {_money('total_amount')} AS total_amount,
    coalesce({_text('currency')}, 'USD') AS currency,
    coalesce({_text('order_status')}, 'PLACED') AS order_status
  FROM events_raw WHERE topic_name = 'orders_events'),
stg_payments AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    {_text('payment_id')} AS payment_id, {_text('order_id')} AS order_id, {_text('user_id')} AS user_id,
    {_money('amount')} AS amount,
    coalesce({_text('currency')}, 'USD') AS currency,
    coalesce({_text('payment_method')}, 'CARD') AS payment_method,
    coalesce({_text('payment_status')}, 'PENDING') AS payment_status
  FROM events_raw WHERE topic_name = 'payments_events'),
stg_users AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    {_text('user_id')} AS user_id, {_text('email')} AS email, {_text('full_name')} AS full_name,
    {_text('city')} AS city, {_text('country')} AS country,
    {_instant("nullif(" + _text('signup_ts') + ", '')")} AS signup_ts,
    coalesce(CAST({_text('is_active')} AS BOOLEAN), false) AS is_active
  FROM events_raw WHERE topic_name = 'users_events'),
stg_products AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    {_text('product_id')} AS product_id, {_text('sku')} AS sku, {_text('product_name')} AS product_name,
    {_text('category')} AS category, {_money('unit_price')} AS unit_price,
    coalesce(CAST({_text('is_active')} AS BOOLEAN), true) AS is_active
  FROM events_raw WHERE topic_name = 'product_catalog_events'),
stg_shipping AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    {_text('shipment_id')} AS shipment_id, {_text('order_id')} AS order_id,
    {_text('carrier')} AS carrier, {_text('shipping_status')} AS shipping_status,
    {_date("nullif(" + _text('estimated_delivery_date') + ", '')")} AS estimated_delivery_date,
    {_instant("nullif(" + _text('shipped_timestamp') + ", '')")} AS shipped_timestamp,
    {_instant("nullif(" + _text('delivered_timestamp') + ", '')")} AS delivered_timestamp
  FROM events_raw WHERE topic_name = 'shipping_events')"""


def _latest(source: str, key: str) -> str:
    return (
        f"(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
        f"ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC) AS rn FROM {source}) WHERE rn = 1)"
    )


SILVER = f""",
silver_orders AS (
  SELECT order_id, user_id, product_id, quantity, unit_price, total_amount, currency, order_status,
    event_timestamp AS order_timestamp, event_id AS source_event_id
  FROM {_latest('stg_orders', 'order_id')}),
silver_payments AS (
  SELECT payment_id, order_id, user_id, amount, currency, payment_method, payment_status,
    event_timestamp AS payment_timestamp, event_id AS source_event_id
  FROM {_latest('stg_payments', 'payment_id')}),
silver_users AS (
  SELECT user_id, email, full_name, city, country, signup_ts, is_active, event_timestamp
  FROM {_latest('stg_users', 'user_id')}),
silver_products AS (
  SELECT product_id, sku, product_name, category, unit_price, is_active, event_timestamp
  FROM {_latest('stg_products', 'product_id')}),
silver_shipping AS (
  SELECT shipment_id, order_id, carrier, shipping_status, estimated_delivery_date,
    shipped_timestamp, delivered_timestamp, event_id AS source_event_id
  FROM {_latest('stg_shipping', 'shipment_id')})"""

GOLD = f""",
user_candidates AS (
  SELECT user_id, email, full_name, city, country, signup_ts, is_active, 1 AS is_real FROM silver_users
  UNION ALL
  SELECT DISTINCT user_id, concat(user_id, '@unknown.local'), user_id, NULL, NULL, CAST(NULL AS TIMESTAMPTZ),
    true, 0 FROM silver_orders),
dim_users AS (
  SELECT user_id, email, full_name, city, country, signup_ts, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY
      CASE WHEN email LIKE '%@unknown.local' THEN 1 ELSE 0 END, signup_ts DESC NULLS LAST, is_real DESC) AS rn
    FROM user_candidates) WHERE rn = 1),
product_candidates AS (
  SELECT product_id, sku, product_name, category, unit_price, is_active, 1 AS is_real FROM silver_products
  UNION ALL
  SELECT DISTINCT product_id, concat('SKU-', replace(product_id, 'PRD-', '')), product_id, 'Unknown',
    CAST(0 AS DECIMAL(12,2)), true, 0 FROM silver_orders),
dim_products AS (
  SELECT product_id, sku, product_name, category, unit_price, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      CASE WHEN category = 'Unknown' THEN 1 ELSE 0 END, unit_price DESC NULLS LAST, is_real DESC) AS rn
    FROM product_candidates) WHERE rn = 1),
fact_orders AS (
  SELECT order_id, user_id, product_id, {_utc_date('order_timestamp')} AS order_date, quantity, total_amount,
    order_status
  FROM silver_orders
  WHERE user_id IN (SELECT user_id FROM dim_users) AND product_id IN (SELECT product_id FROM dim_products)),
fact_payments AS (
  SELECT payment_id, order_id, user_id, {_utc_date('payment_timestamp')} AS payment_date, amount,
    payment_method, payment_status
  FROM silver_payments WHERE order_id IN (SELECT order_id FROM fact_orders)),
fact_shipping AS (
  SELECT shipment_id, order_id, shipping_status, carrier, {_utc_date('shipped_timestamp')} AS shipped_date,
    {_utc_date('delivered_timestamp')} AS delivered_date
  FROM silver_shipping WHERE order_id IN (SELECT order_id FROM fact_orders))"""

MARTS = """,
daily_revenue AS (
  SELECT payment_date AS date_day, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
    count(DISTINCT order_id) AS total_orders,
    CAST(round(CAST(sum(amount) AS DECIMAL(38,10)) / count(*), 6) AS DECIMAL(16,6)) AS avg_order_value
  FROM fact_payments WHERE payment_status = 'SUCCESS' GROUP BY payment_date),
customer_lifetime_value AS (
  SELECT o.user_id, CAST(sum(p.amount) AS DECIMAL(22,2)) AS lifetime_value,
    count(DISTINCT o.order_id) AS total_orders, min(o.order_date) AS first_order_date,
    max(o.order_date) AS last_order_date
  FROM fact_orders o LEFT JOIN fact_payments p ON o.order_id = p.order_id AND p.payment_status = 'SUCCESS'
  GROUP BY o.user_id),
top_selling_products AS (
  SELECT o.product_id, d.product_name, CAST(sum(o.quantity) AS BIGINT) AS units_sold,
    CAST(sum(o.total_amount) AS DECIMAL(22,2)) AS gross_sales
  FROM fact_orders o JOIN dim_products d ON o.product_id = d.product_id
  GROUP BY o.product_id, d.product_name),
conversion_rate AS (
  SELECT o.user_id, o.order_events, coalesce(p.paid_orders, 0) AS paid_orders,
    CAST(round(CAST(100 * coalesce(p.paid_orders, 0) AS DECIMAL(38,10)) / o.order_events, 2)
      AS DECIMAL(12,2)) AS conversion_rate_pct
  FROM (SELECT user_id, count(*) AS order_events FROM fact_orders GROUP BY user_id) o
  LEFT JOIN (SELECT user_id, count(*) AS paid_orders FROM fact_payments WHERE payment_status = 'SUCCESS'
             GROUP BY user_id) p ON o.user_id = p.user_id)"""

LAYERS = "WITH " + STAGING.strip() + SILVER + GOLD + MARTS + "\n"


def _over_layers(select: str) -> str:
    return LAYERS + select


STG_ORDERS = _over_layers("SELECT * FROM stg_orders")
STG_PAYMENTS = _over_layers("SELECT * FROM stg_payments")
STG_USERS = _over_layers("SELECT * FROM stg_users")
STG_PRODUCTS = _over_layers("SELECT * FROM stg_products")
STG_SHIPPING = _over_layers("SELECT * FROM stg_shipping")
SILVER_ORDERS = _over_layers("SELECT * EXCLUDE (source_event_id) FROM silver_orders")
SILVER_PAYMENTS = _over_layers("SELECT * EXCLUDE (source_event_id) FROM silver_payments")
SILVER_USERS = _over_layers("SELECT * FROM silver_users")
SILVER_PRODUCTS = _over_layers("SELECT * FROM silver_products")
SILVER_SHIPPING = _over_layers("SELECT * EXCLUDE (source_event_id) FROM silver_shipping")
DIM_USERS = _over_layers("SELECT * FROM dim_users")
DIM_PRODUCTS = _over_layers("SELECT * FROM dim_products")
FACT_ORDERS = _over_layers("SELECT * FROM fact_orders")
FACT_PAYMENTS = _over_layers("SELECT * FROM fact_payments")
FACT_SHIPPING = _over_layers("SELECT * FROM fact_shipping")
DAILY_REVENUE = _over_layers("SELECT * FROM daily_revenue")
CUSTOMER_LIFETIME_VALUE = _over_layers("SELECT * FROM customer_lifetime_value")
TOP_SELLING_PRODUCTS = _over_layers("SELECT * FROM top_selling_products ORDER BY units_sold DESC, product_id")
CONVERSION_RATE = _over_layers("SELECT * FROM conversion_rate")
RECENT_DAILY_REVENUE = _over_layers("SELECT * FROM daily_revenue ORDER BY date_day DESC LIMIT 10")
TOP_CUSTOMERS = _over_layers(
    "SELECT * FROM customer_lifetime_value ORDER BY lifetime_value DESC NULLS LAST, user_id LIMIT 10")
TOP_PRODUCTS = _over_layers("SELECT * FROM top_selling_products ORDER BY units_sold DESC, product_id LIMIT 10")
CONVERSION_PREVIEW = _over_layers("SELECT * FROM conversion_rate ORDER BY user_id LIMIT 10")

KPI_DAILY_REVENUE = _over_layers(
    "SELECT 'daily_revenue' AS metric_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS metric_value, "
    "TIMESTAMPTZ '2025-10-25 00:00:00+00' AS metric_timestamp FROM fact_payments "
    "WHERE payment_status = 'SUCCESS' AND payment_date = DATE '2025-10-24'")
KPI_DAILY_ORDERS = _over_layers(
    "SELECT 'daily_orders' AS metric_name, CAST(count(*) AS DECIMAL(18,2)) AS metric_value, "
    "TIMESTAMPTZ '2025-10-25 00:00:00+00' AS metric_timestamp FROM fact_orders "
    "WHERE order_date = DATE '2025-10-24'")
KPI_TOTAL_REVENUE = _over_layers(
    "SELECT 'total_revenue' AS metric_name, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS metric_value, "
    "TIMESTAMPTZ '2025-10-25 00:00:00+00' AS metric_timestamp FROM fact_payments "
    "WHERE payment_status = 'SUCCESS'")
TABLE_ROW_COUNTS = _over_layers(
    "SELECT 'events_raw' AS table_name, (SELECT count(*) FROM events_raw) AS row_count "
    "UNION ALL SELECT 'fraud_alerts', (SELECT count(*) FROM fraud_alerts) "
    "UNION ALL SELECT 'inventory_alerts', (SELECT count(*) FROM inventory_alerts) "
    "UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM fact_orders)")
CHECK_NOT_NULL = _over_layers("SELECT event_id, ingestion_ts, user_id FROM stg_users WHERE email IS NULL")
CHECK_UNIQUE = _over_layers(
    "SELECT event_id, count(*) AS n_records FROM stg_orders WHERE event_id IS NOT NULL "
    "GROUP BY event_id HAVING count(*) > 1")
CHECK_ACCEPTED_VALUES = _over_layers(
    "SELECT order_status AS value, count(*) AS n_records FROM stg_orders "
    "WHERE order_status IS NOT NULL AND order_status NOT IN ('PLACED', 'CONFIRMED', 'CANCELLED', 'FULFILLED') "
    "GROUP BY order_status")
CHECK_RELATIONSHIPS = _over_layers(
    "SELECT p.payment_id, p.order_id FROM silver_payments p WHERE p.order_id IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.order_id = p.order_id)")
FULL_REBUILD_FROM_BRONZE = _over_layers(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count"
        for t in ["silver_users", "silver_products", "silver_orders", "silver_payments", "silver_shipping",
                  "dim_users", "dim_products"]
    )
    + " UNION ALL SELECT 'dim_date', 731"
    + "".join(
        f" UNION ALL SELECT '{t}', (SELECT count(*) FROM {t})"
        for t in ["fact_orders", "fact_payments", "fact_shipping", "daily_revenue", "customer_lifetime_value",
                  "top_selling_products", "conversion_rate"]
    )
)
PAYMENT_RISK_SCORES = _over_layers(
    "SELECT event_id, ingestion_ts, amount, payment_method, CAST(round(least(least(amount * 0.05, 90) + "
    "CASE WHEN payment_method IN ('PAYPAL', 'NET_BANKING') THEN 10 ELSE 0 END, 99.9), 2) AS DECIMAL(5,2)) "
    "AS risk_score FROM stg_payments")

CHECK_SOURCE_FRESHNESS = """
SELECT max(ingestion_ts) AS max_loaded_at,
  (epoch_us(TIMESTAMPTZ '2025-10-25 00:20:00+00') - epoch_us(max(ingestion_ts))) / 1e6 AS age_seconds,
  CASE WHEN epoch_us(TIMESTAMPTZ '2025-10-25 00:20:00+00') - epoch_us(max(ingestion_ts)) > 1800000000 THEN 'error'
       WHEN epoch_us(TIMESTAMPTZ '2025-10-25 00:20:00+00') - epoch_us(max(ingestion_ts)) > 600000000 THEN 'warn'
       ELSE 'pass' END AS status
FROM events_raw"""
BRONZE_TOPIC_DAY_SCAN = """
SELECT * FROM events_raw WHERE topic_name = 'payments_events' AND ingestion_date = DATE '2025-10-20'"""
FLAG_LATE_EVENTS = """
SELECT event_id, ingestion_date, topic_name,
  (epoch_us(ingestion_ts) - epoch_us(event_timestamp)) / 1e6 AS delay_seconds,
  (epoch_us(ingestion_ts) - epoch_us(event_timestamp)) > 1800000000 AS is_late
FROM events_raw"""
LATE_EVENT_COUNTS = """
SELECT topic_name, count(*) AS events,
  count(*) FILTER (WHERE epoch_us(ingestion_ts) - epoch_us(event_timestamp) > 1800000000) AS late_events
FROM events_raw GROUP BY topic_name"""
RECENT_METRICS = """
SELECT * FROM pipeline_metrics ORDER BY metric_timestamp DESC, metric_id DESC LIMIT 10"""

_MINUTES = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", arrival_ts FROM topic_messages),
counts AS (SELECT date_trunc('minute', timezone('UTC', arrival_ts)) AS m, count(*) AS events FROM msgs GROUP BY 1),
minutes AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MINUTE)) AS m FROM counts),
per_minute AS (SELECT timezone('UTC', minutes.m) AS minute_start, coalesce(counts.events, 0) AS events
               FROM minutes LEFT JOIN counts ON minutes.m = counts.m)
"""
EVENTS_PER_MINUTE = _MINUTES + "SELECT minute_start, events FROM per_minute"
THROUGHPUT_SHORTFALL = _MINUTES + "SELECT minute_start, events, greatest(0, 600 - events) AS shortfall FROM per_minute"

NOW = "TIMESTAMPTZ '2025-10-25 00:00:00+00'"


def _merge(target: str, source: str, key: str, updates: list[str], keep: list[str] | None = None) -> str:
    """Type-1 merge of ``source`` into ``target`` on ``key`` with audit columns set to NOW."""
    cols = [f"coalesce(t.{key}, s.{key}) AS {key}"]
    cols += [f"CASE WHEN s.{key} IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in updates]
    cols += [f"t.{c} AS {c}" for c in keep or []]
    cols += [f"CASE WHEN t.{key} IS NOT NULL THEN t.created_at ELSE {NOW} END AS created_at",
             f"CASE WHEN s.{key} IS NOT NULL THEN {NOW} ELSE t.updated_at END AS updated_at"]
    return f"SELECT {', '.join(cols)} FROM {target} t FULL OUTER JOIN {source} s ON t.{key} = s.{key}"


UPSERT_LAYERS = f""",
merged_users AS ({_merge(
    "users_clean",
    "(SELECT user_id, coalesce(email, 'unknown@example.com') AS email, "
    "coalesce(full_name, 'Unknown User') AS full_name, city, country, signup_ts, is_active, event_timestamp "
    "FROM silver_users)",
    "user_id", ["email", "full_name", "city", "country", "signup_ts", "is_active", "event_timestamp"])}),
merged_products AS ({_merge(
    "products_clean",
    "(SELECT product_id, sku, coalesce(product_name, 'Unknown Product') AS product_name, category, unit_price, "
    "is_active, event_timestamp FROM silver_products)",
    "product_id", ["sku", "product_name", "category", "unit_price", "is_active", "event_timestamp"])}),
merged_orders AS ({_merge(
    "orders_clean", "silver_orders", "order_id",
    ["user_id", "product_id", "quantity", "unit_price", "total_amount", "currency", "order_status",
     "order_timestamp", "source_event_id"])}),
new_payments AS (SELECT *, {NOW} AS created_at, {NOW} AS updated_at FROM silver_payments),
new_shipping AS (
  SELECT shipment_id, order_id, coalesce(carrier, 'UNKNOWN') AS carrier,
    coalesce(shipping_status, 'PENDING') AS shipping_status, estimated_delivery_date, shipped_timestamp,
    delivered_timestamp, source_event_id, {NOW} AS created_at, {NOW} AS updated_at
  FROM silver_shipping),
upsert_users AS (SELECT user_id FROM dim_users UNION SELECT user_id FROM merged_users),
accepted_orders AS (
  SELECT order_id, user_id, product_id, {_utc_date('order_timestamp')} AS order_date, quantity, total_amount,
    order_status, {NOW} AS created_at, {NOW} AS updated_at
  FROM merged_orders
  WHERE user_id IN (SELECT user_id FROM upsert_users)
    AND product_id IN (SELECT product_id FROM merged_products)),
accepted_payments AS (
  SELECT payment_id, order_id, user_id, {_utc_date('payment_timestamp')} AS payment_date, amount,
    payment_method, payment_status, {NOW} AS created_at, {NOW} AS updated_at
  FROM new_payments WHERE order_id IN (SELECT order_id FROM accepted_orders)),
accepted_shipping AS (
  SELECT shipment_id, order_id, shipping_status, carrier, {_utc_date('shipped_timestamp')} AS shipped_date,
    {_utc_date('delivered_timestamp')} AS delivered_date, {NOW} AS created_at, {NOW} AS updated_at
  FROM new_shipping WHERE order_id IN (SELECT order_id FROM accepted_orders))
"""


def _over_upsert(select: str) -> str:
    # Staging and silver only: the stored dim_users must not be shadowed by the rebuilt one.
    return "WITH " + STAGING.strip() + SILVER + UPSERT_LAYERS + select


UPSERT_USERS_CLEAN = _over_upsert("SELECT * FROM merged_users")
UPSERT_PRODUCTS_CLEAN = _over_upsert("SELECT * FROM merged_products")
UPSERT_ORDERS_CLEAN = _over_upsert("SELECT * FROM merged_orders")
UPSERT_PAYMENTS_CLEAN = _over_upsert("SELECT * FROM new_payments")
UPSERT_SHIPPING_CLEAN = _over_upsert("SELECT * FROM new_shipping")
UPSERT_FACT_ORDERS = _over_upsert("SELECT * FROM accepted_orders")
UPSERT_FACT_PAYMENTS = _over_upsert("SELECT * FROM accepted_payments")
UPSERT_FACT_SHIPPING = _over_upsert("SELECT * FROM accepted_shipping")
ENFORCE_FACT_CONSTRAINTS = _over_upsert(
    "SELECT payment_id, order_id, 'missing_parent' AS reason FROM new_payments p "
    "WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM accepted_orders o WHERE o.order_id = p.order_id)")
UPSERT_SILVER_FROM_BRONZE = _over_upsert(
    "SELECT 'users_clean' AS table_name, (SELECT count(*) FROM merged_users) AS row_count "
    "UNION ALL SELECT 'products_clean', (SELECT count(*) FROM merged_products) "
    "UNION ALL SELECT 'orders_clean', (SELECT count(*) FROM merged_orders) "
    "UNION ALL SELECT 'payments_clean', (SELECT count(*) FROM new_payments) "
    "UNION ALL SELECT 'shipping_clean', (SELECT count(*) FROM new_shipping)")
UPSERT_GOLD_FROM_SILVER = _over_upsert(
    "SELECT 'dim_users' AS table_name, (SELECT count(*) FROM upsert_users) AS row_count "
    "UNION ALL SELECT 'dim_products', (SELECT count(*) FROM merged_products) "
    "UNION ALL SELECT 'dim_date', 731 "
    "UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM accepted_orders) "
    "UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM accepted_payments) "
    "UNION ALL SELECT 'fact_shipping', (SELECT count(*) FROM accepted_shipping)")

_PROFILE = "user_id, email, full_name, city, country, signup_ts"
# over staging and silver only: the stored user dimension is erased, not the rebuilt one
ERASE_CLOSED_ACCOUNTS = "WITH " + STAGING.strip() + SILVER + f""",
closed AS (
  SELECT user_id FROM silver_users WHERE NOT is_active
  UNION SELECT user_id FROM users_clean u WHERE NOT is_active
    AND NOT EXISTS (SELECT 1 FROM silver_users s WHERE s.user_id = u.user_id)),
profiles AS (
  SELECT 'events_raw' AS table_name, event_id || ' ' || strftime(ingestion_date, '%Y-%m-%d') AS record_id,
    {_text('user_id')} AS user_id, {_text('email')} AS email, {_text('full_name')} AS full_name, {_text('city')} AS city,
    {_text('country')} AS country, {_instant("nullif(" + _text('signup_ts') + ", '')")} AS signup_ts
  FROM events_raw WHERE topic_name = 'users_events'
  UNION ALL SELECT 'users_clean', user_id, {_PROFILE} FROM users_clean
  UNION ALL SELECT 'dim_users', CAST(user_sk AS VARCHAR), {_PROFILE} FROM dim_users)
SELECT table_name, record_id, p.user_id, c.user_id IS NOT NULL AS erased,
  CASE WHEN c.user_id IS NULL THEN email ELSE 'unknown@example.com' END AS email,
  CASE WHEN c.user_id IS NULL THEN full_name ELSE 'Unknown User' END AS full_name,
  CASE WHEN c.user_id IS NULL THEN city END AS city, CASE WHEN c.user_id IS NULL THEN country END AS country,
  CASE WHEN c.user_id IS NULL THEN signup_ts END AS signup_ts
FROM profiles p LEFT JOIN closed c ON p.user_id = c.user_id"""
CARRIER_DELIVERY_PERFORMANCE = _over_layers(
    "SELECT carrier, CAST(date_trunc('week', timezone('UTC', shipped_timestamp)) AS DATE) AS week_start, "
    "count(*) AS shipments, count(delivered_timestamp) AS delivered, "
    "round(avg((epoch_us(delivered_timestamp) - epoch_us(shipped_timestamp)) / 86400000000.0), 3) "
    "AS avg_days_to_deliver, "
    "count(*) FILTER (WHERE delivered_timestamp IS NOT NULL "
    "AND CAST(timezone('UTC', delivered_timestamp) AS DATE) > estimated_delivery_date) AS late_deliveries "
    "FROM silver_shipping WHERE shipped_timestamp IS NOT NULL GROUP BY 1, 2")
NET_DAILY_REVENUE = _over_layers(
    "SELECT date_day, CAST(sum(paid) AS DECIMAL(22,2)) AS revenue, CAST(sum(refund) AS DECIMAL(22,2)) AS refunds, "
    "CAST(sum(paid) - sum(refund) AS DECIMAL(22,2)) AS net_revenue FROM ("
    "SELECT CAST(event_timestamp AS DATE) AS date_day, "
    "CASE WHEN payment_status = 'SUCCESS' THEN amount ELSE 0 END AS paid, "
    "CASE WHEN payment_status = 'REFUNDED' THEN amount ELSE 0 END AS refund FROM stg_payments "
    "WHERE payment_status IN ('SUCCESS', 'REFUNDED') AND payment_id IN "
    "(SELECT payment_id FROM stg_payments WHERE payment_status = 'SUCCESS') "
    "QUALIFY row_number() OVER (PARTITION BY payment_id, payment_status "
    "ORDER BY event_timestamp, ingestion_ts, event_id, amount) = 1) GROUP BY date_day")
ORDER_TIMELINE = _over_layers(
    "SELECT order_id, "
    "min(happened) FILTER (WHERE stage = 'order PLACED') AS placed_at, "
    "min(happened) FILTER (WHERE stage = 'order CONFIRMED') AS confirmed_at, "
    "min(happened) FILTER (WHERE stage = 'payment SUCCESS') AS paid_at, "
    "min(happened) FILTER (WHERE stage = 'order FULFILLED') AS fulfilled_at, "
    "min(happened) FILTER (WHERE stage = 'shipping SHIPPED') AS shipped_at, "
    "min(happened) FILTER (WHERE stage = 'shipping DELIVERED') AS delivered_at, "
    "min(happened) FILTER (WHERE stage = 'order CANCELLED') AS cancelled_at, "
    "min(happened) FILTER (WHERE stage = 'payment REFUNDED') AS refunded_at FROM ("
    "SELECT order_id, event_timestamp AS happened, 'order ' || order_status AS stage FROM stg_orders "
    "UNION ALL SELECT order_id, event_timestamp, 'payment ' || payment_status FROM stg_payments "
    "UNION ALL SELECT order_id, event_timestamp, 'shipping ' || shipping_status FROM stg_shipping) "
    "WHERE order_id IS NOT NULL GROUP BY order_id")
# states the backlog day by day: the latest version of every order up to each day
DAILY_ORDER_STATUS = _over_layers(
    "SELECT date_day, order_status, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(22,2)) AS order_value FROM ("
    f"SELECT d.date_day, o.* FROM (SELECT CAST(unnest(generate_series(min({_utc_date('event_timestamp')}), "
    f"max({_utc_date('event_timestamp')}), INTERVAL 1 DAY)) AS DATE) AS date_day FROM stg_orders WHERE order_id IS NOT NULL) d "
    f"JOIN stg_orders o ON {_utc_date('o.event_timestamp')} <= d.date_day WHERE o.order_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY d.date_day, o.order_id "
    "ORDER BY o.event_timestamp DESC, o.ingestion_ts DESC, o.event_id DESC) = 1) GROUP BY date_day, order_status")
INVENTORY_STOCK_BY_WAREHOUSE = """
WITH stg_inventory AS (
  SELECT event_id, event_timestamp, ingestion_ts,
    json_extract_string(payload, '$.product_id') AS product_id, json_extract_string(payload, '$.sku') AS sku,
    json_extract_string(payload, '$.warehouse_id') AS warehouse_id,
    CAST(CAST(json_extract_string(payload, '$.stock_level') AS DOUBLE) AS INTEGER) AS stock_level,
    CAST(CAST(json_extract_string(payload, '$.reorder_level') AS DOUBLE) AS INTEGER) AS reorder_level
  FROM events_raw WHERE topic_name = 'inventory_events')
SELECT product_id, warehouse_id, sku, stock_level, reorder_level, stock_level <= reorder_level AS needs_reorder,
  event_timestamp AS as_of
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
      ORDER BY event_timestamp DESC, ingestion_ts DESC, event_id DESC) AS rn FROM stg_inventory)
WHERE rn = 1"""

def _quality_checks() -> str:
    checks = []
    for model in ("stg_orders", "stg_payments", "stg_users", "stg_products", "stg_shipping"):
        checks.append(("not_null", model, "event_id", None))
        checks.append(("unique", model, "event_id", None))
        if model == "stg_orders":
            checks.append(("accepted_values", model, "order_status", "'PLACED', 'CONFIRMED', 'CANCELLED', 'FULFILLED'"))
        if model == "stg_payments":
            checks.append(("accepted_values", model, "payment_status", "'SUCCESS', 'FAILED', 'PENDING', 'REFUNDED'"))
        if model == "stg_users":
            checks.append(("not_null", model, "email", None))
    for model, column in (("dim_users", "user_id"), ("dim_products", "product_id"), ("dim_date", "date_day"),
                          ("fact_orders", "order_id"), ("fact_payments", "payment_id"),
                          ("fact_shipping", "shipment_id")):
        checks.append(("not_null", model, column, None))
        checks.append(("unique", model, column, None))
        if model == "fact_orders":
            checks.append(("relationships", model, "user_id", ("dim_users", "user_id")))
            checks.append(("relationships", model, "product_id", ("dim_products", "product_id")))
        if model in ("fact_payments", "fact_shipping"):
            checks.append(("relationships", model, "order_id", ("fact_orders", "order_id")))
    selects = []
    for kind, model, column, extra in checks:
        if kind == "not_null":
            count = f"(SELECT count(*) FROM {model} WHERE {column} IS NULL)"
        elif kind == "unique":
            count = (f"(SELECT count(*) FROM (SELECT {column} FROM {model} WHERE {column} IS NOT NULL "
                     f"GROUP BY {column} HAVING count(*) > 1))")
        elif kind == "accepted_values":
            count = (f"(SELECT count(DISTINCT {column}) FROM {model} WHERE {column} IS NOT NULL "
                     f"AND {column} NOT IN ({extra}))")
        else:
            parent, field = extra
            count = (f"(SELECT count(*) FROM {model} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.{field} = c.{column}))")
        selects.append(f"SELECT '{kind}_{model}_{column}' AS check_name, {count} AS failures")
    body = " UNION ALL ".join(selects)
    return (LAYERS.rstrip("\n") + ",\ndim_date AS (SELECT CAST(d AS DATE) AS date_day FROM "
            "generate_series(DATE '2025-10-24' - INTERVAL 365 DAY, DATE '2025-10-24' + INTERVAL 365 DAY, "
            "INTERVAL 1 DAY) AS t(d)),\nchecks AS (" + body + ")\n"
            "SELECT check_name, failures, failures > 0 AS should_warn, failures > 0 AS should_error FROM checks")


RUN_QUALITY_CHECKS = _quality_checks()


def _naive_utc(sql: str, columns: tuple[str, ...]) -> str:
    """``sql`` with its time-zone-aware output columns given as naive UTC timestamps,
    the form in which Spark returns timestamps in a UTC session."""
    if not columns:
        return sql
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql}\n)"


#: Output columns of each query that hold instants.
_INSTANT_COLUMNS: dict[str, tuple[str, ...]] = {
    "stg_orders": ("event_timestamp", "ingestion_ts"),
    "stg_payments": ("event_timestamp", "ingestion_ts"),
    "stg_users": ("event_timestamp", "ingestion_ts", "signup_ts"),
    "stg_products": ("event_timestamp", "ingestion_ts"),
    "stg_shipping": ("event_timestamp", "ingestion_ts", "shipped_timestamp", "delivered_timestamp"),
    "silver_orders": ("order_timestamp",),
    "silver_payments": ("payment_timestamp",),
    "silver_users": ("signup_ts", "event_timestamp"),
    "silver_products": ("event_timestamp",),
    "silver_shipping": ("shipped_timestamp", "delivered_timestamp"),
    "incremental_silver_orders": ("order_timestamp",),
    "dim_users": ("signup_ts",),
    "recent_metrics": ("metric_timestamp", "created_at"),
    "kpi_daily_revenue": ("metric_timestamp",),
    "kpi_daily_orders": ("metric_timestamp",),
    "kpi_total_revenue": ("metric_timestamp",),
    "check_not_null": ("ingestion_ts",),
    "check_source_freshness": ("max_loaded_at",),
    "payment_risk_scores": ("ingestion_ts",),
    "bronze_topic_day_scan": ("event_timestamp", "ingestion_ts", "created_at", "updated_at"),
    "events_per_minute": ("minute_start",),
    "throughput_shortfall": ("minute_start",),
    "upsert_users_clean": ("signup_ts", "event_timestamp", "created_at", "updated_at"),
    "upsert_products_clean": ("event_timestamp", "created_at", "updated_at"),
    "upsert_orders_clean": ("order_timestamp", "created_at", "updated_at"),
    "upsert_payments_clean": ("payment_timestamp", "created_at", "updated_at"),
    "upsert_shipping_clean": ("shipped_timestamp", "delivered_timestamp", "created_at", "updated_at"),
    "upsert_fact_orders": ("created_at", "updated_at"),
    "upsert_fact_payments": ("created_at", "updated_at"),
    "upsert_fact_shipping": ("created_at", "updated_at"),
    "inventory_stock_by_warehouse": ("as_of",),
    "erase_closed_accounts": ("signup_ts",),
    "order_timeline": ("placed_at", "confirmed_at", "paid_at", "fulfilled_at", "shipped_at", "delivered_at", "cancelled_at",
                       "refunded_at"),
}


#: Query name to reference SQL.
ORACLE_SQL: dict[str, str] = {
    "stg_orders": STG_ORDERS,
    "stg_payments": STG_PAYMENTS,
    "stg_users": STG_USERS,
    "stg_products": STG_PRODUCTS,
    "stg_shipping": STG_SHIPPING,
    "silver_orders": SILVER_ORDERS,
    "silver_payments": SILVER_PAYMENTS,
    "silver_users": SILVER_USERS,
    "silver_products": SILVER_PRODUCTS,
    "silver_shipping": SILVER_SHIPPING,
    "dim_users": DIM_USERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
    "fact_payments": FACT_PAYMENTS,
    "fact_shipping": FACT_SHIPPING,
    "daily_revenue": DAILY_REVENUE,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE,
    "top_selling_products": TOP_SELLING_PRODUCTS,
    "conversion_rate": CONVERSION_RATE,
    "recent_daily_revenue": RECENT_DAILY_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "top_products": TOP_PRODUCTS,
    "conversion_preview": CONVERSION_PREVIEW,
    "recent_metrics": RECENT_METRICS,
    "kpi_daily_revenue": KPI_DAILY_REVENUE,
    "kpi_daily_orders": KPI_DAILY_ORDERS,
    "kpi_total_revenue": KPI_TOTAL_REVENUE,
    "table_row_counts": TABLE_ROW_COUNTS,
    "check_not_null": CHECK_NOT_NULL,
    "check_unique": CHECK_UNIQUE,
    "check_accepted_values": CHECK_ACCEPTED_VALUES,
    "check_relationships": CHECK_RELATIONSHIPS,
    "check_source_freshness": CHECK_SOURCE_FRESHNESS,
    "full_rebuild_from_bronze": FULL_REBUILD_FROM_BRONZE,
    "payment_risk_scores": PAYMENT_RISK_SCORES,
    "bronze_topic_day_scan": BRONZE_TOPIC_DAY_SCAN,
    "flag_late_events": FLAG_LATE_EVENTS,
    "late_event_counts": LATE_EVENT_COUNTS,
    "events_per_minute": EVENTS_PER_MINUTE,
    "throughput_shortfall": THROUGHPUT_SHORTFALL,
    "incremental_silver_orders": SILVER_ORDERS,
    "upsert_users_clean": UPSERT_USERS_CLEAN,
    "upsert_products_clean": UPSERT_PRODUCTS_CLEAN,
    "upsert_orders_clean": UPSERT_ORDERS_CLEAN,
    "upsert_payments_clean": UPSERT_PAYMENTS_CLEAN,
    "upsert_shipping_clean": UPSERT_SHIPPING_CLEAN,
    "upsert_fact_orders": UPSERT_FACT_ORDERS,
    "upsert_fact_payments": UPSERT_FACT_PAYMENTS,
    "upsert_fact_shipping": UPSERT_FACT_SHIPPING,
    "enforce_fact_constraints": ENFORCE_FACT_CONSTRAINTS,
    "upsert_silver_from_bronze": UPSERT_SILVER_FROM_BRONZE,
    "upsert_gold_from_silver": UPSERT_GOLD_FROM_SILVER,
    "carrier_delivery_performance": CARRIER_DELIVERY_PERFORMANCE,
    "inventory_stock_by_warehouse": INVENTORY_STOCK_BY_WAREHOUSE,
    "net_daily_revenue": NET_DAILY_REVENUE,
    "order_timeline": ORDER_TIMELINE,
    "erase_closed_accounts": ERASE_CLOSED_ACCOUNTS,
    "daily_order_status": DAILY_ORDER_STATUS,
    "run_quality_checks": RUN_QUALITY_CHECKS,
}
ORACLE_SQL = {name: _naive_utc(sql, _INSTANT_COLUMNS.get(name, ())) for name, sql in ORACLE_SQL.items()}
