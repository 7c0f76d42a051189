"""Event contracts of the six topics and their check as Column expressions.

Each topic has an open JSON object contract: required fields, JSON types,
enumerations and minimums; extra fields pass.  On top of the declared
contract, values must also fit the warehouse columns they will land in:
``event_id`` must be a UUID, integers must fit ``int``, money must fit
``decimal(12,2)`` and payload dates and times must parse (an empty string
passes, as the staging layer turns it into NULL).  ``event_timestamp`` is
only required to be a string here; reading it is the job of timestamp
normalisation.

The check of all topics runs in one pass over a mixed stream: every rule is
guarded by the message's topic, and each field is looked up once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J
from emporium.functions.times import is_uuid, parse_date, parse_instant


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # JSON Schema type: string, integer, number or boolean
    required: bool = False
    enum: tuple[str, ...] | None = None
    minimum: int | None = None
    nullable: bool = False
    fmt: str | None = None  # uuid, date-time, date or money


def _envelope() -> list[Field]:
    return [
        Field("event_id", "string", required=True, fmt="uuid"),
        Field("event_timestamp", "string", required=True),
        Field("schema_version", "string"),
    ]


# Accepted values of the enumerated fields, as declared by the topic contracts.
CURRENCIES = ("USD", "EUR", "INR")
ORDER_STATUSES = ("PLACED", "CONFIRMED", "CANCELLED", "FULFILLED")
PAYMENT_METHODS = ("CARD", "UPI", "PAYPAL", "NET_BANKING")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUNDED")
SHIPPING_STATUSES = ("PENDING", "SHIPPED", "IN_TRANSIT", "DELIVERED")

CONTRACTS: dict[str, list[Field]] = {
    "orders_events": _envelope() + [
        Field("order_id", "string", required=True),
        Field("user_id", "string", required=True),
        Field("product_id", "string", required=True),
        Field("quantity", "integer", required=True, minimum=1),
        Field("unit_price", "number", required=True, minimum=0, fmt="money"),
        Field("total_amount", "number", required=True, minimum=0, fmt="money"),
        Field("currency", "string", required=True, enum=CURRENCIES),
        Field("order_status", "string", required=True, enum=ORDER_STATUSES),
    ],
    "payments_events": _envelope() + [
        Field("payment_id", "string", required=True),
        Field("order_id", "string", required=True),
        Field("user_id", "string", required=True),
        Field("amount", "number", required=True, minimum=0, fmt="money"),
        Field("currency", "string", required=True, enum=CURRENCIES),
        Field("payment_method", "string", required=True, enum=PAYMENT_METHODS),
        Field("payment_status", "string", required=True, enum=PAYMENT_STATUSES),
    ],
    "users_events": _envelope() + [
        Field("user_id", "string", required=True),
        Field("email", "string", required=True),
        Field("full_name", "string", required=True),
        Field("city", "string"),
        Field("country", "string"),
        Field("signup_ts", "string", fmt="date-time"),
        Field("is_active", "boolean", required=True),
    ],
    "product_catalog_events": _envelope() + [
        Field("product_id", "string", required=True),
        Field("sku", "string", required=True),
        Field("product_name", "string", required=True),
        Field("category", "string"),
        Field("unit_price", "number", required=True, minimum=0, fmt="money"),
        Field("is_active", "boolean", required=True),
    ],
    "inventory_events": _envelope() + [
        Field("product_id", "string", required=True),
        Field("sku", "string", required=True),
        Field("warehouse_id", "string", required=True),
        Field("stock_level", "integer", required=True, minimum=0),
        Field("reorder_level", "integer", required=True, minimum=0),
    ],
    "shipping_events": _envelope() + [
        Field("shipment_id", "string", required=True),
        Field("order_id", "string", required=True),
        Field("carrier", "string", required=True),
        Field("shipping_status", "string", required=True, enum=SHIPPING_STATUSES),
        Field("estimated_delivery_date", "string", required=True, fmt="date"),
        Field("shipped_timestamp", "string", nullable=True, fmt="date-time"),
        Field("delivered_timestamp", "string", nullable=True, fmt="date-time"),
    ],
}

EVENT_TOPICS = tuple(CONTRACTS)

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _field_rules(f: Field, cols: dict[str, Column]) -> list[tuple[str, Column]]:
    """(rule name, failure predicate) pairs of one field, in checking order.

    ``cols`` holds the field's precomputed ``kind``, ``text``, ``double`` and
    ``money`` columns.
    """
    kind = cols["kind"]
    present = kind != "missing"
    json_null = kind == "null"
    if f.type == "number":
        type_ok = kind.isin("integer", "number")
    else:
        type_ok = kind == f.type
    if f.nullable:
        type_ok = type_ok | json_null
    typed = present & type_ok & ~json_null
    rules: list[tuple[str, Column]] = []
    if f.required:
        rules.append(("required", ~present))
    rules.append(("type", present & ~type_ok))
    if f.enum is not None:
        rules.append(("enum", typed & ~cols["text"].isin(*f.enum)))
    if f.minimum is not None:
        rules.append(("minimum", typed & (cols["double"] < f.minimum)))
    if f.type == "integer":
        rules.append(("range", typed & ((cols["double"] < INT_MIN) | (cols["double"] > INT_MAX))))
    if f.fmt == "money":
        rules.append(("range", typed & cols["money"].isNull()))
    if f.fmt == "uuid":
        rules.append(("format", typed & ~is_uuid(cols["text"])))
    elif f.fmt == "date-time":
        rules.append(("format", typed & (cols["text"] != "") & parse_instant(cols["text"]).isNull()))
    elif f.fmt == "date":
        rules.append(("format", typed & (cols["text"] != "") & parse_date(cols["text"]).isNull()))
    return rules


def _field_groups() -> list[tuple[Field, list[str]]]:
    """Distinct field specifications with the topics that declare them, in contract order."""
    groups: dict[Field, list[str]] = {}
    for t, fields in CONTRACTS.items():
        for f in fields:
            groups.setdefault(f, []).append(t)
    return list(groups.items())


def with_contract_errors(decoded: DataFrame, topic_col: str = "topic", json_col: str = "json") -> DataFrame:
    """Add ``contract_errors``: the broken rules of each JSON object as
    ``<rule>:<field>`` text, the first one of each failing field (empty when
    valid), and ``contract_error_count``: the number of broken rules.

    Rows whose JSON root is not an object get the single error ``type:root``;
    rows of unknown topics get ``topic:unknown``.

    The check runs in stages of narrow columns: each field is looked up once
    (only for the topics that declare it), its JSON type is computed once,
    and each field specification shared by several topics is checked once,
    so no lookup or type test is repeated inside the rules.
    """
    topic = F.col(topic_col)
    v = F.col(json_col)
    topics_of: dict[str, list[str]] = {}
    for t, fields in CONTRACTS.items():
        for f in fields:
            topics_of.setdefault(f.name, []).append(t)
    fields = {f.name: f for f, _ in _field_groups()}
    staged = decoded.select(
        "*", *[F.when(topic.isin(*ts), J.member(v, n)).alias(f"_f_{n}") for n, ts in topics_of.items()]
    )
    derived = []
    for n, f in fields.items():
        value = F.col(f"_f_{n}")
        derived.append(F.schema_of_variant(value).alias(f"_s_{n}"))
        if f.type in ("integer", "number"):
            derived.append(F.try_variant_get(value, "$", "double").alias(f"_n_{n}"))
        if f.enum is not None or f.fmt in ("uuid", "date-time", "date"):
            derived.append(F.try_variant_get(value, "$", "string").alias(f"_t_{n}"))
        if f.fmt == "money":
            derived.append(F.try_variant_get(value, "$", "decimal(12,2)").alias(f"_m_{n}"))
    staged = staged.select("*", *derived)
    numeric = {n for n, f in fields.items() if f.type in ("integer", "number")}
    staged = staged.select("*", *[
        J.kind_of_schema(F.col(f"_s_{n}"), F.col(f"_n_{n}") if n in numeric else F.lit(None).cast("double"))
        .alias(f"_k_{n}") for n in fields
    ])
    error_cols: list[str] = []
    extra_cols: list[str] = []
    checks: list[Column] = []
    for i, (f, ts) in enumerate(_field_groups()):
        n = f.name
        cols = {"kind": F.col(f"_k_{n}")}
        if f"_n_{n}" in staged.columns:
            cols["double"] = F.col(f"_n_{n}")
        if f"_t_{n}" in staged.columns:
            cols["text"] = F.col(f"_t_{n}")
        if f"_m_{n}" in staged.columns:
            cols["money"] = F.col(f"_m_{n}")
        error = None
        rules = dict(_field_rules(f, cols))
        for rule, failed in rules.items():
            cond = topic.isin(*ts) & failed
            error = F.when(cond, F.lit(f"{rule}:{n}")) if error is None else \
                error.when(cond, F.lit(f"{rule}:{n}"))
        name = f"_e_{i}"
        checks.append(error.alias(name))
        error_cols.append(name)
        if "minimum" in rules and "range" in rules:
            # The one pair of rules a single value can break together (e.g. -1e10).
            both = topic.isin(*ts) & rules["minimum"] & rules["range"]
            extra_cols.append(f"_x_{i}")
            checks.append(F.when(both, F.lit(1)).otherwise(F.lit(0)).alias(f"_x_{i}"))
    staged = staged.select("*", *checks)
    root_ok = J.is_object(v)
    errors = (
        F.when(~topic.isin(*EVENT_TOPICS), F.array(F.lit("topic:unknown")))
        .when(~root_ok, F.array(F.lit("type:root")))
        .otherwise(F.filter(F.array(*[F.col(c) for c in error_cols]), lambda e: e.isNotNull()))
    )
    extra = sum((F.col(c) for c in extra_cols), F.lit(0))
    count = F.when(~topic.isin(*EVENT_TOPICS) | ~root_ok, F.lit(1)).otherwise(F.size(errors) + extra)
    helpers = [c for c in staged.columns if c.startswith(("_f_", "_s_", "_n_", "_t_", "_m_", "_k_", "_e_", "_x_"))]
    return (staged.withColumn("contract_errors", errors)
            .withColumn("contract_error_count", count.cast("int"))
            .drop(*helpers))
