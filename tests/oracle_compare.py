"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "topic_messages", "events_raw", "users_clean", "products_clean", "orders_clean", "dim_users",
    "fraud_alerts", "inventory_alerts", "pipeline_metrics",
]


def duckdb_connection(root: str, time_zone: str = "UTC") -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (Decimal, int)) and not isinstance(value, bool):
        return ("num", str(Decimal(value).normalize()) if Decimal(value) != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("num", "nan")
        return ("num", str(Decimal(round(value, 6)).quantize(Decimal("0.000001")).normalize()))
    if isinstance(value, (bytes, bytearray)):
        return ("bytes", bytes(value))
    return value


def normalized(rows, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def compare(spark_df, con, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against the DuckDB query."""
    spark_rows = [r.asDict() for r in spark_df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = [dict(zip(duck_cols, r)) for r in rel.fetchall()]
    aware = {c for row in duck_rows for c, v in row.items() if isinstance(v, dt.datetime) and v.tzinfo is not None}
    if aware:
        return False, f"reference returns time-zone-aware columns {sorted(aware)}; Spark returns naive UTC"
    cols = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in cols if c not in duck_cols]
    if missing:
        return False, f"columns missing in reference: {missing}"
    a = normalized(spark_rows, cols)
    b = normalized(duck_rows, cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_duck = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows; "
        f"only in spark {only_spark}; only in reference {only_duck}"
    )
