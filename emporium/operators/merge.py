"""Merges of the upsert path: type-1 upserts, insert-if-absent and serial keys.

Tables on this path are merged, never rebuilt: new keys are inserted,
existing keys have the listed columns overwritten (NULLs included), keep
``created_at`` and get a new ``updated_at``, and nothing is deleted.  A merge
is a full outer join on the key; both sides are unique on it, so the join is
one-to-one and no key can fan out.

Serial identifiers (surrogate keys, alert and metric ids) are assigned with
:func:`assign_ids`, which numbers rows in a total order without ever
gathering them into one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import checkpoint_root


def _lit_ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def keyed_upsert(target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str],
                 now: dt.datetime | Column) -> DataFrame:
    """Type-1 merge of ``source`` into ``target`` on ``key``.

    The result has the target's columns.  Columns that neither side
    provides for a new row (such as a surrogate key) are NULL and are filled
    by the caller.
    """
    now_col = _lit_ts(now)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_source"), F.lit(False))
    source_cols = set(source.columns)
    out: list[Column] = []
    for field in target.schema.fields:
        c = field.name
        if c == key:
            expr = F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}"))
        elif c in update_cols:
            expr = F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        elif c == "created_at":
            expr = F.when(in_t, F.col("t.created_at")).otherwise(now_col)
        elif c == "updated_at":
            expr = F.when(in_s, now_col).otherwise(F.col("t.updated_at"))
        elif c in source_cols:
            expr = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        else:
            expr = F.col(f"t.{c}")
        out.append(expr.cast(field.dataType).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add the source rows whose key the target lacks; existing rows stay as they are."""
    new = source.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def assign_ids(df: DataFrame, id_col: str, order_cols: Sequence[str], start: int) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``order_cols`` must order the rows totally (end with a unique key).  The
    rows are range-partitioned and sorted within partitions, and every row's
    number is its partition's offset plus its position.  The offsets are a
    table with a row for each partition, joined to the rows.  The numbered rows are checkpointed once, so the
    count and the numbering read the same partitions.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    # Both passes must see the same partitions: a recomputed range partitioning could
    # sample different bounds.  A reliable checkpoint in the shared checkpoint folder
    # fixes them and survives the loss of an executor.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))  # a row for each partition
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_pid", (F.coalesce(before, F.lit(0)) + start).alias("_before"))
    position = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(id_col, F.col("_before") + position + 1)
    return numbered.drop("_pid", "_mono", "_before")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest value of ``id_col`` (0 for an empty table); a single number reaches the driver."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def fill_new_ids(merged: DataFrame, existing: DataFrame, id_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Give rows whose ``id_col`` is NULL new ids above every id in ``existing``."""
    start = max_id(existing, id_col)
    kept = merged.where(F.col(id_col).isNotNull())
    new = assign_ids(merged.where(F.col(id_col).isNull()).drop(id_col), id_col, order_cols, start)
    return kept.unionByName(new.select(*merged.columns))
