"""Key and foreign-key rules checked before a merge, instead of database constraints.

A database would abort the whole load on the first violation.  Here every
candidate row is classified: accepted rows go on to the merge and rejected
rows come back with the first rule they break, so they can be kept and
retried when, for instance, a late parent arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
MISSING_PARENT = "missing_parent"


SHARED_VALUE = "shared_value"


class ConstraintViolation(ValueError):
    """Raised in strict mode when any candidate row is rejected."""


def enforce_constraints(candidates: DataFrame, key: str, parents: dict[str, DataFrame] | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Split ``candidates`` into (accepted, rejected).

    Rules, in order: ``key`` is not NULL; ``key`` occurs once among the
    candidates; each foreign-key column is not NULL and appears among its
    parent keys (``parents`` maps the column to a DataFrame holding each key once).
    ``rejected`` has the candidate's columns plus ``reason``.

    Key counts are a keyed aggregation joined back (map-side combined, so
    a hot key is reduced before the shuffle); parent checks join the parent
    table as it is, so adaptive execution can split a parent that many rows name.
    """
    counts = candidates.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    checked = candidates.join(counts, key, "left").withColumn(
        "reason",
        F.when(F.col(key).isNull(), F.lit(NULL_KEY)).when(F.col("_n") > 1, F.lit(DUPLICATE_KEY)),
    ).drop("_n")
    for column, parent in (parents or {}).items():
        present = parent.select(F.col(column).alias("_parent")).withColumn("_found", F.lit(True))
        checked = checked.join(present, checked[column] == present["_parent"], "left")
        missing = F.col(column).isNull() | F.col("_found").isNull()
        checked = checked.withColumn(
            "reason", F.coalesce(F.col("reason"), F.when(missing, F.lit(MISSING_PARENT)))
        ).drop("_parent", "_found")
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    rejected = checked.where(F.col("reason").isNotNull())
    return accepted.select(*candidates.columns), rejected.select(*candidates.columns, "reason")


def mark_shared_values(source: DataFrame, stored: DataFrame, key: str, column: str) -> DataFrame:
    """``source`` with a ``reason`` where a row with another key has the same value in ``column``.

    The other row may be in ``source`` or in ``stored``, the table before the merge; all source
    rows that share a value are marked.  NULL is shared with nothing.
    """
    owners = (source.select(column, key).unionByName(stored.select(column, key)).where(F.col(column).isNotNull())
              .groupBy(column).agg(F.min(F.struct(key)).alias("_first"), F.max(F.struct(key)).alias("_last"))
              .where(~F.col("_first").eqNullSafe(F.col("_last"))).select(column, F.lit(SHARED_VALUE).alias("reason")))
    return source.join(owners, column, "left").select(*source.columns, "reason")


def raise_on_rejects(rejected: DataFrame, what: str) -> None:
    """Strict mode: fail when any row was rejected (one small count reaches the driver)."""
    n = rejected.count()
    if n:
        sample = [r.asDict() for r in rejected.limit(5).collect()]
        raise ConstraintViolation(f"{n} {what} rows rejected, for example {sample}")
