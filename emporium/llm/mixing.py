"""Mixing the sources of a corpus to target weights.

A token budget flows down a tree of categories, such as domain, language and source.  A
category that can't fill its share passes the rest to its siblings, and only what they
can't take either goes up.  Each leaf then fills its budget with whole epochs and the
beginning of one more, all in seeded orders.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored

#: Slices of a leaf's order; only the slice in which its budget ends is summed row by row.
SLICES = 4096

Path = tuple[str | None, ...]


def divide(budget: float, wants: Mapping[Path, float], capacity: Mapping[Path, float]) -> dict[Path, float]:
    """Divide a budget by weight among siblings; what one can't hold goes to the others."""
    given = dict.fromkeys(wants, 0.0)
    open_ = {k for k in wants if wants[k] > 0 and capacity[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(wants[k] for k in open_)
        full = {k for k in open_ if budget * wants[k] / total >= capacity[k]}
        if not full:
            return given | {k: budget * wants[k] / total for k in open_}
        for k in full:
            given[k] = capacity[k]
        budget -= sum(capacity[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[Path, int], budget: float, weights: Mapping[Path, float], smoothing: float,
                 max_epochs: int) -> dict[Path, float]:
    """The token budget of each leaf; see :func:`mix_sources`."""
    held: dict[Path, int] = {}
    for leaf, n in tokens.items():
        for depth in range(len(leaf) + 1):
            held[leaf[:depth]] = held.get(leaf[:depth], 0) + n
    wants = {k: weights.get(k, n ** smoothing if n else 0) for k, n in held.items()}
    children: dict[Path, list[Path]] = {}
    room = {k: max_epochs * tokens.get(k, 0) for k in held}
    for k in sorted(held, key=len, reverse=True):  # a category holds what its children may take
        if k:
            children.setdefault(k[:-1], []).append(k)
            room[k[:-1]] += room[k] if wants[k] > 0 else 0
    budgets = {(): min(budget, room.get((), 0))}
    for parent in sorted(children, key=len):
        some = children[parent]
        budgets |= divide(budgets[parent], {k: wants[k] for k in some}, {k: room[k] for k in some})
    return {leaf: budgets[leaf] for leaf in tokens}


def words(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mix_sources(documents: DataFrame, levels: Sequence[str], weights: Mapping[Path, float] | None = None,
                budget: int | None = None, smoothing: float = 1.0, max_epochs: int = 4, seed: int = 0,
                tokens: Column | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents of the mix with ``n_tokens`` and ``epoch``; a document comes once in each of its epochs.

    ``levels`` name the columns of the category tree from the top.  ``weights`` gives the
    weight of a category among its siblings by its path, such as ``("web", "en")``; a
    category that isn't named weighs its number of tokens to the power ``smoothing``.
    ``budget`` is in tokens, by default as many as there are; ``tokens`` counts those of a
    document, by default its words.  No document is used more than ``max_epochs`` times.

    Only the totals of the leaves, a row for each combination of categories, reach the driver.
    Null is a category like any other, and documents without tokens count as any other.
    Repeated rows come together.  A leaf's last document is the last that fits wholly, so a
    leaf stays below its budget by less than one document or set of repeated rows.
    Columns named ``n_tokens`` and ``epoch`` are replaced.

    The budgets are worked out on a table of ids and counts; the texts are read once to count
    their tokens and once to write the mix, and never shuffled.
    """
    spark = documents.sparkSession
    count = words(F.col(text)) if tokens is None else tokens
    leaf = F.to_json(F.array(*[F.col(c).cast("string") for c in levels]))
    key = F.xxhash64(doc_id, F.when(F.col(doc_id).isNull(), F.col(text)))
    kept = [c for c in documents.columns if c not in ("n_tokens", "epoch")]
    counted = stored(documents.select(leaf.alias("leaf"), key.alias("key"), count.alias("n_tokens")), "mix-counts")
    totals = {r["leaf"]: r["n"] for r in counted.groupBy("leaf").agg(F.sum("n_tokens").alias("n")).toLocalIterator()}
    paths = {k: tuple(json.loads(k)) for k in totals}
    budgets = leaf_budgets({paths[k]: n for k, n in totals.items()}, budget or sum(totals.values()), weights or {},
                           smoothing, max_epochs)
    plan = []
    for name, n in totals.items():
        wanted = round(budgets[paths[name]])
        whole = min(max_epochs, wanted // n) if n else 1
        plan.append((name, whole, wanted - whole * n if n else 0))
    # as an Arrow table, which Spark reads without Python workers of another kind beside those of other operators
    plan = pa.table(dict(zip(("leaf", "whole", "rest"), map(pa.array, zip(*plan) if plan else ([], [], []),
                                                            (pa.string(), pa.int32(), pa.int64())))))
    plan = spark.createDataFrame(plan, "leaf string, whole int, rest bigint")

    order = F.xxhash64(F.lit(seed), F.col("whole"), F.col("key"))
    last = _last_of_partial_epochs(counted.join(F.broadcast(plan.where("rest > 0")), "leaf").withColumn("order", order))
    plan = plan.join(last, "leaf", "left").select("leaf", "whole", "last")  # a row for each leaf
    epochs = F.col("whole") + F.coalesce(order <= F.col("last"), F.lit(False)).cast("int")
    rows = documents.select(F.struct(*kept).alias("row"), count.alias("n_tokens"), leaf.alias("leaf"), key.alias("key"))
    return (rows.join(F.broadcast(plan), "leaf").withColumn("epochs", epochs).where("epochs > 0")
            .select("row.*", "n_tokens", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch")))


def _last_of_partial_epochs(rows: DataFrame) -> DataFrame:
    """For each leaf the greatest ``order`` up to which its documents fit into ``rest`` tokens."""
    rows = rows.withColumn("slice", F.floor(F.col("order") / (2.0 ** 64 / SLICES)).cast("int"))
    up_to = F.sum("n").over(Window.partitionBy("leaf").orderBy("slice"))
    ends = (rows.groupBy("leaf", "rest", "slice").agg(F.sum("n_tokens").alias("n"), F.min("order").alias("first"))
            .withColumn("before", up_to - F.col("n")).where("before <= rest")
            .groupBy("leaf").agg(F.max(F.struct("slice", "before", "first")).alias("end")))
    edge = rows.join(F.broadcast(ends), "leaf").where("slice = end.slice")  # a row for each leaf
    sums = F.col("end.before") + F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("order"))
    return (edge.withColumn("fits", sums <= F.col("rest")).groupBy("leaf")
            .agg(F.coalesce(F.max(F.when(F.col("fits"), F.col("order"))), F.min("end.first") - 1).alias("last")))
