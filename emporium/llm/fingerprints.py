"""Near-copies by SimHash fingerprints of 64 bits.

A fingerprint bit is set where most shingle hashes of a text have it set, so texts that share
most shingles differ in few bits.  Fingerprints within a few bits of each other are found by a
binary trie that is joined with itself: pairs of its nodes are followed down together, the bits
in which they differ add up, and a pair is dropped as soon as they exceed the budget.

Two fingerprints that differ in ``k`` bits differ in at most ``k / 2`` bits of one of their
halves.  So the trie is walked twice, with either half on top, and the upper half has only half
the budget: few node pairs get past the first levels.

The first levels are walked by a shuffle that brings every pair of subtries within the budget
together, and a task walks one pair of subtries at a time.  Tasks return links that connect
what they found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.hashing import row_slices
from emporium.llm.storage import stored

#: Fingerprints in a subtrie that a task walks, and the fewest and most levels above the subtries.
SUBTRIE = 200_000
TOP_LEVELS = (5, 20)
#: Node pairs that a task follows down at once.
FRONT = 1 << 18
_SEED = 42


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of each run of ``width`` words; a text with fewer words is one shingle."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z and ASCII white space
    shingles = map(b" ".join, zip(*[words[i:] for i in range(width)])) if len(words) >= width else [b" ".join(words)]
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64) if words else np.zeros(0, np.uint64)


def fingerprint(text: str | None, width: int = 3) -> int:
    """The fingerprint of one text; 0 for a text without words."""
    hashes = _shingle_hashes((text or "").encode(), width)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, width: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed number, of every whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            bits = [fingerprint(x.as_py(), width) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))],
                                             names=["doc", "bits"])

    return (documents.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
            .mapInArrow(sign, "doc bigint, bits bigint").withColumnRenamed("doc", doc_id))


def _swap_halves(bits: Column) -> Column:
    return F.shiftleft(bits, 32).bitwiseOR(F.shiftrightunsigned(bits, 32))


def _levels(distinct: DataFrame) -> int:
    """How many levels to walk by the shuffle, so that no subtrie is larger than a task should hold."""
    fewest, most = TOP_LEVELS
    for levels in range(fewest, most):
        counts = distinct.groupBy(F.shiftrightunsigned("bits", 64 - levels)).count()
        if (counts.agg(F.max("count")).first()[0] or 0) <= SUBTRIE:
            return levels
    return most


def _first_one(values: np.ndarray, starts: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where the node that begins at each start parts into zeros and ones at ``bit``."""
    return np.searchsorted(values, values[starts] & ~(bit | bit - np.uint64(1)) | bit)


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Put every ``x`` and its ``y`` under one root; each member points at its root before and after."""
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root != (up := root[root])).any():
            root[:] = up


def walk(low: np.ndarray, high: np.ndarray | None, top: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between two subtries, or within one if ``high`` is None.

    A subtrie is a sorted array of distinct fingerprints that agree in their first ``top`` bits.
    The upper half of a pair may differ in half of ``distance`` bits.  Each fingerprint with a
    link comes with one that represents all that it is connected with.
    """
    own, shift = high is None, 0 if high is None else len(low)
    high = low if own else high
    root = np.arange(shift + len(high))
    apart = int(low[0] ^ high[0]) >> (64 - top)
    todo = [(np.array([[0, len(low), 0, len(high), apart.bit_count()]], np.int64), top)]
    while todo:
        pairs, level = todo.pop()
        if len(pairs) > FRONT:
            todo += [(pairs[:FRONT], level), (pairs[FRONT:], level)]
            continue
        single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        x, y = pairs[single, 0], pairs[single, 2]
        near = np.bitwise_count(low[x] ^ high[y]) <= distance
        _unite(root, x[near], y[near] + shift)
        a, a_end, b, b_end, differ = pairs[~single].T
        if not len(a):
            continue
        bit = np.uint64(1 << (63 - level))
        a_mid, b_mid = _first_one(low, a, bit), _first_one(high, b, bit)
        crossed = differ + 1 <= (distance // 2 if level < 32 else distance)
        # a node that meets itself needs only one of the two crossed pairs
        both = crossed & (a != b) if own else crossed
        pairs = np.concatenate([
            np.stack([a, a_mid, b, b_mid, differ], axis=1), np.stack([a_mid, a_end, b_mid, b_end, differ], axis=1),
            np.stack([a, a_mid, b_mid, b_end, differ + 1], axis=1)[crossed],
            np.stack([a_mid, a_end, b, b_mid, differ + 1], axis=1)[both]])
        some = (pairs[:, 0] < pairs[:, 1]) & (pairs[:, 2] < pairs[:, 3])
        if own:
            some &= (pairs[:, 0] != pairs[:, 2]) | (pairs[:, 1] - pairs[:, 0] > 1)
        if some.any():
            todo.append((pairs[some], level + 1))
    members = low if own else np.concatenate([low, high])
    linked = np.flatnonzero(root != np.arange(len(root)))
    return members[linked], members[root[linked]]


def _links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within the distance."""
    top = _levels(distinct)
    flips = [sum(1 << i for i in some) for n in range(distance // 2 + 1) for some in combinations(range(top), n)]
    bits, node = F.col("bits"), F.shiftrightunsigned("bits", 64 - top).cast("int")
    turned = (distinct.select("bits", F.explode(F.lit([False, True])).alias("swapped"))
              .withColumn("bits", F.when(F.col("swapped"), _swap_halves(bits)).otherwise(bits)))
    pairs = (turned.withColumn("other", F.explode(F.transform(F.lit(flips), lambda flip: node.bitwiseXOR(flip))))
             .select("swapped", F.least(node, "other").alias("low"), F.greatest(node, "other").alias("high"), "bits"))

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        values = np.sort(table["bits"].to_numpy().view(np.uint64))
        cut = int(np.searchsorted(values, np.uint64(high << (64 - top))))
        a = b = np.zeros(0, np.uint64)
        if low == high:
            a, b = walk(values, None, top, distance)
        elif 0 < cut < len(values):
            a, b = walk(values[:cut], values[cut:], top, distance)
        return pa.table({"swapped": pa.array(np.full(len(a), key[0].as_py())), "a": a.view(np.int64), "b": b.view(np.int64)})

    found = pairs.groupBy("swapped", "low", "high").applyInArrow(join, "swapped boolean, a bigint, b bigint")
    return found.select(*[F.when(F.col("swapped"), _swap_halves(F.col(c))).otherwise(F.col(c)).alias(c) for c in ("a", "b")])


def fingerprint_groups(documents: DataFrame, distance: int = 3, width: int = 3, doc_id: str = "doc_id", text: str = "text"
                       ) -> DataFrame:
    """Each document's class of near-copies: ``doc_id, fingerprint, component_id``.

    Words are split at ASCII white space, A-Z counting as a-z, and each run of ``width`` words
    counts as often as it occurs.  ``fingerprint`` is in hexadecimal.  Fingerprints link when
    they differ in at most ``distance`` bits, and ``component_id`` is the smallest id that a chain
    of links reaches.

    Null and empty texts have fingerprint 0 and are linked like any other.  Ids are whole
    numbers; rows that share an id are documents of their own, and a class without any id has
    a null one.  Other columns are ignored.
    """
    signed = stored(fingerprints(documents, width, doc_id, text).withColumnRenamed(doc_id, "doc"), "fingerprints")
    distinct = stored(signed.groupBy("bits").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    links = stored(_links(distinct, distance), "fingerprint-links")
    named = (distinct.join(connected_components(links).withColumnRenamed("node", "bits"), "bits", "left")
             .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    classes = named.join(named.groupBy("component").agg(F.min("first").alias("component_id")), "component")
    return (signed.join(classes.select("bits", "component_id"), "bits")
            .select(F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
