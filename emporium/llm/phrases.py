"""Phrases that are more than the sum of their words, such as names and set expressions.

Phrases of all lengths are counted side by side by dynamic itemset counting.  The texts are
dealt into shards that are scanned in turn, over and over.  Single words are counted from the
first scan on, and a longer phrase as soon as both phrases that are one word shorter have
reached the threshold, wherever in the round that happens.  Each phrase is counted until every
shard has been seen once since, so its count is exact, and a phrase with a rare part is
neither shuffled nor stored.

What has reached the threshold is known to tasks by a table of fixed size, a byte for each
slot of phrase hashes: the scan after which the slot's first phrase got there.  Phrases that
share a slot may be counted needlessly or early, but always for one full round.  Counts are
added up only for phrases that one shard holds often enough: a phrase that reaches the
threshold does so with at least its even share in some shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.hashing import Alphabet, row_slices, windows_of, words_of
from emporium.llm.storage import discard, stored, work_path

#: Characters that end a piece of text; no phrase spans them.
BREAKS = b".,;:!?\n\v\f\r"
#: Slots, as a power of two, of the tables that tell tasks about phrases (16 MB at most).
SLOT_BITS = 24
#: Where in a key its three slots begin; a phrase is in a table if all of them are set.
SLOTS_AT = (40, 20, 0)

_WORDS = Alphabet.of(b" \t" + BREAKS)
_BREAK = np.isin(np.arange(256), list(BREAKS))
_NEVER = 255


class _Phrases:
    """All phrases in some texts: the key of each by its number of words and its first word."""

    def __init__(self, batch: pa.RecordBatch, longest: int):
        self.words = words_of(batch.column(0), _WORDS)
        self.rows = self.words.row_of()
        piece = np.cumsum(_BREAK[self.words.data], dtype=np.int32)[self.words.starts]
        salt = batch.column(1).to_numpy().view(np.uint64)[self.rows]
        self.keys, self.inside = {}, {}
        for k in range(1, longest + 1):
            hashes = windows_of(self.words.hashes, k)
            n = len(hashes)
            self.keys[k] = hashes + salt[:n]
            self.inside[k] = (self.rows[:n] == self.rows[k - 1:k - 1 + n]) & (piece[:n] == piece[k - 1:k - 1 + n])

    def texts(self, at: np.ndarray, k: int) -> list[bytes]:
        """The phrases of ``k`` words that begin at some words, in lower case and with single spaces."""
        folded = _WORDS.fold[self.words.data].tobytes()
        parts = [[folded[a:b] for a, b in zip(self.words.starts[at + i].tolist(), self.words.ends[at + i].tolist())]
                 for i in range(k)]
        return [b" ".join(x) for x in zip(*parts)]


def _slots(keys: np.ndarray, at: int = SLOTS_AT[0]) -> np.ndarray:
    return keys >> np.uint64(at) & np.uint64((1 << SLOT_BITS) - 1)


def _slot_table(phrases: DataFrame) -> np.ndarray:
    """A bit for each of :data:`SLOTS_AT` and each slot that tells whether one of the phrases has it there."""
    size = 1 << SLOT_BITS
    slot = F.explode(F.array(*[F.shiftrightunsigned("key", at).bitwiseAND(size - 1) + i * size + 1
                               for i, at in enumerate(SLOTS_AT)])).alias("slot")
    parts = (phrases.select(slot).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bits = np.zeros(len(SLOTS_AT) * size // 8, np.uint8)
    for part, some in parts.collect():  # at most 1,536 rows of 4 KB
        bits[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return bits


def _among(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which phrases may be in the table; all that are in it are found."""
    found = np.ones(len(keys), bool)
    for i, at in enumerate(SLOTS_AT):
        slots = _slots(keys, at)
        octet = table[(slots >> np.uint64(3)) + np.uint64(i << SLOT_BITS - 3)]
        found &= (octet >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def _select(table):
    """A task that keeps the counts of phrases that may be in the table."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_among(table.value, batch.column(0).to_numpy().view(np.uint64))))

    return select


def _count(scan: int, shards: int, reached, longest: int):
    """A task that counts the phrases that are due in this scan."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = reached.value
        for batch in row_slices(batches, "text", max_bytes=2 << 20):
            phrases = _Phrases(batch, longest)
            since = np.zeros(len(phrases.keys[1]), np.int16)
            for k in range(1, longest + 1):
                keys = phrases.keys[k]
                if k > 1:
                    shorter = after[_slots(phrases.keys[k - 1])].astype(np.int16)
                    since = np.maximum(shorter[:len(keys)], shorter[1:len(keys) + 1]) + 1
                due = np.flatnonzero(phrases.inside[k] & (since <= scan) & (scan < since + shards))
                found, first, n = np.unique(keys[due], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.full(len(found), k), pa.int32()),
                     pa.array(since[due[first]], pa.int32()), pa.array(n, pa.int64())], names=["key", "words", "since", "n"])

    return count


def _name(wanted, longest: int):
    """A task that returns the text of each wanted phrase once, and the number of words of each group of texts."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {k: np.zeros(0, np.uint64) for k in range(1, longest + 1)}
        for batch in row_slices(batches, "text", max_bytes=2 << 20):
            phrases, groups = _Phrases(batch, longest), batch.column(2)
            totals = pa.TableGroupBy(pa.table({"g": groups, "n": phrases.words.counts}), "g").aggregate([("n", "sum")])
            yield _named(totals["g"].combine_chunks(), None, np.zeros(totals.num_rows, np.int64), totals["n_sum"].to_numpy())
            for k, keys in phrases.keys.items():
                at = np.flatnonzero(phrases.inside[k] & _among(wanted.value, keys))
                found, first = np.unique(keys[at], return_index=True)
                new = ~np.isin(found, known[k], assume_unique=True)
                known[k], at = np.union1d(known[k], found[new]), at[first[new]]
                yield _named(groups.take(pa.array(phrases.rows[at])), phrases.texts(at, k), found[new].view(np.int64), None)

    return name


def _named(groups: pa.Array, phrases: list[bytes] | None, keys: np.ndarray, n: np.ndarray | None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [groups, pa.nulls(len(keys), pa.string()) if phrases is None else pa.array(phrases, pa.binary()).cast(pa.string()),
         pa.array(keys), pa.nulls(len(keys), pa.int64()) if n is None else pa.array(n, pa.int64())],
        names=["group", "phrase", "key", "n_words"])


def count_phrases(documents: DataFrame, least: int, longest: int = 4, shards: int = 2, text: str = "text",
                  group: str = "lang") -> tuple[DataFrame, DataFrame]:
    """The phrases of up to ``longest`` words that a group of texts holds at least ``least`` times.

    Returns ``group, phrase, words, n``, and the number of words of each group as ``group,
    n_words``.  Words are runs of anything but blanks and :data:`BREAKS`, A-Z counting as a-z.
    Overlapping occurrences count each.  A null group counts as ``und``; null and empty texts
    have no words.  Repeated rows count each, and other columns are ignored.
    """
    spark, path = documents.sparkSession, work_path(documents.sparkSession, "phrase-shards")
    name = F.coalesce(F.col(group).cast("string"), F.lit("und"))
    (documents.select(F.col(text).alias("text"), F.xxhash64(name).alias("salt"), name.alias("group"),
                      (F.monotonically_increasing_id() % shards).cast("int").alias("shard"))
     .where("text > ''").write.partitionBy("shard").parquet(path))
    texts = spark.read.schema("text string, salt bigint, `group` string, shard int").parquet(path)
    texts._work_path = path

    after, last, scan = np.full(1 << SLOT_BITS, _NEVER, np.uint8), -1, 0
    counts, complete = [], []
    key = ["key", "words", "since"]
    while scan <= last + shards:
        reached = spark.sparkContext.broadcast(after)
        shard = texts.where(F.col("shard") == scan % shards).select("text", "salt")
        counts.append(stored(shard.mapInArrow(_count(scan, shards, reached, longest), "key bigint, words int, since int, n bigint")
                             .groupBy(*key).agg(F.sum("n").alias("n")), "phrase-counts"))
        so_far = reduce(DataFrame.unionByName, counts)
        often = spark.sparkContext.broadcast(_slot_table(so_far.where(F.col("n") * shards >= least)))
        frequent = stored(so_far.mapInArrow(_select(often), so_far.schema).groupBy(*key).agg(F.sum("n").alias("n"))
                          .where(F.col("n") >= least), "frequent-phrases")
        often.destroy()
        complete.append(frequent.where(F.col("since") == scan - shards + 1))
        found = _slot_table(frequent.where(F.col("words") < longest))[:len(after) // 8]
        new = np.unpackbits(found, bitorder="little").astype(bool) & (after == _NEVER)
        if new.any():
            after, last = np.where(new, np.uint8(scan), after), scan
        if len(counts) == shards:  # phrases of the next scan began after this one
            discard(counts.pop(0))
        reached.destroy()
        scan += 1

    found = reduce(DataFrame.unionByName, complete).drop("since")
    unnamed, named = found.select("key"), []
    for shard in range(shards):  # the first shard that holds a phrase gives its text
        wanted = spark.sparkContext.broadcast(_slot_table(unnamed))
        named.append(stored(texts.where(F.col("shard") == shard).select("text", "salt", "group").mapInArrow(
            _name(wanted, longest), "`group` string, phrase string, key bigint, n_words bigint"), "phrases"))
        wanted.destroy()
        unnamed = unnamed.join(named[-1].where("phrase IS NOT NULL"), "key", "left_anti")
    for table in (texts, *counts):
        discard(table)
    names = reduce(DataFrame.unionByName, named)
    phrases = names.where("phrase IS NOT NULL").select("group", "phrase", "key").distinct().join(found, "key").drop("key")
    return (stored(phrases, "phrases-found"),
            names.where("phrase IS NULL").groupBy("group").agg(F.sum("n_words").alias("n_words")))


def collocations(documents: DataFrame, least: int = 30, most: int = 2000, longest: int = 4, shards: int = 2,
                 covered: int = 80, text: str = "text", group: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of two words and more in each group of texts.

    A phrase scores by its weakest cut into two parts: ``2000000 * a / (l + r)``, rounded down,
    where ``a`` is its count and ``l`` and ``r`` those of the parts.  A phrase whose parts never
    occur without each other has a million.  Phrases that mostly occur inside one longer phrase,
    ``covered`` percent of the time or more, are left out.

    Returns ``group, rank, phrase, a, l, r, n, score``; ``n`` is the number of words of the group.
    Equal scores rank by count, then by the bytes of the phrase.  See :func:`count_phrases`
    for words, nulls and repeated rows; without texts there are no rows.
    """
    counts, totals = count_phrases(documents, least, longest, shards, text, group)
    exact = lambda c: F.col(c).cast("decimal(28,0)")
    longer = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")

    parts = (longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
             .select("group", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
                     part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")))
    for side, n in (("left", "l"), ("right", "r")):
        parts = parts.join(counts.select("group", F.col("phrase").alias(side), F.col("n").alias(n)), ["group", side])
    score = F.expr("(2000000 * cast(a AS decimal(28,0))) div (cast(l AS decimal(28,0)) + r)")
    scored = (parts.withColumn("score", score).groupBy("group", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))

    inner = (longer.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("group", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    left = (scored.join(inner, ["group", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * exact("longer") < covered * exact("a"))))
    best = Window.partitionBy("group").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return (ranked.join(totals, "group")
            .select("group", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l", "weakest.r",
                    F.col("n_words").alias("n"), "weakest.score"))
