"""Near-copies by a set-similarity join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and goes from cheap to costly:

1. Documents with equal sets collapse to one node, so copies cost nothing further.
2. Each set picks its own prefix: ``n - t + l`` of its rarest shingles, where ``t`` is the
   least overlap that a set of ``n`` can have with a partner, and ``l`` makes the estimated
   cost of candidates smallest.  The prefixes of a linked pair share as many shingles as the
   smaller ``l`` of the two; pairs that do are candidates.  A shingle that many prefixes
   hold doesn't list its pairs: all its holders become candidates of the first one.
3. The connected components of candidates are families, and every link lies within one.
   Families are cut into blocks of bounded size, and a task joins each pair of blocks by the
   same rule, with prefixes by the exact counts of the shingles in these blocks.

Pairs are never written out: a task returns for each node its number of links and one
link that connects it, which is all that the components need.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.components import connected_components
from emporium.llm.hashing import SPACED, mix, return_memory, row_slices, windows_of, within_rows, words_of
from emporium.llm.storage import brief_shuffles, discard, small_batches, stored

#: Cells of the table of approximate shingle counts that orders shingles from rare to common.
COUNT_BITS = 20
#: Bits, as a power of two, of the tables that tell which documents and shingles a join may need (16 MB).
MEMBER_BITS = 27
#: Shingles of all sets in one block.
BLOCK_SHINGLES = 1_000_000
#: Documents that may hold a shingle in their prefixes and still be listed in pairs.
LISTED = 32
#: Numbers of shared shingles that a prefix may ask for, and the cost of a candidate against a posting.
SHARED = (1, 2, 4, 8, 16, 32, 64)
COMPARE_COST = 0.25


@dataclass(frozen=True)
class Similarity:
    """What makes documents near-copies: ``percent`` Jaccard similarity of sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Fewest shingles that a set of this size shares with a linked one."""
        return (self.percent * sizes + 99) // 100

    def linked(self, shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (a + b - shared)


def _shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of some texts and the text of each; a shorter text is one shingle."""
    words = words_of(column, SPACED)
    inside = within_rows(words, width)
    hashes, rows = windows_of(words.hashes, width)[inside], words.row_of()[:len(inside)][inside]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    for n in range(1, width):
        some = short[words.counts[short] == n]
        if len(some):
            whole = words.hashes[words.rows[some][:, None] + np.arange(n)].ravel()
            hashes = np.concatenate([hashes, windows_of(whole, n)[::n]])
            rows = np.concatenate([rows, some])
    return hashes, rows


def _sets(column: pa.Array, width: int, counts: np.ndarray | None = None, crowded: np.ndarray | None = None
          ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, rare ones first when ``counts`` are given, and the row bounds.

    Shingles marked in ``crowded`` come after all others.
    """
    hashes, rows = _shingles(column, width)
    if counts is None:
        order = np.lexsort((hashes, rows))
    else:
        keys = [hashes, counts[hashes >> np.uint64(64 - COUNT_BITS)]]
        order = np.lexsort((*keys, rows) if crowded is None else (*keys, _marked(crowded, _half_bit(hashes)), rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.searchsorted(rows[new], np.arange(len(column) + 1))


def _count_shingles(documents: DataFrame, text: str, width: int) -> np.ndarray:
    """Approximate counts of all shingles of the corpus, in a table of fixed size."""
    parts, cells = 16, 1 << COUNT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in row_slices(batches, text):
            hashes, _ = _shingles(batch.column(0), width)
            total += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=cells)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in total.reshape(parts, -1)])],
                names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = np.frombuffer(counts.as_buffer(), np.int64)
                total[part] = total[part] + counts if part in total else counts
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()])],
                names=["part", "counts"])

    schema = "part int, counts binary"
    counts = np.zeros((parts, cells // parts), np.int64)
    with brief_shuffles(documents.sparkSession):
        summed = documents.select(text).mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema)
        for row in summed.collect():  # a row for each part of the table
            counts[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return np.minimum(counts.ravel(), np.iinfo(np.uint32).max).astype(np.uint32)


def _signatures(documents: DataFrame, text: str, rule: Similarity, counts: Broadcast, crowded: Broadcast | None = None,
                among: Sequence[Broadcast] = ()) -> DataFrame:
    """Per document: the size and a 128-bit digest of its shingle set, and the shingles a linked set must touch.

    Only documents whose ids may be in every table of ``among`` are returned.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(_members(batches, among), "text"):
            hashes, bounds = _sets(batch.column(1), rule.words, counts.value, crowded and crowded.value)
            sizes = np.diff(bounds)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])
                    for x in (mix(hashes), mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)))]
            digests = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in sums]
            estimates = counts.value[hashes >> np.uint64(64 - COUNT_BITS)]
            lengths, shared = _choose_prefixes(estimates, bounds, sizes, rule)
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[:-1] - (ends - lengths), lengths)
            keys = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()),
                                            pa.array(hashes[at].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, digests), pa.array(shared, pa.int64()), keys],
                names=["doc", "n_shingles", "digest_a", "digest_b", "shared", "keys"])

    return documents.select(F.col("doc"), F.col(text).alias("text"), _id_bit("doc").alias("bit")).mapInArrow(
        sign, "doc bigint, n_shingles bigint, digest_a bigint, digest_b bigint, shared bigint, keys array<bigint>")


def _family_sets(documents: DataFrame, text: str, families: DataFrame, rule: Similarity) -> DataFrame:
    """The shingle set of each node that has relatives, once for each pair of blocks that it takes part in."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            hashes, bounds = _sets(batch.column(4), rule.words)
            raw = hashes.tobytes()
            sets = [raw[8 * a:8 * b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sets, pa.binary())],
                                             names=["node", "family", "blocks", "copies", "shingles"])

    candidates = (documents.select(F.col("doc").alias("node"), F.col(text).alias("text"))
                  .where(_may_be_among("node", _id_bitmap(families.select("node")))))
    # a shuffle parts the two Python steps: a task with both would hold two workers
    sets = (candidates.join(families.hint("merge"), "node")
            .select("node", "family", "blocks", "copies", "text")
            .mapInArrow(collect, "node bigint, family bigint, blocks int, copies bigint, shingles binary"))
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    return (sets.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "block", "node", "copies", "shingles"))


def _bitmap(bits: DataFrame) -> Broadcast:
    """A table of fixed size in which the numbers in the only column of ``bits`` are marked, for all tasks."""
    bit = F.col(bits.columns[0])
    table = np.zeros((1 << MEMBER_BITS) // 8, np.uint8)
    with brief_shuffles(bits.sparkSession):
        parts = (bits.groupBy(F.bitmap_bucket_number(bit + 1).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit + 1)).alias("bits")))
        for part, some in parts.collect():
            table[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, np.uint8)
    return bits.sparkSession.sparkContext.broadcast(table)


def _marked(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _half_bit(shingles: np.ndarray) -> np.ndarray:
    """The place of each shingle in a bitmap, from the upper half of its hash."""
    return shingles.view(np.int64) >> 32 & ((1 << MEMBER_BITS) - 1)


def _held_by_more_than(holders: int, signed: DataFrame) -> Broadcast:
    """Marks the shingles that more prefixes hold than ``holders``, and a few others.

    Only the upper half of each shingle is shuffled.
    """
    halves = signed.select(F.explode("keys").alias("key")).select(F.shiftright("key", 32).cast("int").alias("half"))
    return _bitmap(halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > holders)
                   .select(F.col("half").bitwiseAND((1 << MEMBER_BITS) - 1).alias("bit")))


def _id_bit(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << MEMBER_BITS))


def _id_bitmap(ids: DataFrame) -> Broadcast:
    """Marks the ids in the only column, by a bit for each hash of an id."""
    return _bitmap(ids.select(_id_bit(ids.columns[0]).alias("bit")))


def _members(batches: Iterator[pa.RecordBatch], among: Sequence[Broadcast]) -> Iterator[pa.RecordBatch]:
    """The rows whose ``bit`` is marked in all tables: :func:`_may_be_among` for steps that run in Python anyway."""
    for batch in batches:
        for known in among:
            bits = batch.column(batch.schema.get_field_index("bit")).to_numpy()
            batch = batch.filter(pa.array(_marked(known.value, bits)))
        yield batch


def _may_be_among(column: str, known: Broadcast) -> Column:
    """Whether an id may be among those marked in ``known``: most rows never reach a join."""

    @F.pandas_udf("boolean")
    def marked(bits: pd.Series) -> pd.Series:
        return pd.Series(_marked(known.value, bits.to_numpy()))

    return marked(_id_bit(column))


def _join_blocks(rule: Similarity):
    """A task that joins the sets of each (family, low, high) in turn; its rows come sorted by these."""

    def joined(group, key) -> Iterator[pa.RecordBatch]:
        if len(group) > 1:
            blocks, nodes, copies, sets = zip(*group)
            links = links_within(nodes, blocks, copies, sets, key[1] != key[2], rule)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links], names=["node", "other", "n_links"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group = None, []
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            columns = [x.to_pylist() for x in batch.columns]
            for low_high, row in zip(zip(*columns[:3]), zip(*columns[3:])):
                if low_high != key:
                    yield from joined(group, key)
                    key, group = low_high, []
                group.append((*row[:3], np.frombuffer(row[3], np.uint64)))
        yield from joined(group, key)
        group.clear()
        return_memory()

    return join


def links_within(nodes: list[int], blocks: list[int], copies: list[int], sets: list[np.ndarray], across: bool,
                 rule: Similarity) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links among some shingle sets, or only those across two blocks.

    Returns for each node that has links: the node, the smallest node that these links
    connect it with, and how many documents it is linked with.
    """
    m, node = len(sets), np.array(nodes, np.int64)
    sizes, block, weight = np.array([len(x) for x in sets]), np.array(blocks), np.array(copies, np.int64)
    _, tokens, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(m), sizes)
    tokens = tokens[np.lexsort((tokens, counts[tokens], rows))]  # each set's shingles, rare ones first
    starts = np.concatenate([[0], np.cumsum(sizes)])
    length, shared = _choose_prefixes(counts[tokens], starts, sizes, rule)
    inside = np.arange(len(tokens)) - np.repeat(starts[:-1], sizes) < np.repeat(length, sizes)
    inside &= counts[tokens] > 1
    by_token = np.argsort(tokens[inside], kind="stable")
    posted, posting = tokens[inside][by_token], rows[inside][by_token]
    low, high = (np.searchsorted(posted, np.arange(len(counts)), side) for side in ("left", "right"))
    seen = np.zeros(len(counts), np.int64)
    degree, root = np.zeros(m, np.int64), np.arange(m)
    for x in range(m):
        prefix = tokens[starts[x]:starts[x] + length[x]]
        lists = [posting[low[t]:high[t]] for t in prefix[counts[prefix] > 1].tolist()]
        if not lists:
            continue
        hits = np.bincount(np.concatenate(lists), minlength=m)
        hits[:x + 1] = 0
        y = np.flatnonzero(hits)
        y = y[(hits[y] >= np.minimum(shared[x], shared[y])) & (not across or block[y] != block[x])
              & (100 * np.minimum(sizes[x], sizes[y]) >= rule.percent * np.maximum(sizes[x], sizes[y]))]
        if not len(y):
            continue
        own = tokens[starts[x]:starts[x + 1]]
        seen[own] = 1
        ends = np.cumsum(sizes[y])
        at = np.arange(ends[-1]) + np.repeat(starts[y] - (ends - sizes[y]), sizes[y])
        both = np.add.reduceat(seen[tokens[at]], ends - sizes[y])
        seen[own] = 0
        y = y[rule.linked(both, sizes[x], sizes[y])]
        degree[x] += weight[y].sum()
        degree[y] += weight[x]
        joined = np.unique(root[np.append(y, x)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    least = np.full(m, np.iinfo(np.int64).max)
    np.minimum.at(least, root, node)
    some = degree > 0
    return node[some], least[root][some], degree[some]


def _choose_prefixes(holders: np.ndarray, starts: np.ndarray, sizes: np.ndarray, rule: Similarity
                     ) -> tuple[np.ndarray, np.ndarray]:
    """For each set its prefix length and how many shingles a candidate's prefix must share.

    ``holders`` says for each shingle, rare ones first, how many sets have it.
    """
    sums = np.concatenate([[0], np.cumsum(np.maximum(holders.astype(np.int64) - 1, 0))])
    least = rule.least_overlap(sizes)
    best, chosen = np.full(len(sizes), np.inf), np.ones(len(sizes), np.int64)
    for shared in SHARED:
        read = sums[starts[:-1] + np.minimum(sizes, sizes - least + shared)] - sums[starts[:-1]]
        cost = np.where(shared <= least, read + COMPARE_COST * read / shared, np.inf)
        chosen[cost < best] = shared
        best = np.minimum(cost, best)
    return np.where(sizes > 0, sizes - least + chosen, 0), chosen


def _avoid_crowds(documents: DataFrame, text: str, with_keys: DataFrame, nodes: Broadcast, rule: Similarity,
                  counts: Broadcast) -> DataFrame:
    """The signatures of ``nodes``, with new prefixes for sets whose prefix holds a shingle that many prefixes hold.

    In a large corpus the table of counts doesn't tell a line that a hundred documents repeat
    from rare text, and such lines would tie unrelated documents into one huge family.  These
    shingles now come last in the order of all sets; prefixes without them stay as they are.
    """
    signed = with_keys.where(_may_be_among("doc", nodes))
    crowded = _held_by_more_than(LISTED, signed)
    if not crowded.value.any():
        return signed

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _members(batches, [nodes]):
            keys = batch.column(1)
            rows = np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
            some = np.unique(rows[_marked(crowded.value, _half_bit(keys.flatten().to_numpy()))])
            yield batch.select([0]).take(pa.array(some))

    some = _id_bitmap(with_keys.select("doc", "keys", _id_bit("doc").alias("bit")).mapInArrow(touched, "doc bigint"))
    anew = _signatures(documents, text, rule, counts, crowded, [nodes, some])
    return signed.where(~_may_be_among("doc", some)).unionByName(anew)


def _shared_prefixes(signed: DataFrame) -> DataFrame:
    """``key`` and ``set`` for each shingle in the prefixes, without most of those that one prefix alone holds."""
    several = _held_by_more_than(1, signed)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(3)
            values, rows = keys.flatten().to_numpy(), np.repeat(np.arange(len(keys)), np.diff(keys.offsets.to_numpy()))
            some = _marked(several.value, _half_bit(values))
            sets = batch.select([0, 1, 2]).take(pa.array(rows[some]))
            yield pa.RecordBatch.from_arrays([pa.array(values[some]), *sets.columns],
                                             names=["key", "doc", "n_shingles", "shared"])

    return (signed.select("doc", "n_shingles", "shared", "keys")
            .mapInArrow(select, "key bigint, doc bigint, n_shingles bigint, shared bigint")
            .select("key", F.struct("doc", "n_shingles", "shared").alias("set")))


def _candidates(signed: DataFrame, rule: Similarity) -> DataFrame:
    """Ties ``(first, doc)`` that connect every two nodes whose prefixes share enough shingles.

    A shingle's holders are counted by a grouping, and the join that brings the counts back
    ends in a write, so that adaptive execution may split a shingle that very many sets hold.
    """
    prefixes = stored(_shared_prefixes(signed), "prefixes")
    holders = stored(prefixes.groupBy("key").agg(F.count(F.lit(1)).alias("holders"), F.min("set.doc").alias("first"))
                     .where("holders > 1"), "shared-shingles")
    keys = stored(prefixes.join(holders, "key"), "shared-prefixes")
    discard(prefixes)
    discard(holders)
    common = keys.where(F.col("holders") > LISTED).select("first", F.col("set.doc").alias("doc")).distinct()
    before = Window.partitionBy("key").orderBy("set")
    other, one = F.col("other"), F.col("set")
    pairs = (keys.where(F.col("holders") <= LISTED)
             .withColumn("others", F.collect_list("set").over(before.rowsBetween(-LISTED, -1)))
             .select("set", F.explode("others").alias("other"))
             .where(100 * F.least(one["n_shingles"], other["n_shingles"])
                    >= rule.percent * F.greatest(one["n_shingles"], other["n_shingles"]))
             .groupBy(other["doc"].alias("first"), one["doc"].alias("doc"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.least(one["shared"], other["shared"])).alias("needed"))
             .where("n >= needed"))
    return common.unionByName(pairs.select("first", "doc"))


def similar_groups(documents: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
                   ) -> DataFrame:
    """Each document's near-copy class: ``doc_id, n_shingles, component_id, n_links``.

    Words are split at ASCII white space, A-Z counting as a-z; a text with fewer words
    than a shingle is one shingle.  ``component_id`` is the smallest id that a chain of
    links reaches, ``n_links`` the number of other documents linked directly.

    Null and empty texts have no shingles, are linked with nothing and form classes of
    their own.  Ids are whole numbers; rows that share an id count as one document with
    several texts.  A row without an id belongs to the class of an equal text, if there is
    one, and otherwise has a null class.  Other columns are ignored.
    """
    small_batches(documents.sparkSession)
    documents = documents.select(F.col(doc_id).cast("bigint").alias("doc"), F.col(text).alias("text"))
    counts = documents.sparkSession.sparkContext.broadcast(_count_shingles(documents, "text", rule.words))
    with_keys = stored(_signatures(documents, "text", rule, counts), "keys")
    signed = stored(with_keys.drop("keys", "shared"), "signatures")
    same = ["n_shingles", "digest_a", "digest_b"]
    nodes = stored(signed.where("n_shingles > 0").groupBy(*same)
                   .agg(F.min("doc").alias("node"), F.count(F.lit(1)).alias("copies")), "nodes")

    chosen = stored(_avoid_crowds(documents, "text", with_keys, _id_bitmap(nodes.select("node")), rule, counts), "chosen")
    discard(with_keys)
    ties = _candidates(chosen, rule)
    members = (connected_components(ties, "first", "doc").withColumnRenamed("component", "family")
               .join(nodes.select("node", "copies", "n_shingles"), "node"))
    members = stored(members, "families")
    discard(chosen)
    sizes = (members.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
             .where("n > 1").select("family", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    families = members.join(sizes, "family").select("node", "family", "blocks", "copies")

    block_pair = ["family", "low", "high"]
    links = stored(_family_sets(documents, "text", families, rule).repartition(*block_pair)
                   .sortWithinPartitions(*block_pair)
                   .mapInArrow(_join_blocks(rule), "node bigint, other bigint, n_links bigint"), "links")
    classes = (connected_components(links, "node", "other")
               .join(links.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left"))
    classes = nodes.join(classes, "node", "left").select(*same, "node", "component", "copies", "linked")
    return (signed.join(classes, same, "left")
            .select(F.col("doc").alias(doc_id), "n_shingles",
                    F.coalesce("component", "node", "doc").alias("component_id"),
                    (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))).alias("n_links")))


def keep_one_of_each(documents: DataFrame, rule: Similarity = Similarity(), doc_id: str = "doc_id", text: str = "text"
                     ) -> DataFrame:
    """The documents without near-copies: of each class the document with the smallest id stays.

    Rows without an id stay, as do all rows with the id that stays.
    """
    classes = similar_groups(documents, rule, doc_id, text)
    dropped = classes.where(F.col(doc_id) != F.col("component_id")).select(F.col(doc_id).alias("_dropped")).distinct()
    dropped = stored(dropped, "dropped")
    some = _may_be_among(doc_id, _id_bitmap(dropped))
    return documents.where(~some).unionByName(
        documents.where(some).join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti"))
