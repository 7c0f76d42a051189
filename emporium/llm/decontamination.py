"""Benchmark decontamination: find test items inside documents and take them out.

The normalised word windows of all test items form a hash set that is broadcast in
blocks of bounded size.  Tasks scan the windows of every document against it and
compare the words themselves on each hit, so a hash collision never marks a text.
There is no shuffle: a document is read, scanned and returned by one task.  If the items
fill several blocks, the marks are stored after each, and no task holds two blocks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.hashing import LETTERS, row_slices, text_bytes, windows_of, within_rows, words_of
from emporium.llm.storage import discard, stored

#: Consecutive words that a document must share with an item.
WINDOW = 10
#: Bytes of item text in one broadcast block; its windows take about five times as much memory.
BLOCK_BYTES = 8 << 20
#: Shared windows whose items a task remembers.
REMEMBERED = 10_000

#: The columns that marking adds.
MARKS = {
    "n_words": "bigint", "n_hit": "bigint", "items": "array<string>",
    "spans": "array<struct<first_word:bigint,end_word:bigint,start:bigint,end:bigint>>",
}
_FILTER_BITS = 22


@dataclass(frozen=True)
class ItemWindows:
    """Word windows of some test items by hash; their words are read from the items' text, which is held once."""

    ids: list[str]
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    #: For each number of words: the sorted hashes of the windows and the first word of each.
    by_width: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list[str], texts: list[str], window: int, short_items: bool) -> "ItemWindows":
        words = words_of(pa.array(texts, pa.string()), LETTERS)
        by_width = {}
        for width in np.unique(np.minimum(words.counts, window)).tolist():
            if width == window:
                first = np.flatnonzero(within_rows(words, window))
            elif width and short_items:
                first = words.rows[:-1][words.counts == width]
            else:
                continue
            hashes = windows_of(words.hashes, width)[first]
            order = np.argsort(hashes)
            by_width[width] = hashes[order], first[order].astype(np.int32)
        return cls(ids, words.data, words.starts.astype(np.int32), words.ends.astype(np.int32),
                   words.row_of().astype(np.int32), by_width)

    def holders(self, width: int, low: int, high: int) -> dict[bytes, set[str]]:
        """The items of the windows ``low`` to ``high``, which share a hash, by the words of the window."""
        found: dict[bytes, set[str]] = defaultdict(set)
        for i in self.by_width[width][1][low:high].tolist():
            found[_phrase(self.data, self.starts[i:i + width], self.ends[i:i + width])].add(self.ids[self.item[i]])
        return dict(found)


def _phrase(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Some words with one space between them, whatever parts them in their text."""
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())).lower()


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_bytes: int, short_items: bool
                 ) -> Iterator[ItemWindows]:
    """The windows of all items, a block of whole items at a time."""
    ids, texts, size = [], [], 0
    for name, words in benchmark.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        ids.append(name or "")
        texts.append(words or "")
        size += len(texts[-1].encode())
        if size >= block_bytes:
            yield ItemWindows.of(ids, texts, window, short_items)
            ids, texts, size = [], [], 0
    if texts:
        yield ItemWindows.of(ids, texts, window, short_items)


def _scan(broadcast, text: str):
    """A task that adds a block's hits to the marks that earlier blocks have left."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = broadcast.value
        holders = lru_cache(REMEMBERED)(block.holders)
        filters = {width: np.zeros(1 << _FILTER_BITS, bool) for width in block.by_width}
        for width, (known, _) in block.by_width.items():
            filters[width][known >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in row_slices(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            words = words_of(column, LETTERS)
            hit = np.zeros(len(words.starts), bool)
            items: dict[int, set[str]] = defaultdict(set)
            before = batch.column(batch.schema.get_field_index("items")).to_pylist()
            for i, spans in enumerate(batch.column(batch.schema.get_field_index("spans")).to_pylist()):
                items[i].update(before[i] or ())
                for span in spans or ():
                    hit[words.rows[i] + span["first_word"]:words.rows[i] + span["end_word"]] = True
            row = words.row_of()
            for width, (known, _) in block.by_width.items():
                hashes = windows_of(words.hashes, width)
                at = np.flatnonzero(filters[width][hashes >> np.uint64(64 - _FILTER_BITS)] & within_rows(words, width))
                low, high = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
                some = high > low
                for i, a, b in zip(at[some].tolist(), low[some].tolist(), high[some].tolist()):
                    phrase = _phrase(words.data, words.starts[i:i + width], words.ends[i:i + width])
                    if found := holders(width, a, b).get(phrase):
                        hit[i:i + width] = True
                        items[int(row[i])].update(found)
            yield _marked(batch, column, words, hit, items)

    return scan


def _marked(batch, column, words, hit, items) -> pa.RecordBatch:
    """The batch with its marks replaced."""
    spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    sums = np.concatenate([[0], np.cumsum(hit)])
    n_hit = sums[words.rows[1:]] - sums[words.rows[:-1]]
    _, offsets = text_bytes(column)
    for i in np.flatnonzero(n_hit).tolist():
        a, b = int(words.rows[i]), int(words.rows[i + 1])
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b], [0]]).astype(np.int8)))
        # a character starts at each byte that doesn't continue one
        chars = np.concatenate([[0], np.cumsum((words.data[offsets[i]:offsets[i + 1]] & 0xC0) != 0x80)])
        for first, end in edges.reshape(-1, 2).tolist():
            spans[i].append({"first_word": first, "end_word": end,
                             "start": int(chars[words.starts[a + first] - offsets[i]]),
                             "end": int(chars[words.ends[a + end - 1] - offsets[i]])})
    kinds = {f.name: f.type for f in batch.schema}
    new = {
        "n_words": pa.array(words.counts, pa.int64()),
        "n_hit": pa.array(n_hit, pa.int64()),
        "items": pa.array([sorted(items[i]) for i in range(batch.num_rows)], kinds["items"]),
        "spans": pa.array(spans, kinds["spans"]),
    }
    return pa.RecordBatch.from_arrays([new.get(n, batch.column(k)) for k, n in enumerate(batch.schema.names)],
                                      names=batch.schema.names)


def mark_benchmark_text(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                        short_items: bool = True) -> DataFrame:
    """The documents with what they share with the benchmark.

    Words are runs of ASCII letters, digits and characters beyond ASCII, A-Z counting
    as a-z.  A document shares an item when it holds ``window`` consecutive words of it,
    or all of an item that has fewer, unless ``short_items`` is off.  Added: ``n_words``; ``n_hit``, the words inside a
    shared window; ``items``, the ids found, sorted as text; and ``spans``, the merged
    shared passages as word and character ranges.  Columns of these names are replaced.

    Null and empty texts have no words and share nothing; so does an empty benchmark,
    and an item without words occurs nowhere.  A null item id counts as an empty one.
    Repeated rows are marked each on its own.
    """
    marked = documents.drop(*MARKS)
    marked = marked.withColumns({name: F.lit(None).cast(kind) for name, kind in MARKS.items()})
    blocks = _item_blocks(benchmark, item_id, item_text, window, block_bytes, short_items)
    block, before = next(blocks, None) or ItemWindows.of([], [], window, short_items), None
    while block:
        broadcast = documents.sparkSession.sparkContext.broadcast(block)
        marked = marked.mapInArrow(_scan(broadcast, text), marked.schema)
        block = next(blocks, None)
        if block:
            marked = stored(marked, "benchmark-marks")
            broadcast.destroy()
            if before:
                discard(before)
            before = marked
    return marked


def drop_contaminated(marked: DataFrame) -> DataFrame:
    """Only the documents that share nothing with the benchmark, without the marks."""
    return marked.where(F.col("n_hit") == 0).drop(*MARKS)


def cut_spans(marked: DataFrame, text: str = "text") -> DataFrame:
    """All documents with the shared passages cut out of their text, without the marks."""
    span = lambda name, i: F.col("spans")[i][name]
    pieces = F.transform(
        F.sequence(F.lit(0), F.size("spans")),
        lambda i: F.substring(
            F.col(text), F.when(i > 0, span("end", F.greatest(i - 1, F.lit(0)))).otherwise(0).cast("int") + 1,
            F.greatest(F.lit(0), F.when(i < F.size("spans"), F.get("spans", i)["start"])
                       .otherwise(F.length(text)).cast("int")
                       - F.when(i > 0, span("end", F.greatest(i - 1, F.lit(0)))).otherwise(0).cast("int"))))
    cut = F.when(F.size("spans") > 0, F.concat_ws("", pieces)).otherwise(F.col(text))
    return marked.withColumn(text, cut).drop(*MARKS)
