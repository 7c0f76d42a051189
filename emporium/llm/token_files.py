"""Token ids of a corpus as Parquet files for training readers.

Documents are put in id order, tokenized where they land and written as list columns in
row groups and pages of chosen size.  Parquet's page indexes then let a reader fetch the
tokens of some documents, or only the metadata of all, without touching the rest.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from threading import Timer
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.hashing import return_memory, row_slices, text_bytes
from emporium.llm.storage import small_batches

#: Pieces whose ids a Python worker remembers.
REMEMBERED = 300_000
#: Seconds without a task after which a Python worker lets its encoders go.
IDLE = 1

_SPACE, _LETTER, _SIGN, _OTHER = range(4)
_WHITE = b" \t\n\v\f\r"
_KIND = bytes(_SPACE if b in _WHITE else _OTHER if b > 127 or chr(b) == "'" else _LETTER if chr(b).isalpha() else _SIGN
              for b in range(256))
_FOLD = bytes(range(256)).lower()


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    For tokenizers that lower-case texts, drop white space and part letters from signs.
    Texts are cut at white space and where an ASCII letter meets an ASCII sign or digit.
    No token of such a tokenizer spans these places, so the ids are those of the whole text.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, int] = {}  # in the order of their numbers
        self.ids, self.starts, self.n_ids = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0
        self.uses = np.zeros(1 << 16, np.int32)

    def _forget(self) -> None:
        """Make room: of the known pieces only those that come again and again stay, half of the memory at most."""
        uses = self.uses[:len(self.known)]
        often = np.argsort(-uses, kind="stable")[:REMEMBERED // 2]
        often = np.sort(often[uses[often] > 1])
        pieces = list(self.known)
        self.known = {pieces[i]: k for k, i in enumerate(often.tolist())}
        self.ids, ends = self._ids_of(often)
        self.starts, self.n_ids = np.concatenate([[0], ends]), len(self.ids)
        self.uses = uses[often] // 2  # so that pieces of earlier texts go in the end

    def _learn(self, pieces: list[bytes]) -> np.ndarray:
        """Add the ids of new pieces and number them; those of ASCII letters need no normalisation."""
        plain = [p.isalpha() for p in pieces]  # of bytes, only ASCII letters count
        rest = iter(self.tokenizer.encode_batch_fast(
            [p.decode() for p, letters in zip(pieces, plain) if not letters], add_special_tokens=False))
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(p.decode())] if letters else next(rest).ids for p, letters in zip(pieces, plain)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        first, n = len(self.known), self.n_ids + int(lengths.sum())
        after = first + len(pieces)
        if n > len(self.ids):
            self.ids = np.resize(self.ids, 2 * n)
        if after + 1 > len(self.starts):
            self.starts, self.uses = np.resize(self.starts, 2 * (after + 1)), np.resize(self.uses, 2 * (after + 1))
        self.ids[self.n_ids:n] = np.fromiter(chain.from_iterable(found), np.int32, n - self.n_ids)
        self.starts[first + 1:after + 1] = self.n_ids + np.cumsum(lengths)
        self.uses[first:after] = 0
        self.known.update(zip(pieces, range(first, after)))
        self.n_ids = n
        return np.arange(first, after)

    def _numbers(self, pieces: list[bytes]) -> np.ndarray:
        """The numbers of known pieces, -1 for others."""
        return np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some known pieces, one after the other, and where those of each piece end."""
        starts = self.starts[numbers]
        lengths = self.starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)], ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the offsets of each text's ids; null counts as empty."""
        data, offsets = text_bytes(texts)
        data = data.tobytes()
        kind = np.frombuffer(data.translate(_KIND), np.uint8)
        solid = kind != _SPACE
        first = solid.copy()
        first[1:] &= (kind[:-1] == _SPACE) | (kind[1:] + kind[:-1] == _LETTER + _SIGN) & (kind[1:] != kind[:-1])
        cuts = offsets[:-1][offsets[:-1] < len(data)]
        first[cuts] = solid[cuts]
        written = data.translate(_FOLD, _WHITE)
        bounds = np.append(np.flatnonzero(first[solid]), len(written)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds), pa.py_buffer(written)]).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # far faster than to_pylist
        numbers = self._numbers(distinct)
        if len(self.known) + np.count_nonzero(numbers < 0) > REMEMBERED:
            self._forget()
            numbers = self._numbers(distinct)
        if len(new := np.flatnonzero(numbers < 0)):
            numbers[new] = self._learn([distinct[i] for i in new.tolist()])
        self.uses[numbers] += 1
        ids, ends = self._ids_of(numbers[pieces.indices.to_numpy()])
        return ids, np.concatenate([[0], ends])[np.searchsorted(np.flatnonzero(first), offsets)]


class TextEncoder:
    """Encodes whole texts, a bounded number at a time; for any tokenizer."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for i in range(0, len(texts), 64):
            part = [x or "" for x in texts[i:i + 64].to_pylist()]
            found += [np.array(e.ids, np.int32)
                      for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        return (np.concatenate([np.zeros(0, np.int32), *found]),
                np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64))


def _worker_encoders(path: str) -> tuple[TextEncoder, PieceEncoder]:
    """The encoders of this Python worker, kept for its later tasks; both use one tokenizer."""
    kept = _kept()
    if timer := kept.pop("timer", None):
        timer.cancel()
    if path not in kept:
        # Spark runs a task for each core; threads of its own would cost each worker some 45 MB
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        kept[path] = TextEncoder(tokenizer), PieceEncoder(tokenizer)
    return kept[path]


def _kept() -> dict:
    return sys.modules.setdefault("_token_encoders", ModuleType("_token_encoders")).__dict__


def _let_go_when_idle() -> None:
    """Free the encoders unless a task of this worker asks for them soon: they hold some 150 MB."""

    def let_go() -> None:
        _kept().clear()
        return_memory()

    _kept()["timer"] = timer = Timer(IDLE, let_go)
    timer.daemon = True
    timer.start()


def _encode_rows(tokenizer: str, text: str, end_id: int | None, by_piece: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (whole, pieces), part, before = _worker_encoders(tokenizer), TaskContext.get().partitionId(), 0
        for batch in row_slices(batches, text, max_bytes=1 << 20):
            texts = batch.column(batch.schema.get_field_index(text))
            # an added token's own string in a text may be cut by the pieces
            named = any(pc.any(pc.match_substring(texts, x)).as_py() for x in pieces.added)
            ids, offsets = (pieces if by_piece and not named else whole).encode(texts)
            if end_id is not None:
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
            counts = np.diff(offsets)
            made = {
                "part": pa.array(np.full(len(counts), part), pa.int32()),
                "start_in_part": pa.array(before + offsets[:-1], pa.int64()),
                "n_tokens": pa.array(counts, pa.int64()),
                "token_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
            }
            before += int(offsets[-1])
            kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n != text}
            yield pa.RecordBatch.from_pydict(kept | made)
        del whole, pieces
        _let_go_when_idle()

    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                      metadata: Sequence[str] = (), end_id: int | None = None, by_piece: bool = False,
                      encoding: str = "dictionary", row_group_bytes: int = 64 << 20, page_bytes: int = 256 << 10) -> None:
    """Tokenize whole texts and write ``doc_id``, ``metadata`` columns and token ids to ``path`` in id order.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    ``end_id`` is appended to each document.  ``by_piece`` encodes each distinct word once
    (see :class:`PieceEncoder` for the tokenizers that allow it).  ``encoding`` is
    ``dictionary`` or ``delta``.  Null texts count as empty; null ids come first, repeated
    ids follow each other.  An empty corpus gives a readable empty table.
    """
    small_batches(documents.sparkSession)
    metadata = [c for c in metadata if c not in (doc_id, text, "part", "start_in_part", "n_tokens", "token_ids")]
    rows = documents.select(doc_id, *metadata, text)
    schema = ", ".join(f"`{n}` {kind}" for n, kind in rows.dtypes if n != text)
    tokens = (rows.repartitionByRange(doc_id).sortWithinPartitions(doc_id)
              .mapInArrow(_encode_rows(tokenizer, text, end_id, by_piece),
                          f"{schema}, part int, start_in_part bigint, n_tokens bigint, token_ids array<int>"))
    (tokens.write.option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of token files with ``start``, the number of ids in all documents before each.

    Filters on ids and a choice of columns reach the files.
    """
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))  # a row for each file
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part")).drop("before", "part", "start_in_part"))
