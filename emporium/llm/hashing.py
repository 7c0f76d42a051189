"""Words of Arrow text columns as arrays of hashes.

Operators that compare or classify texts by their words work on the bytes of a
whole Arrow column at once.  A byte is a word byte or a separator, so words of
UTF-8 text are runs of word bytes, and all of them are hashed with a few NumPy
passes instead of one Python call per word.  Equal words always get equal hashes;
where a false match would matter, callers compare the bytes.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = 1 << 16
_powers: dict[int, np.ndarray] = {}


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as (upper-case A-Z as lower case)."""

    word: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, separators: bytes) -> "Alphabet":
        word = np.ones(256, dtype=bool)
        word[list(separators)] = False
        return cls(word, np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8))


#: Words are runs of anything but ASCII white space.
SPACED = Alphabet.of(b" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of every character beyond ASCII.
LETTERS = Alphabet.of(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of some texts: byte range and hash of each; ``rows[i]`` is the first word of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def row_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def return_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks, and other stages need it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def row_slices(batches: Iterator[pa.RecordBatch], text: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``max_bytes`` of text, so that working memory stays bounded."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.schema.get_field_index(text))).fill_null(0)
        offsets = np.concatenate([[0], np.cumsum(sizes.to_numpy(), dtype=np.int64)])
        first = 0
        while first < batch.num_rows:
            after = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            after = min(max(after, first + 1), batch.num_rows)
            yield batch.slice(first, after - first)
            first = after
    return_memory()


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, _BLOCK + 1), base, np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def words_of(column: pa.Array, alphabet: Alphabet) -> Words:
    data, offsets = text_bytes(column)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = alphabet.word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]  # a text never continues the last word of the text before it
    starts = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    ends = np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + _BLOCK, "right")))
        low, high = int(starts[a]), int(ends[b - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        values = alphabet.fold[data[low:high]].astype(np.uint64) + np.uint64(1)
        np.cumsum(values * _power(_BASE, high - low), out=sums[1:])
        at = starts[a:b] - low
        hashes[a:b] = (sums[ends[a:b] - low] - sums[at]) * _power(_INVERSE, high - low)[at]
        a = b
    return Words(data, starts, ends, mix(hashes), np.searchsorted(starts, offsets))


def windows_of(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; windows may span texts."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, np.uint64)
    for k in range(width):
        total = (total * _BASE) + hashes[k:k + n]
    return mix(total)


def within_rows(words: Words, width: int) -> np.ndarray:
    """Which windows of ``width`` words lie within one text."""
    row = words.row_of()
    n = max(0, len(row) - width + 1)
    return row[:n] == row[width - 1:width - 1 + n]
