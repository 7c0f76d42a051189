"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier on character n-grams predicts
each bit, and a text gets the language whose codeword costs least under the classifiers'
loss, so one weak classifier doesn't decide a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.examples import row_sums, sample
from emporium.llm.hashing import LETTERS, row_slices, text_bytes

BITS = 12
#: Labelled rows that a fit uses at most.
MOST_EXAMPLES = 4_000
#: A text is ambiguous when the second language is at least this likely.
AMBIGUOUS = 0.3
UNKNOWN = "und"


def codewords(languages: int, seed: int = 0) -> np.ndarray:
    """Codewords of -1 and 1: all ways to part up to five languages, else random ones far apart."""
    if languages <= 5:
        parts = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where(np.arange(languages)[:, None] > 0, 1 - 2 * (parts >> np.maximum(
            np.arange(languages) - 1, 0)[:, None] & 1), 1)
    random = np.random.default_rng(seed)
    width = int(np.ceil(15 * np.log2(languages)))
    tries = [random.choice([-1, 1], (languages, width)) for _ in range(50)]
    return max(tries, key=lambda c: (width - (c @ c.T - 2 * width * np.eye(languages))).min())


def _profiles(texts: pa.Array, weights: np.ndarray | None = None) -> np.ndarray:
    """Relative frequencies of hashed pairs and triples of letter bytes, or their products with ``weights``."""
    data, offsets = text_bytes(texts)
    size = 1 << BITS
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    letter = LETTERS.word[data] & ((data < 48) | (data > 57))
    folded = np.where(letter, LETTERS.fold[data], 32).astype(np.uint32)
    result = np.zeros((len(texts), size if weights is None else weights.shape[1]))
    count = np.zeros(len(texts))
    for n in (2, 3):
        if len(data) < n:
            continue
        mixed = np.zeros(len(data) - n + 1, np.uint32)
        for k in range(n):
            mixed = mixed * np.uint32(0x01000193) + folded[k:len(data) - n + 1 + k]
        inside = (row[n - 1:] == row[:len(mixed)]) & (letter[n - 1:] | letter[:len(mixed)])
        at, of = (mixed[inside] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), row[:len(mixed)][inside]
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        count += np.diff(bounds)
        if weights is None:
            result += np.bincount(of * size + at, minlength=result.size).reshape(result.shape)
        else:
            result += row_sums(weights[at], bounds)
    return result / np.maximum(count, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each text's language, its probability and that of the second."""
        margins = _profiles(texts, self.weights) + self.bias
        loss = np.logaddexp(0, -4 * self.codes[None] * margins[:, None]).sum(axis=2)
        likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
        likely /= likely.sum(axis=1, keepdims=True)
        order = np.argsort(-likely, axis=1, kind="stable")
        best = np.take_along_axis(likely, order, 1)
        return order[:, 0], best[:, 0], best[:, 1] if best.shape[1] > 1 else np.zeros(len(best))


def fit_languages(examples: DataFrame, most: int = MOST_EXAMPLES, ridge: float = 1e-3, seed: int = 0) -> LanguageModel:
    """Fit on ``text`` and ``label`` (the language) of at most ``most`` rows; rows without a label don't count."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", max_bytes=1 << 20):
            profiles = _profiles(batch.column(0)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([x.tobytes() for x in profiles], pa.binary())],
                                             names=["label", "place", "profile"])

    chosen = sample(examples, most, "string", seed).mapInArrow(extract, "label string, place bigint, profile binary")
    rows = sorted(chosen.toLocalIterator(), key=lambda r: (r["place"], r["label"]))
    languages = sorted({r["label"] for r in rows})
    codes = codewords(len(languages), seed) if languages else np.zeros((0, 1), int)
    if not rows:
        return LanguageModel(languages, codes, np.zeros((1 << BITS, 1), np.float32), np.zeros(1))
    x = np.array([np.frombuffer(r["profile"], np.float32) for r in rows])
    y = codes[[languages.index(r["label"]) for r in rows]].astype(np.float32)
    # ridge regression of the bits, through the smaller of the two Gram matrices
    mean, center = x.mean(axis=0), y.mean(axis=0)
    x = x - mean
    gram = x @ x.T
    gram[np.diag_indices(len(x))] += ridge * max(float(np.trace(gram)), 1e-9) / len(x) * 10
    weights = x.T @ np.linalg.solve(gram, y - center)
    return LanguageModel(languages, codes, weights.astype(np.float32), center - mean @ weights)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents with ``language``, ``language_score`` from 0 to 1 and ``language_ambiguous``.

    Texts without a letter, null ones too, are ``und`` with score 0; so is every text under a
    model without languages.  Columns of these names are replaced.
    """
    added = {"language": F.lit(""), "language_score": F.lit(0.0), "language_ambiguous": F.lit(False)}
    documents = documents.drop(*added)
    schema = documents.withColumns(added).schema
    names = schema.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text, max_bytes=1 << 20):
            texts = batch.column(batch.schema.get_field_index(text))
            data, offsets = text_bytes(texts)
            some = row_sums(((data | 32) - 97 < 26).astype(np.int64), offsets) > 0
            for i in np.flatnonzero(~some):
                some[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
            if not model.languages:
                some[:] = False
                best, first, second = (np.zeros(len(texts)) for _ in range(3))
            else:
                best, first, second = model.identify(texts)
            found = [model.languages[int(b)] if s else UNKNOWN for b, s in zip(best, some)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, pa.string()), pa.array(np.where(some, first, 0.0)),
                 pa.array(some & (second >= AMBIGUOUS))], names=names)

    return documents.mapInArrow(apply, schema)
