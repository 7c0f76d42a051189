"""Toxicity by logistic regression on hashed word n-grams and skip-grams, fitted with FTRL-proximal.

Each weight has its own learning rate, and the L1 penalty leaves most weights at exactly
zero, so the model is a short list that travels with every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.examples import sample, sigmoid
from emporium.llm.hashing import LETTERS, mix, return_memory, row_slices, words_of

BITS = 22
#: Labelled rows that a fit uses at most.
MOST_EXAMPLES = 12_000
#: Labelled rows that must have a feature before it gets a weight.
LEAST_ROWS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, in order of the features."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets that of the bias."""
        features, rows = _features(texts)
        known = np.zeros(1 << BITS, bool)
        known[self.features] = True
        some = known[features]
        found = np.unique(rows[some].astype(np.int64) << BITS | features[some])
        total = np.full(len(texts), self.bias)
        np.add.at(total, found >> BITS, self.weights[np.searchsorted(self.features, found & ((1 << BITS) - 1))])
        return sigmoid(total)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs of neighbours and pairs with one word between, and the text of each."""
    words = words_of(texts, LETTERS)
    row, one = words.row_of(), words.hashes
    found, rows = [one], [row]
    for gap in (1, 2):
        inside = row[gap:] == row[:-gap]
        found.append(mix(one[:-gap] * np.uint64(2 * gap + 1) + one[gap:])[inside] if len(one) > gap else one[:0])
        rows.append(row[gap:][inside] if len(one) > gap else row[:0])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


def _ftrl(known: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, epochs: int, alpha: float, beta: float,
          l1: float, l2: float, seed: int) -> ToxicityModel:
    """FTRL-proximal with binary features, which rows name by their place in ``known``.

    The last weight is the bias, which isn't penalised.
    """
    size = len(known) + 1
    z, n = np.zeros(size), np.zeros(size)
    random = np.random.default_rng(seed)

    def weights(at: np.ndarray) -> np.ndarray:
        penalty = np.where(at == size - 1, 0.0, l1)
        return np.where(np.abs(z[at]) <= penalty, 0.0,
                        -(z[at] - np.sign(z[at]) * penalty) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = np.append(rows[i], size - 1)
            w = weights(at)
            error = sigmoid(w.sum()) - labels[i]
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - rate * w
            n[at] += error * error
    w = weights(np.arange(size))
    some = np.flatnonzero(w[:-1])
    return ToxicityModel(known[some], w[some], float(w[-1]))


def fit_toxicity(examples: DataFrame, epochs: int = 6, alpha: float = 3.0, beta: float = 1.0, l1: float = 8.0,
                 l2: float = 0.1, most: int = MOST_EXAMPLES, seed: int = 0) -> ToxicityModel:
    """Fit on ``text`` and ``label`` (1 for toxic) of at most ``most`` rows; rows without a label don't count.

    Without examples every text scores 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            features, rows = _features(batch.column(0))
            found = np.unique(rows << BITS | features)
            bounds = np.searchsorted(found >> BITS, np.arange(batch.num_rows + 1))
            raw = (found & ((1 << BITS) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([raw[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["label", "place", "features"])

    chosen = sample(examples, most, "int", seed).mapInArrow(extract, "label int, place bigint, features binary")
    rows = sorted(chosen.toLocalIterator(), key=lambda r: (r["place"], r["label"]))
    labels, features = np.array([r["label"] for r in rows]), [np.frombuffer(r["features"], np.int32) for r in rows]
    del rows
    seen = np.zeros(1 << BITS, np.int32)
    for x in features:
        seen[x] += 1
    known = np.flatnonzero(seen >= LEAST_ROWS)
    for i, x in enumerate(features):
        features[i] = np.searchsorted(known, x[seen[x] >= LEAST_ROWS]).astype(np.int32)
    model = _ftrl(known, features, labels, epochs, alpha, beta, l1, l2, seed)
    del features
    return_memory()
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity"
                   ) -> DataFrame:
    """The documents with a score from 0 to 1; a column of that name is replaced.

    Null and empty texts have no features and score as the average text does.
    """
    documents = documents.drop(score)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text):
            scores = model.scores(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score])

    return documents.mapInArrow(apply, documents.withColumn(score, F.lit(0.0)).schema)
