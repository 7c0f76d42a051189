"""Document quality by pairwise ranking.

A Bradley-Terry model gives every document a strength so that the better of two documents
wins with probability ``sigmoid(difference)``.  The strength is a sum over measures of the
text, each cut into ranges, learned from preference pairs by logistic loss on differences.
A quantile of the strengths of known documents separates good from poor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.examples import row_sums, sigmoid
from emporium.llm.hashing import SPACED, row_slices, text_bytes, words_of
from emporium.llm.storage import stored

#: Ranges that each measure is cut into, and preference pairs for each example of the rarer label, at least.
RANGES = 24
PAIRS = 12
#: Examples of the rarer label in one block, and the penalty on large strengths.
BLOCK_EXAMPLES = 1_000
RIDGE = 1e-3
#: The score at which a document counts as good.
CUT = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".!?", "bar": b"|<>{}[]\\",
    "sign": b"#$%&*@^~_=+", "mark": b",;:'\"()-/", "line": b"\n", "bang": b"!",
}


def measures(texts: pa.Array) -> np.ndarray:
    """Measures of each text: its length, shares of kinds of characters, and how much words repeat."""
    words = words_of(texts, SPACED)
    n, rows = np.maximum(words.counts, 1), words.rows
    bounds = text_bytes(texts)[1]
    size = np.maximum(np.diff(bounds), 1)
    columns = [np.log1p(words.counts), size / n]
    for chars in _CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(chars)] = 1
        columns.append(row_sums(table[words.data], bounds) / n)
    row = words.row_of()
    for gap in (1, 2):
        same = np.zeros(len(row), np.int64)
        same[gap:] = (words.hashes[gap:] == words.hashes[:-gap]) & (row[gap:] == row[:-gap])
        columns.append(row_sums(same, rows) / n)
    length = words.ends - words.starts
    columns.append(row_sums((length > 14).astype(np.int64), rows) / n)
    columns.append(row_sums((length == 1).astype(np.int64), rows) / n)
    order = np.lexsort((words.hashes, row))
    new = np.ones(len(row), np.int64)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (row[1:] != row[:-1])
    columns.append(row_sums(new, rows) / n ** 0.8)
    return np.column_stack(columns)


@dataclass(frozen=True)
class QualityModel:
    """Strengths by range of each measure; a strength of ``middle`` scores :data:`CUT`."""

    edges: list[np.ndarray]
    strengths: list[np.ndarray]
    middle: float

    def strength(self, values: np.ndarray) -> np.ndarray:
        return sum((s[np.searchsorted(e, v, "right")] for e, s, v in zip(self.edges, self.strengths, values.T)),
                   np.zeros(len(values)))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.strength(measures(texts)) - self.middle + np.log(CUT / (1 - CUT)))


def _quantiles(counts: dict[float, int], shares: np.ndarray) -> np.ndarray:
    """The values below which these shares of all rows lie, from how many rows have each value."""
    values = np.array(sorted(counts))
    below = np.cumsum([counts[v] for v in values])
    return values[np.minimum(np.searchsorted(below, shares * below[-1]), len(values) - 1)]


def fit_quality(examples: DataFrame, steps: int = 8, seed: int = 0, labels: DataFrame | None = None) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 for good) of all rows; rows without a label don't count.

    ``labels`` may hold the labels instead, beside the columns that ``examples`` has besides
    ``text``, such as an id.  It is joined with the measures of the texts, so no text is shuffled.

    Every example is in at least one pair of a good and a poor document.  Pairs are made within
    blocks of examples, and each Newton step adds up the slopes of all blocks.  The cut is the
    quantile of strengths that as many examples lie below as are poor.  With one label only,
    all texts score alike.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text"):
            rows = measures(batch.column(0)).astype(np.float32)
            rows = (rows.view(np.uint32) & np.uint32(0xFFFFE000)).view(np.float32)  # three digits: few distinct values
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(rows.tolist(), pa.list_(pa.float32()))],
                                             names=[*batch.schema.names[1:], "measures"])

    keys = [c for c in examples.columns if c not in ("text", "label")]
    place = F.xxhash64(F.lit(seed), *(keys or ["text"])).alias("place")
    if labels is None:
        texts = examples.where("label IS NOT NULL").select("text", "label", place)
    else:
        texts = examples.select("text", *keys, place)
    rows = texts.mapInArrow(extract, texts.drop("text").withColumn("measures", F.lit(None).cast("array<float>")).schema)
    if labels is not None:
        rows = rows.join(labels.where("label IS NOT NULL"), keys)
    rows = stored(rows.select(F.col("label").cast("int").alias("label"), "place", "measures"), "measures")
    found = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    good, poor = found.get(1, 0), found.get(0, 0)
    if not good or not poor:
        return QualityModel([], [], 0.0)
    counts: dict[int, dict[float, int]] = {}
    for at, value, n in rows.select(F.posexplode("measures")).groupBy("pos", "col").count().toLocalIterator():
        counts.setdefault(at, {})[value] = n
    edges = [np.unique(_quantiles(counts[k], np.linspace(0, 1, RANGES + 1)[1:-1])) for k in sorted(counts)]
    starts = np.concatenate([[0], np.cumsum([len(e) + 1 for e in edges])])
    size = int(starts[-1])
    blocks = stored(rows.groupBy(F.pmod("place", F.lit(max(1, min(good, poor) // BLOCK_EXAMPLES))).alias("block"))
                    .agg(F.sort_array(F.collect_list(F.struct("place", "label", "measures"))).alias("rows")), "blocks")

    def places(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        values = np.array(block.field("measures").to_pylist())
        at = np.column_stack([np.searchsorted(e, v, "right") + s for e, v, s in zip(edges, values.T, starts)])
        return at, block.field("label").to_numpy()

    def slopes(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slope, bend, pairs = np.zeros(size), np.zeros((size, size)), 0
            for block in (x.values for batch in batches for x in batch.column(0)):
                at, label = places(block)
                better, worse = at[label == 1], at[label == 0]
                most, least = max(len(better), len(worse)), min(len(better), len(worse))
                for k in range(-(-PAIRS * least // most)):
                    for i in np.split(np.arange(most), range(4096, most, 4096)):
                        a = better[(i + k * (len(better) < most)) % len(better)]
                        b = worse[(i + k * (len(better) == most)) % len(worse)]
                        x, row = np.zeros((len(i), size)), np.arange(len(i))[:, None]
                        x[row, a] += 1
                        x[row, b] -= 1
                        miss = sigmoid(-(x @ weights))
                        slope += miss @ x
                        bend += x.T @ (x * (miss * (1 - miss))[:, None])
                        pairs += len(i)
            sums = np.concatenate([[pairs], slope, bend.ravel()]).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([sums])], names=["sums"])

        return add

    weights = np.zeros(size)
    for _ in range(steps):
        total = sum(np.frombuffer(r["sums"]) for r in
                    blocks.select("rows").mapInArrow(slopes(weights), "sums binary").toLocalIterator())
        slope, bend = total[1:size + 1] / total[0], total[size + 1:].reshape(size, size) / total[0]
        weights = weights + np.linalg.solve(bend + RIDGE * np.eye(size), slope - RIDGE * weights)
    model = QualityModel(edges, np.split(weights, starts[1:-1]), 0.0)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(batch.column(0).to_pylist()).reshape(batch.num_rows, len(edges))
            yield pa.RecordBatch.from_arrays([pa.array(np.round(model.strength(values), 3))], names=["strength"])

    known = rows.select("measures").mapInArrow(strengths, "strength double").groupBy("strength").count().collect()
    middle = _quantiles({r["strength"]: r["count"] for r in known}, np.array([poor / (good + poor)]))
    return QualityModel(edges, model.strengths, float(middle[0]))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", score: str = "quality") -> DataFrame:
    """The documents with a score from 0 to 1, good from :data:`CUT` on; a column of that name is replaced.

    Null and empty texts are measured as texts of no words.
    """
    documents = documents.drop(score)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, text):
            scores = model.scores(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score])

    return documents.mapInArrow(apply, documents.withColumn(score, F.lit(0.0)).schema)
