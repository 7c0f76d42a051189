"""Lines and passages that a document repeats from an earlier one, found by hashing sentences.

Texts are cut into lines, and lines into sentences.  Normalised lines and sentences are
grouped by a 128-bit hash over the whole corpus; the earliest document keeps its occurrence
and the others lose theirs.  A repeated line goes whatever its length.  Within other lines,
neighbouring repeated sentences must have a few words together, so that chance repeats like
a lone "Yes." leave a line whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.hashing import row_slices
from emporium.llm.storage import stored

#: Words that neighbouring repeated sentences must have together, unless their whole line is repeated.
MIN_WORDS = 5

_SENTENCE = re.compile(r"\S(?:[^.!?]|[.!?](?=\S))*[.!?]*")
#: ``unit`` numbers the sentences of a text.  A row for a line has the number of its first
#: sentence, and in ``line_end`` the number after its last one; rows for sentences have 0 there.
_UNITS = ("doc bigint, version bigint, unit int, line_end int, start int, end int, words int, "
          "hash_a bigint, hash_b bigint")


def _units(text: str, min_words: int) -> Iterator[tuple[tuple[int, int, int, int, int], bytes]]:
    """The sentences of a text, and its lines that have a sentence too short to count alone."""
    unit = at = 0
    for line in text.split("\n"):
        first, sentences = unit, []
        for match in _SENTENCE.finditer(line):
            words = match[0].lower().split()
            digest = blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
            sentences.append(((unit, 0, at + match.start(), at + match.end(), len(words)), digest))
            unit += 1
        yield from sentences
        if any(numbers[4] < min_words for numbers, _ in sentences):
            digest = blake2b(b"".join(x for _, x in sentences), digest_size=16, person=b"line").digest()
            yield (first, unit, sentences[0][0][2], sentences[-1][0][3], sum(x[4] for x, _ in sentences)), digest
        at += len(line) + 1


def _cut(min_words: int):
    """A task that cuts texts into units and hashes them."""
    names = [x.split()[0] for x in _UNITS.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", max_bytes=1 << 20):
            found, digests, per_row = [], [], []
            for text in batch.column(2).to_pylist():
                n = len(digests)
                for numbers, digest in _units(text or "", min_words):
                    found.append(numbers)
                    digests.append(digest)
                per_row.append(len(digests) - n)
            rows = np.repeat(np.arange(batch.num_rows), per_row)
            hashes = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            numbers = np.array(found, np.int32).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 *(pa.array(np.ascontiguousarray(x)) for x in (*numbers.T, *hashes.T))], names=names)

    return cut


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS, doc_id: str = "doc_id", text: str = "text"
                      ) -> DataFrame:
    """The lines and passages to remove: ``doc_id, version, start, end, n_words, kept_in``.

    ``start`` and ``end`` are character offsets in the original text, ``kept_in`` is the id
    of the earliest document that has the passage's first sentence.  Case and white space
    don't count.  ``version`` is a hash of the text, for rows that share an id.
    ``min_words`` holds for repeated sentences in lines that are not repeated as a whole.

    Documents rank by id.  Repeats within one document count too.  Null and empty texts have
    no passages; rows without an id rank first; repeated rows count as one document.
    """
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc"), F.xxhash64(text).alias("version"),
                            F.col(text).alias("text"))
    units = stored(rows.mapInArrow(_cut(min_words), _UNITS), "sentences")
    place, digest = F.struct("doc", "version", "unit"), ["hash_a", "hash_b"]
    firsts = stored(units.groupBy(*digest).agg(F.min(place).alias("first"), F.max(place).alias("last"))
                    .where("first < last").drop("last"), "repeated-sentences")
    repeats = units.join(firsts, digest).where(place != F.col("first"))
    document = Window.partitionBy("doc", "version").orderBy("unit")
    run = F.col("unit") - F.row_number().over(document)
    # all sentences of a repeated line are repeats themselves
    sentences = (repeats.select("doc", "version", "unit", "line_end", "start", "end", "words", "first").distinct()
                 .withColumn("in_line", F.max("line_end").over(document) > F.col("unit"))
                 .where("line_end = 0").withColumn("run", run))
    together = F.sum("words").over(Window.partitionBy("doc", "version", "run"))
    return (sentences.withColumn("together", together).where(F.col("in_line") | (F.col("together") >= min_words))
            .withColumn("run", run)
            .groupBy("doc", "version", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
                 F.min_by("first.doc", "unit").alias("kept_in"))
            .select(F.col("doc").alias(doc_id), "version", "start", "end", "n_words", "kept_in"))


def remove_passages(documents: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text"
                    ) -> DataFrame:
    """The documents without these passages; texts that lose none stay as they are."""
    spans = (passages.groupBy(F.col(doc_id).alias("_doc"), F.col("version").alias("_version"))
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans")))
    same = documents[doc_id].eqNullSafe(F.col("_doc")) & (F.xxhash64(documents[text]) == F.col("_version"))
    end = F.struct(F.length(text).alias("start"), F.length(text).alias("end"))
    cut = F.aggregate(
        F.concat("_spans", F.array(end)), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])).alias("text"),
            span["end"].alias("at")), lambda done: done["text"])
    return (documents.join(spans, same, "left")
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cut))
            .drop("_doc", "_version", "_spans"))
