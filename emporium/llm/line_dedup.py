"""Line deduplication that returns a bitmap of kept lines per document instead of text.

Lines are compared by a 128-bit hash of their normalised form.  The hashes are range
partitioned and sorted by document and position, so the first occurrences of each line
come up in a stream.  A line that a large part of the corpus repeats is spread over
several ranges by document, and the firsts of its ranges are combined afterwards.
Everything here is a DataFrame expression.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored

#: Ranges that the occurrences of one line may be spread over.
SPREAD = 32

_KEY = ["hash_a", "hash_b"]
_ROW = ["doc", "version"]


def line_key(line: Column) -> Column:
    """What makes lines equal: no ASCII white space at the ends, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(" \t\n\v\f\r")), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Lines found in at least ``min_documents`` documents, with their first occurrence."""
    ranged = (lines.withColumn("range", F.pmod(F.hash("doc"), F.lit(SPREAD)))
              .repartitionByRange(*_KEY, "range").sortWithinPartitions(*_KEY, "range", "doc", "version", "line"))
    run = Window.partitionBy(*_KEY, "range").orderBy("doc", "version", "line")
    new_document = F.when((F.row_number().over(run) == 1) | ~F.lag("doc").over(run).eqNullSafe(F.col("doc")), 1)
    firsts = (ranged.withColumn("new_document", new_document).groupBy(*_KEY, "range")
              .agg(F.min(F.struct("doc", "version", "line")).alias("first"), F.count("new_document").alias("documents")))
    return (firsts.groupBy(*_KEY).agg(F.min("first").alias("first"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents))


def keep_bitmaps(documents: DataFrame, min_documents: int = 2, keep_first: bool = True, min_chars: int = 1,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Which lines stay: ``doc, version, keep`` for each document that loses a line.

    Lines whose normalised form has ``min_chars`` characters or more and is found in at
    least ``min_documents`` documents are repeats.  ``keep_first`` keeps the occurrence in
    the document with the smallest id; without it all of them go.  ``keep`` maps the number
    of each run of 64 lines that loses some to their bits, 1 for a line that stays; runs
    that it doesn't name stay whole.  ``version`` is a hash of the text.

    A null or empty text is one empty line.  Rows that share an id count as one document,
    and each has a bitmap of its own if the texts differ; null ids count as one document.
    """
    lines = (documents.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"),
                              F.posexplode(_lines(F.col(text))).alias("line", "key"))
             .withColumn("key", line_key(F.col("key"))).where(F.length("key") >= min_chars)
             .select(*_ROW, "line", F.xxhash64("key").alias("hash_a"), F.xxhash64(F.lit(1), "key").alias("hash_b")))
    lines = stored(lines, "lines")
    dropped = lines.join(stored(repeated_lines(lines, min_documents), "repeated-lines"), _KEY)
    if keep_first:
        dropped = dropped.where(F.struct("doc", "version", "line") != F.col("first"))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("line") % 64))
    return (dropped.groupBy(*_ROW, F.floor(F.col("line") / 64).cast("int").alias("run"))
            .agg(F.bitwise_not(bits).alias("keep"))
            .groupBy(*_ROW).agg(F.map_from_entries(F.collect_list(F.struct("run", "keep"))).alias("keep")))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with only the lines that stay, and ``n_lines`` and ``n_dropped``; null texts become empty.

    Columns of these names are replaced.
    """
    others = [c for c in documents.columns if c not in (text, "n_lines", "n_dropped")]
    lines = documents.select(F.struct(*others).alias("row"), _lines(F.col(text)).alias("lines"),
                             F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"))
    marked = lines.join(bitmaps.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), "keep"),
                        F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")), "left")
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("lines") - 1) / 64).cast("int")),
                       lambda run: F.coalesce(F.try_element_at("keep", run), F.lit(-1).cast("bigint")))
    kept = F.flatten(F.transform(runs, lambda bits, run: F.filter(
        F.slice("lines", run * 64 + 1, F.lit(64)), lambda _, i: F.getbit(bits, i) == 1)))
    kept = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(kept)
    return (marked.select("row", F.size("lines").cast("bigint").alias("n_lines"), kept.alias("kept"))
            .select("row.*", F.array_join("kept", "\n").alias(text), "n_lines",
                    (F.col("n_lines") - F.size("kept")).alias("n_dropped")))
