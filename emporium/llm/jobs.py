"""The corpus operators applied to stored tables: each job takes ``(spark, root)``."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.decontamination import mark_benchmark_text
from emporium.llm.exact_dedup import find_copies
from emporium.llm.fingerprints import fingerprint_groups
from emporium.llm.language import fit_languages, identify_language
from emporium.llm.line_dedup import apply_bitmaps, keep_bitmaps
from emporium.llm.mixing import mix_sources, words
from emporium.llm.passages import repeated_passages
from emporium.llm.phrases import collocations
from emporium.llm.quality import CUT, fit_quality, score_quality
from emporium.llm.similarity_join import Similarity, similar_groups
from emporium.llm.storage import work_path
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.toxicity import fit_toxicity, score_toxicity
from emporium.llm.whitening import on_grid, whiten
from emporium.sources.tables import read_table

#: The tokenizer of the training run and the id that ends a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """crc32 of each document's ids as little-endian unsigned 32-bit integers."""
    for batch in batches:
        ids = batch.column(3)
        data, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
        sums = [zlib.crc32(np.ascontiguousarray(data[a:b])) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_id_output(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents, read the files back and describe each document's ids."""
    path = work_path(spark, "token-ids")
    write_token_files(read_table(spark, root, "documents"), path, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}",
                      metadata=["lang", "source"], end_id=END_ID, by_piece=True)
    tokens = read_token_files(spark, path).select("doc_id", "start", "n_tokens", "token_ids")
    return tokens.mapInArrow(_checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, apart from white space, and which one of each text stays."""
    return find_copies(spark, f"{root}/documents.parquet").withColumnRenamed("digest", "text_sha256")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    marked = mark_benchmark_text(read_table(spark, root, "documents").select("doc_id", "text"),
                                 read_table(spark, root, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"), "spans")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 85 % of their four-word shingles, directly or through others."""
    return similar_groups(read_table(spark, root, "documents"), Similarity(words=4, percent=85))


def boilerplate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Remove every line that ten or more documents have, and describe what is left of each document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    bitmaps = keep_bitmaps(documents, min_documents=10, keep_first=False)
    return (apply_bitmaps(documents, bitmaps)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def _held_out() -> Column:
    """A fifth of all documents, by id: no model learns from their labels."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _labels(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the documents that models may learn from."""
    return read_table(spark, root, "labels").where(~_held_out()).select("doc_id", F.col(label).alias("label"))


def examples(spark: SparkSession, root: str, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the labelled documents that models may learn from."""
    return read_table(spark, root, "documents").select("doc_id", "text").join(_labels(spark, root, label), "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from labelled good and poor ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(documents.where(~_held_out()), labels=_labels(spark, root, "quality"))
    scored = score_quality(documents, model, score="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents."""
    scored = score_toxicity(read_table(spark, root, "documents").select("doc_id", "text"),
                            fit_toxicity(examples(spark, root, "toxic")), score="score")
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from documents whose language is known."""
    documents = read_table(spark, root, "documents")
    model = fit_languages(documents.where(~_held_out()).select("doc_id", "text", F.col("lang").alias("label")))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_ambiguous").alias("ambiguous"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """The passages that documents repeat from earlier ones, with their place in the text."""
    return repeated_passages(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """A training mix with equal shares of long and short documents, and smoothed shares of languages and sources."""
    documents = read_table(spark, root, "documents").withColumn(
        "domain", F.when(words(F.col("text")) >= 500, "long").otherwise("short"))
    mix = mix_sources(documents, ["domain", "lang", "source"], {("long",): 1.0, ("short",): 1.0}, smoothing=0.7)
    return mix.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def fingerprint_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose fingerprints differ in at most three bits, directly or through others."""
    return fingerprint_groups(read_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 strongest uncorrelated components of every embedding, on a grid of 64 steps to a unit."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", on_grid("embedding", 64, 1_000_000).alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("bigint"))


def set_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest set phrases of each language."""
    return collocations(read_table(spark, root, "documents")).withColumnRenamed("group", "lang")
