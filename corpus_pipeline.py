"""From raw documents to token files: toxicity, near-copies, benchmark text, source mix, tokens.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is stored before the
next stage reads it; ``root`` holds the labels and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporium.llm.decontamination import drop_contaminated, mark_benchmark_text
from emporium.llm.jobs import END_ID, TOKENIZER, examples
from emporium.llm.mixing import mix_sources
from emporium.llm.similarity_join import keep_one_of_each
from emporium.llm.storage import stored, work_path
from emporium.llm.token_files import read_token_files, write_token_files
from emporium.llm.toxicity import fit_toxicity, score_toxicity
from emporium.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    scored = score_toxicity(docs, fit_toxicity(examples(spark, root, "toxic")))
    return scored.where("toxicity < 0.5").drop("toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without ten consecutive words of any test item; a shorter item, like a name, drops none."""
    return drop_contaminated(mark_benchmark_text(docs, read_table(spark, root, "benchmark"), short_items=False))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many words as before, with rare languages and sources weighing more than their size."""
    return mix_sources(docs, ["lang", "source"], smoothing=0.8, max_epochs=3).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of the mix, read back from the files that training reads."""
    path = work_path(spark, "training-tokens")
    write_token_files(docs, path, f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", metadata=["lang", "source"],
                      end_id=END_ID, by_piece=True)
    return read_token_files(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_to_weights),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
