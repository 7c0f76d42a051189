"""Exact deduplication of a growing corpus as a stateful stream.

The stream keeps one entry per distinct text for good: its digest, the id of the document
that stays, where to find that document's content, and how many documents have the text.
The state lives in RocksDB on disk and is saved with the stream's progress, so a later run
reads only new files.  A digest match is only a hit: the full texts are compared before a
document counts as a copy.  Everything here is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.llm.storage import stored, work_path
from emporium.streaming.runner import read_batches, write_batch

#: Longer than the time since 1970, from which file systems count.
MAX_FILE_AGE = "100000d"

_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalized(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _located(rows: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    place = F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"),
                     F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return (rows.select(place.alias("place"), normalized(F.col(text)).alias("text"))
            .withColumn("digest", digest(F.col("text"))))


def _stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stream over a folder of Parquet files, or over one file through its folder.

    Files count however old they are: a resumed stream would skip those a week older than the newest.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = hadoop.Path(path)
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isFile():
        reader, path = reader.option("pathGlobFilter", found.getName()), found.getParent().toString()
    return reader.parquet(path)


def register_texts(spark: SparkSession, path: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                   digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the state in ``folder`` up to date with the files in ``path``: a row per distinct digest.

    Columns: ``digest``; ``keep``, the id and place of the document that stays; ``size``.
    """
    schema = spark.read.parquet(path).schema
    seen = _located(_stream_files(spark, path, schema), doc_id, text, digest)
    state = seen.groupBy("digest").agg(F.min("place").alias("keep"), F.count(F.lit(1)).alias("size"))
    before = {k: spark.conf.get(k, None) for k in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{folder}/progress")
                 .foreachBatch(lambda batch, n: write_batch(batch, folder, "texts", n)).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    changes = read_batches(spark, folder, "texts", state.schema)
    return changes.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("size").alias("size"))


def find_copies(spark: SparkSession, path: str, folder: str | None = None, doc_id: str = "doc_id", text: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every document of the Parquet files in ``path`` with the document that stays for its text.

    Texts are equal when they are identical after :func:`normalized`.  Returns ``doc_id,
    keep_id, group_size, kept, digest``; of equal texts the row with the smallest id stays.
    ``folder`` holds the state between runs; without it the run starts afresh.

    Null and empty texts are equal.  Rows without an id are kept only if no equal text has
    one; of rows with the same id and text, the first in the files is kept.  An empty table
    gives an empty result, and other columns are ignored.
    """
    texts = stored(register_texts(spark, path, folder or work_path(spark, "texts"), doc_id, text, digest), "texts")
    rows = _located(spark.read.parquet(path), doc_id, text, digest)
    kept = (_located(spark.read.parquet(path), doc_id, text, lambda t: F.lit(None)).drop("digest")
            .join(texts.where("size > 1").select("digest", F.col("keep").alias("place")), "place"))
    texts = stored(texts.join(kept.select("digest", F.col("text").alias("keep_text")), "digest", "left"), "kept-texts")
    hits = rows.join(texts, "digest")
    # the text of a row that only shares the digest; such rows form groups by their full text
    other = F.when((F.col("size") > 1) & (F.col("text") != F.col("keep_text")), F.col("text"))
    hits = stored(hits.select("place", "digest", "keep", "size", other.alias("other")), "hits")
    strays = hits.where("other IS NOT NULL")
    groups = strays.groupBy("digest", "other").agg(F.min("place").alias("keep"), F.count(F.lit(1)).alias("size"))
    strays = strays.drop("keep", "size").join(groups, ["digest", "other"])
    fewer = strays.groupBy("digest").agg(F.count(F.lit(1)).alias("strays"))
    copies = (hits.where("other IS NULL").join(fewer, "digest", "left")
              .withColumn("size", F.col("size") - F.coalesce("strays", F.lit(0))))
    columns = ["place", "digest", "keep", "size"]
    return copies.select(*columns).unionByName(strays.select(*columns)).select(
        F.col("place.id").alias(doc_id), F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("place") == F.col("keep")).alias("kept"), "digest")
