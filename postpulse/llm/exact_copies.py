"""Exact de-duplication with streaming state that never expires."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.materialize import cut
from postpulse.session import fresh_path

#: State on disk; without reserving log space up front, which adds up over many partitions.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def plain_text(text: str = "text") -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def fold_into_state(spark: SparkSession, landed: str, state: str) -> DataFrame:
    """Stream newly landed fingerprints into keyed state on disk and read all of it.

    ``landed`` is a folder of Parquet files (digest, doc_id, locator) and ``state`` the
    stream's checkpoint folder.  Each digest keeps the largest doc_id, where its content
    lies and how many rows had it.  Nothing expires, so later files are checked against all
    earlier ones, and a restarted stream goes on where it stopped.
    Returns (digest, keep_id, locator, size).
    """
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        (spark.readStream.schema(spark.read.parquet(landed).schema).parquet(landed)
         .groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("kept"), F.count(F.lit(1)).alias("size"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return (spark.read.format("statestore").load(state)
            .select("key.digest", F.col("value.max.doc_id").alias("keep_id"), "value.max.locator", F.col("value.count").alias("size")))


def group_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents (doc_id, text) whose texts are equal but for the case of A-Z.

    Returns (doc_id, keep_id, group_size, kept, digest), one row per document: of equal
    texts the one with the largest doc_id stays.  Null and empty texts are equal.  Rows
    that share a doc_id as well count one by one and share their fate.

    Digests only propose groups: every member's full text is compared with the text that
    stays, and texts that differ in spite of equal digests are grouped by the text itself.
    """
    spark = docs.sparkSession
    landed = fresh_path(spark, "fingerprints")
    docs.select(digest(plain_text()).alias("digest"), "doc_id", F.input_file_name().alias("locator")).write.parquet(landed)
    groups = cut(fold_into_state(spark, landed, fresh_path(spark, "copy-state")))
    marked = spark.read.parquet(landed).select("doc_id", "digest").join(groups.drop("locator"), "digest")

    hits = cut(docs.select("doc_id", plain_text().alias("_text"), digest(plain_text()).alias("digest"))
               .join(groups.filter(F.col("size") > 1).select("digest", "keep_id"), "digest"))
    stay = hits.filter(F.col("doc_id") == F.col("keep_id")).select("digest", F.col("_text").alias("_kept"))
    unequal = cut(hits.join(stay, "digest").filter(F.col("_text") != F.col("_kept")).select("doc_id", "digest", "_text"))
    if not unequal.isEmpty():
        own = unequal.groupBy("digest", "_text").agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        fewer = unequal.groupBy("digest").agg(F.count(F.lit(1)).alias("_fewer"))
        marked = (marked.join(unequal.join(own, ["digest", "_text"]).select("doc_id", "digest", "_keep", "_size"), ["doc_id", "digest"], "left")
                  .join(fewer, "digest", "left")
                  .select("doc_id", "digest", F.coalesce("_keep", "keep_id").alias("keep_id"),
                          F.coalesce("_size", F.col("size") - F.coalesce("_fewer", F.lit(0))).alias("size")))
    return marked.select("doc_id", "keep_id", F.col("size").alias("group_size"), (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return group_copies(spark.read.parquet(f"{base}/documents.parquet")).withColumnRenamed("digest", "text_sha256")
