"""Continuous ingest: archive every landed line, or only the posts naming tracked terms.

Both jobs are restartable: the stream's checkpoint records which files were
consumed, and every write of a micro-batch goes to a folder named by its batch
id and replaces it, so a replayed batch rewrites the same data instead of
adding it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.text import mentions_tracked
from postpulse.sources import feed
from postpulse.vocab import TRACKED_TERMS


def _write_lines(batch: DataFrame, batch_id: int, out: str) -> None:
    part = f"batch_id={batch_id}"
    batch.select("line").write.mode("overwrite").text(f"{out}/text/{part}")
    batch.select("seq", "received_at", "line").write.mode("overwrite").parquet(f"{out}/lines/{part}")


def archive_lines(lines: DataFrame, archive_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Append every landed line, unchanged, to an archive (exactly once).

    Below ``archive_path``: ``text``, the lines as text files, and ``lines``, the same with
    their seq and time of arrival as Parquet.
    """
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _write_lines(df, bid, archive_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def tracked_text(msg: str = "msg"):
    """Every text of a parsed message that the tracked-term test looks at."""
    m = F.col(msg)
    return [m["text"], m["extended_tweet"]["full_text"],
            m["retweeted_status"]["text"], m["retweeted_status"]["extended_tweet"]["full_text"],
            m["quoted_status"]["text"], m["quoted_status"]["extended_tweet"]["full_text"]]


def split_tracked(batch: DataFrame, terms: tuple[str, ...] = TRACKED_TERMS) -> DataFrame:
    """Classify a batch of lines: kind, post id, and whether a kept post names a tracked term."""
    classified = feed.classify_lines(batch)
    hit = (F.col("kind") == "post") & mentions_tracked(*tracked_text(), terms=terms)
    return classified.select("seq", "received_at", "line", "kind", F.col("msg.id").alias("id"),
                             hit.alias("tracked"),
                             feed.quarantine_reason(F.col("line")).alias("reason"))


def write_tracked_batch(batch: DataFrame, batch_id: int, out: str,
                        terms: tuple[str, ...] = TRACKED_TERMS) -> None:
    """One micro-batch of tracked ingest: archive, index, quarantine and counts."""
    part = f"batch_id={batch_id}"
    classified = split_tracked(batch, terms).persist()
    try:
        kept = classified.filter("tracked")
        kept.select("line").write.mode("overwrite").text(f"{out}/archive/{part}")
        kept.select("seq", "received_at", "id", "line").write.mode("overwrite").parquet(f"{out}/kept/{part}")
        (classified.filter(F.col("kind") == "other").select("seq", "reason")
         .write.mode("overwrite").parquet(f"{out}/quarantine/{part}"))
        outcome = (F.when(F.col("tracked"), F.lit("kept")).when(F.col("kind") == "post", F.lit("untracked"))
                   .otherwise(F.col("kind")))
        (classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
         .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out}/counts/{part}"))
    finally:
        classified.unpersist()


def collect_tracked(lines: DataFrame, out: str, checkpoint: str, terms: tuple[str, ...] = TRACKED_TERMS,
                    available_now: bool = True) -> StreamingQuery:
    """Keep post lines naming a tracked term; archive their original lines.

    Below ``out``: ``archive`` (the kept lines as text), ``kept`` (seq,
    received_at, id, line), ``quarantine`` (seq and reason of unparseable
    lines) and ``counts`` (lines per outcome and batch).
    """
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_tracked_batch(df, bid, out, terms)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
