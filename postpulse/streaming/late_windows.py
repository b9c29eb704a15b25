"""Hourly counts over the live feed that tolerate late posts up to a bound.

A post's lag is the newest post time among lines of lower seq minus its own
time.  A post counts when its lag is at most ``delay``; otherwise it goes to
the ``late`` side output.  The newest time before each line is a prefix
maximum over seq: earlier micro-batches give one number (kept in the
``progress`` table), and inside a batch it is computed per seq bucket and
then across buckets, so no step sorts a whole batch in one task.

Each batch writes its counted posts' partial counts to ``deltas``, by day; an
hour is final once the newest time minus ``delay`` passes its end, and the batch
that makes it final writes its result to ``final``.  Every write goes to folders
named by the batch id below the job's own output folder; a replay of that
batch after a failure replaces them, so it changes nothing.  A batch reads one
earlier progress record and the deltas of days with hours to close, however long
the job has run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from postpulse.functions.time import parse_created_at
from postpulse.operators import trends
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.rank import rank_within_window
from postpulse.operators.windows import origin_hour, spread_to_sliding
from postpulse.sources import feed

SEQ_BUCKET = 4096
DELTA_SCHEMA = "window_start timestamp, window_end timestamp, item string, n bigint, day date, batch_id bigint"


def prior_newest(posts: DataFrame, before: object = None, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Add ``prior_ts``: the newest ``created_ts`` among rows of lower seq (and ``before``)."""
    keyed = posts.withColumn("_b", F.floor(F.col("seq") / bucket))
    per_bucket = keyed.groupBy("_b").agg(F.max("created_ts").alias("_bmax"))
    across = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_bucket.select("_b", F.max("_bmax").over(across).alias("_earlier"))
    inside = Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.col("_inside"), F.col("_earlier"))
    if before is not None:
        prior = F.greatest(prior, F.lit(before).cast("timestamp"))
    return (keyed.withColumn("_inside", F.max("created_ts").over(inside))
            .join(earlier, "_b").withColumn("prior_ts", prior).drop("_b", "_inside", "_earlier"))


def read_deltas(spark: SparkSession, out: str) -> DataFrame:
    """The partial counts of all batches so far; empty if no post was counted."""
    return spark.read.schema(DELTA_SCHEMA).parquet(f"{out}/deltas")


def closing_deltas(spark: SparkSession, out: str, newest_before: object, newest: object, delay: Column,
                   span_hours: int) -> DataFrame:
    """The partial counts that windows made final by moving the newest time can hold."""
    until = F.lit(newest) - delay
    needed = (F.col("window_start") < until) & (F.col("day") <= F.to_date(until))
    if newest_before is not None:
        since = F.lit(newest_before) - delay - F.make_dt_interval(hours=F.lit(span_hours))
        needed = needed & (F.col("window_start") >= since) & (F.col("day") >= F.to_date(since))
    return read_deltas(spark, out).filter(needed)


def process_batch(batch: DataFrame, batch_id: int, out: str, delta_fn: Callable[[DataFrame], DataFrame],
                  final_fn: Callable[..., DataFrame], delay_hours: float, span_hours: int = 1) -> None:
    """Count one micro-batch of landed lines; see the module notes.

    ``progress`` keeps, per batch, the newest post time so far and the hour
    of the first counted post (the origin of sliding windows).  Only the
    deltas of hours that can fall in a newly final window of ``span_hours``
    are read back to emit them (see ``closing_deltas``).
    """
    spark = batch.sparkSession
    part = f"batch_id={batch_id}"
    newest_before, origin_before = None, None
    if batch_id > 0:  # batches are numbered without gaps, and each one leaves a record
        newest_before, origin_before = spark.read.parquet(f"{out}/progress/batch_id={batch_id - 1}").select("newest", "origin").first()
    delay = F.make_dt_interval(secs=F.lit(int(delay_hours * 3600)))
    posts = (feed.feed_posts(batch).withColumn("created_ts", parse_created_at("created_at"))
             .filter(F.col("created_ts").isNotNull()))
    judged = prior_newest(posts, newest_before).withColumn(
        "counted", F.col("prior_ts").isNull() | (F.col("created_ts") >= F.col("prior_ts") - delay)).persist()
    try:
        (judged.filter(~F.col("counted")).select("seq", "id", "created_ts", "prior_ts")
         .write.mode("overwrite").parquet(f"{out}/late/{part}"))
        enriched = enrich_posts(judged.filter("counted"))
        (delta_fn(enriched).withColumn("day", F.to_date("window_start")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.partitionBy("day", "batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(f"{out}/deltas"))
        stats = judged.agg(F.max("created_ts"),
                           F.min(F.when(F.col("counted"), F.date_trunc("hour", "created_ts")))).first()
    finally:
        judged.unpersist()
    newest = max([t for t in (newest_before, stats[0]) if t is not None], default=None)
    origin = min([t for t in (origin_before, stats[1]) if t is not None], default=None)
    spark.createDataFrame([(batch_id, newest, origin)], "batch_id bigint, newest timestamp, origin timestamp") \
        .write.mode("overwrite").parquet(f"{out}/progress/{part}")
    if newest is None or origin is None:
        return
    closing = F.col("window_end") <= F.lit(newest) - delay
    if newest_before is not None:
        closing = closing & (F.col("window_end") > F.lit(newest_before) - delay)
    deltas = closing_deltas(spark, out, newest_before, newest, delay, span_hours)
    final_fn(deltas, origin=origin).filter(closing).write.mode("overwrite").parquet(f"{out}/final/{part}")


def run_late_tolerant(lines: DataFrame, out: str, checkpoint: str, delta_fn: Callable[[DataFrame], DataFrame],
                      final_fn: Callable[..., DataFrame], delay_hours: float = 2.0, span_hours: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Start the late-tolerant count over a stream of landed lines.

    ``delta_fn`` turns counted posts into per-hour partial counts;
    ``final_fn(deltas, origin=...)`` turns partial counts into the report,
    whose windows span ``span_hours``.
    """
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: process_batch(df, bid, out, delta_fn, final_fn, delay_hours,
                                                          span_hours)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- what each live report counts, and how its deltas become the report -------

def hashtag_deltas(posts: DataFrame) -> DataFrame:
    return trends.hashtag_counts(posts)


def top_items_from(deltas: DataFrame, k: int = 10, origin: object = None) -> DataFrame:
    """The k best items per hour from partial (hour, item, n) counts."""
    summed = deltas.groupBy("window_start", "window_end", "item").agg(F.sum("n").cast("bigint").alias("n"))
    return rank_within_window(summed, k).select("window_start", "window_end", "rank", "item", "n")


def keyword_deltas(posts: DataFrame) -> DataFrame:
    return trends.keyword_counts(posts)


top_hashtags_from = top_items_from


def watch_deltas(posts: DataFrame) -> DataFrame:
    return trends.watchlist_counts(posts)


def watch_counts_from(deltas: DataFrame, origin: object = None) -> DataFrame:
    return (deltas.groupBy("window_start", "window_end", "item")
            .agg(F.sum("n").cast("bigint").alias("n")))


def user_deltas(posts: DataFrame) -> DataFrame:
    hourly = trends.user_hour_counts(posts)
    return hourly.withColumn("window_end", F.col("window_start") + F.make_dt_interval(hours=F.lit(1)))


def top_users_from(deltas: DataFrame, k: int = 10, size_hours: int = 12, origin: object = None) -> DataFrame:
    hourly = deltas.groupBy("window_start", "item").agg(F.sum("n").alias("n"))
    start = origin_hour(hourly, "window_start") if origin is None else F.lit(origin).cast("timestamp")
    counts = (spread_to_sliding(hourly, start, size_hours)
              .groupBy("window_start", "window_end", "item").agg(F.sum("n").cast("bigint").alias("n")))
    ranked = rank_within_window(counts, k)
    return (ranked.join(trends.participant_counts(counts), ["window_start", "window_end"])
            .select("window_start", "window_end", "rank", "item", "n", "participants"))
