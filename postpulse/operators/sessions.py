"""Collector sessions: gaps between runs, hours covered, and which landed lines each run wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.time import floor_hour
from postpulse.sources.feed import has_key

DEFAULT_BUCKET = 1 << 16
HOUR = "INTERVAL 1 HOUR"


def downtime(sessions: DataFrame) -> DataFrame:
    """Gaps between consecutive sessions of each host.

    Sessions are ordered by start, then id; each session that ended and has a
    successor gives one gap.  ``seconds`` is rounded down and is negative when
    the runs overlap.  The window is keyed by host and holds only its runs.
    """
    w = Window.partitionBy("host").orderBy("started_at", "session_id")
    nxt = sessions.withColumn("gap_end", F.lead("started_at").over(w))
    diff = F.unix_micros("gap_end") - F.unix_micros("ended_at")
    return (nxt.filter(F.col("ended_at").isNotNull() & F.col("gap_end").isNotNull())
            .select("host", "session_id", F.col("ended_at").alias("gap_start"), "gap_end",
                    F.floor(diff / F.lit(1_000_000)).cast("bigint").alias("seconds")))


def assign_to_sessions(points: DataFrame, sessions: DataFrame, bucket: int = DEFAULT_BUCKET,
                       point: str = "seq") -> DataFrame:
    """Attach ``session_id`` to each point with ``first_seq <= point <= last_seq``.

    A range join written as an equi-join: each session is listed once per seq
    bucket it spans and each point carries its own bucket, so the join is
    hash-partitioned on the bucket and no pair is ever tested outside it.
    Sessions without bounds match nothing.
    """
    spans = (sessions.filter(F.col("first_seq").isNotNull() & F.col("last_seq").isNotNull())
             .select("session_id", "first_seq", "last_seq",
                     F.explode(F.sequence(F.floor(F.col("first_seq") / bucket),
                                          F.floor(F.col("last_seq") / bucket))).alias("_bucket")))
    keyed = points.withColumn("_bucket", F.floor(F.col(point) / bucket))
    joined = keyed.join(spans, "_bucket")
    return (joined.filter(F.col(point).between(F.col("first_seq"), F.col("last_seq")))
            .drop("_bucket", "first_seq", "last_seq"))


def limit_notices_per_session(notices: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: number of limit notices and the largest track they report."""
    per = (assign_to_sessions(notices, sessions).groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("notices"), F.max("track").alias("max_track")))
    return (sessions.select("session_id", "host").join(per, "session_id", "left")
            .select("session_id", "host", F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"),
                    "max_track"))


def line_counts_per_session(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: lines written, post lines, and post lines resent from a lower seq.

    A post line is resent when an identical post line has a lower seq.  The
    first seq of each distinct text comes from an aggregation keyed by the
    text's SHA-256, which combines map-side, so a text sent many times never
    gathers in one task.
    """
    posts = classified.filter(F.col("kind") == "post").select("seq", F.sha2("line", 256).alias("h"))
    first = posts.groupBy("h").agg(F.min("seq").alias("first_seq_of_text"))
    resent = (posts.join(first, "h").filter(F.col("seq") > F.col("first_seq_of_text"))
              .select("seq", F.lit(1).alias("resent")))
    marked = (classified.select("seq", (F.col("kind") == "post").alias("is_post"))
              .join(resent, "seq", "left"))
    per = (assign_to_sessions(marked, sessions).groupBy("session_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_post").alias("posts"),
                F.count("resent").alias("resent")))
    return (sessions.select("session_id").join(per, "session_id", "left")
            .select("session_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                    for c in ("lines", "posts", "resent")]))


def disjoint_ranges(ranges: DataFrame, first: str, last: str, step: int = 0) -> DataFrame:
    """Cut each host's ranges so that none overlaps an earlier one; their union stays the same.

    ``step`` is 1 where both ends belong to a range of whole numbers.  Ranges that lie within
    earlier ones go.
    """
    earlier = Window.partitionBy("host").orderBy(first, last).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max(last).over(earlier)
    begin = F.greatest(F.col(first), reached + step if step else reached)
    kept = F.col(first) <= F.col(last) if step else F.col(first) < F.col(last)
    return ranges.withColumn("_begin", begin).drop(first).withColumnRenamed("_begin", first).filter(kept)


def coverage_per_hour(classified: DataFrame, sessions: DataFrame) -> DataFrame:
    """What each host ran and landed in every hour from its first start to the newest line.

    Returns (host, hour_start, running_seconds, lines, posts, limit_notices).  Time counts once
    however many sessions of a host overlap, and so does a line that lies in several of their
    seq ranges.  An open session runs until the newest line, and nothing runs after it.
    Hours without a session or a line are listed with zeros.
    """
    now = classified.agg(F.max("received_at")).scalar()
    runs = (sessions.select("host", "started_at", F.least(F.coalesce("ended_at", now), now).alias("stopped_at"))
            .filter(F.col("started_at") < F.col("stopped_at")))
    hour_end = F.col("hour_start") + F.expr(HOUR)
    inside = F.unix_micros(F.least("stopped_at", hour_end)) - F.unix_micros(F.greatest("started_at", "hour_start"))
    running = (disjoint_ranges(runs, "started_at", "stopped_at")
               .withColumn("hour_start", F.explode(F.sequence(floor_hour("started_at"), floor_hour("stopped_at"), F.expr(HOUR))))
               .groupBy("host", "hour_start").agg((F.sum(inside) / 1_000_000).alias("running_seconds")))

    bounded = sessions.filter(F.col("first_seq").isNotNull() & F.col("last_seq").isNotNull()).select("host", "first_seq", "last_seq")
    ranges = disjoint_ranges(bounded, "first_seq", "last_seq", 1).withColumnRenamed("host", "session_id")
    lines = classified.select("seq", floor_hour("received_at").alias("hour_start"), "kind", has_key("line", "limit").alias("limited"))
    landed = (assign_to_sessions(lines, ranges).groupBy(F.col("session_id").alias("host"), "hour_start")
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("kind") == "post").alias("posts"), F.count_if("limited").alias("limit_notices")))

    hours = (sessions.groupBy("host").agg(F.min("started_at").alias("first")).filter(floor_hour("first") <= floor_hour(now))
             .select("host", F.explode(F.sequence(floor_hour("first"), floor_hour(now), F.expr(HOUR))).alias("hour_start")))
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "posts", "limit_notices"))
    return (hours.join(running, ["host", "hour_start"], "left").join(landed, ["host", "hour_start"], "left")
            .select("host", "hour_start", F.coalesce("running_seconds", F.lit(0.0)).alias("running_seconds"), *counts))
