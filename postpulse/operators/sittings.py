"""Posting sessions: each author's posts grouped into sittings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.time import floor_day

#: Post times are whole seconds, so half a second more keeps a post at exactly the gap in its session.
MARGIN = 0.5


def posting_sessions(raw_timed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each author: (username, session_start, session_end, posts, reposts).

    A post more than ``gap_minutes`` after the author's last one starts a new session.  Sessions
    are formed per day first and then joined across midnight, so that an account
    posting around the clock for years is spread over as many tasks as it has days.
    """
    gap = gap_minutes * 60 + MARGIN
    seconds = (raw_timed.filter(F.col("user.screen_name").isNotNull())
               .groupBy(F.col("user.screen_name").alias("username"), "created_ts")
               .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("retweeted_status").isNotNull()).alias("reposts")))
    total = (F.sum("posts").alias("posts"), F.sum("reposts").alias("reposts"))
    daily = (seconds.groupBy("username", floor_day("created_ts").alias("day"), F.session_window("created_ts", f"{int(gap * 1000)} milliseconds"))
             .agg(F.min("created_ts").alias("session_start"), F.max("created_ts").alias("session_end"), *total))
    in_order = Window.partitionBy("username").orderBy("session_start")
    apart = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order)) > int(gap * 1_000_000)
    return (daily.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_session", F.sum("_new").over(in_order))
            .groupBy("username", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *total).drop("_session"))
