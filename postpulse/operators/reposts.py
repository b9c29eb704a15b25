"""How far and how fast posts spread through reposts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.time import floor_hour, parse_created_at
from postpulse.operators.materialize import cut


def spread_speed(raw_timed: DataFrame) -> DataFrame:
    """Per reposted original: its reposts, reposters, and the seconds to the first and the middle repost.

    Returns (original_id, reposts, reposters, created_ts, first_after, half_after).  The middle
    repost is the one that completes half of them.  It is looked up in two steps, first its hour
    and then its second, from counts: however often a post was reposted, no task sees more
    than an hour's seconds of it.
    """
    original = F.col("retweeted_status")
    seen = cut(raw_timed.filter(original["id"].isNotNull())
               .select(original["id"].alias("original_id"), "created_ts", F.col("user.screen_name").alias("name"),
                       parse_created_at(original["created_at"]).alias("original_ts"))
               .groupBy("original_id", "created_ts", "name").agg(F.count(F.lit(1)).alias("n"), F.min("original_ts").alias("original_ts")))
    totals = (seen.groupBy("original_id")
              .agg(F.sum("n").alias("reposts"), F.count_distinct("name").alias("reposters"),
                   F.min("original_ts").alias("original_ts"), F.min("created_ts").alias("first_ts")))

    def reach_half(counts: DataFrame, time: str) -> DataFrame:
        """Of each original's times, the one by which its count reaches half; ``before`` counts what lies before them all."""
        done = F.col("before") + F.sum("n").over(Window.partitionBy("original_id").orderBy(time))
        half = F.ceil(F.col("reposts") / 2)
        return counts.withColumn("_done", done).filter((F.col("_done") >= half) & (F.col("_done") - F.col("n") < half))

    hourly = (seen.groupBy("original_id", floor_hour("created_ts").alias("hour")).agg(F.sum("n").alias("n"))
              .join(totals.select("original_id", "reposts"), "original_id").withColumn("before", F.lit(0)))
    hour = reach_half(hourly, "hour").select("original_id", "hour", "reposts", (F.col("_done") - F.col("n")).alias("before"))
    seconds = (seen.withColumn("hour", floor_hour("created_ts")).join(hour, ["original_id", "hour"])
               .groupBy("original_id", "created_ts", "reposts", "before").agg(F.sum("n").alias("n")))
    half = reach_half(seconds, "created_ts").select("original_id", F.col("created_ts").alias("half_ts"))

    after = lambda time: (F.unix_seconds(time) - F.unix_seconds("original_ts"))
    return (totals.join(half, "original_id")
            .select("original_id", "reposts", "reposters", F.col("original_ts").alias("created_ts"),
                    after("first_ts").alias("first_after"), after("half_ts").alias("half_after")))
