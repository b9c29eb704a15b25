"""Corrections to published reports once further posts join the archive.

Only windows that the new posts touch are counted and ranked again.  Everything else stands as
published, so the work follows the new posts and not the age of the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.time import floor_hour
from postpulse.operators import report_views as rv
from postpulse.operators import trends
from postpulse.operators.materialize import cut
from postpulse.operators.rank import rank_within_window
from postpulse.operators.windows import spread_to_sliding

SLIDING_HOURS = 12


def _hours_around(hours: DataFrame, before: int, after: int) -> DataFrame:
    """All hours from ``before`` hours before to ``after`` hours after any of ``hours``."""
    offsets = F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("_offset")
    return hours.select("hour", offsets).select((F.col("hour") + F.make_dt_interval(hours=F.col("_offset"))).alias("hour")).distinct()


def _posts_in(posts: DataFrame, hours: DataFrame) -> DataFrame:
    return posts.withColumn("hour", floor_hour("created_ts")).join(hours, "hour", "left_semi").drop("hour")


def touched_windows(published: DataFrame, added: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What ``added`` posts touch: (hours, starts of sliding windows, one row with the new origin hour).

    Besides windows that hold a new post, these are the sliding windows that start before the
    first published hour, if a new post is older than it.
    """
    hours = cut(added.select(floor_hour("created_ts").alias("hour")).distinct())
    none = F.lit(None).cast("timestamp")
    both = published.select(F.col("window_start").alias("old"), none.alias("new")).union(hours.select(none, "hour"))
    origin = cut(both.agg(F.min("old").alias("old"), F.min("new").alias("new")).select(F.least("old", "new").alias("origin"), F.coalesce("old", "new").alias("old")))
    between = origin.select(F.explode(F.sequence("origin", "old", F.expr("INTERVAL 1 HOUR"))).alias("hour"), "old").filter(F.col("hour") < F.col("old"))
    starts = _hours_around(hours, SLIDING_HOURS - 1, 0).union(between.select("hour")).distinct()
    return hours, cut(starts), origin.select("origin")


def recounted_reports(published: DataFrame, posts: DataFrame, added: DataFrame, k: int = 10) -> tuple[DataFrame, DataFrame]:
    """The four reports over both inputs in the windows that ``added`` touches, and those windows.

    Returns (report, window_start, rank, item, n) and (report, window_start).  Of ``posts``, only
    the days of these windows are read, where it has its partition column ``created_date``.
    """
    hours, starts, origin = touched_windows(published, added)
    reach = cut(_hours_around(starts, 0, SLIDING_HOURS - 1))
    if "created_date" in posts.columns:  # at most one entry per day of history
        days = [r[0] for r in reach.select(F.to_date("hour")).distinct().collect()]
        posts = posts.filter(F.col("created_date").isin(days)).select(added.columns)
    hourly = rv.hourly_reports(_posts_in(posts, hours).unionByName(added), k)
    members = _posts_in(posts, reach).unionByName(added)
    counts = (spread_to_sliding(trends.user_hour_counts(members), origin.scalar(), SLIDING_HOURS)
              .join(starts.withColumnRenamed("hour", "window_start"), "window_start", "left_semi")
              .groupBy("window_start", "item").agg(F.sum("n").alias("n")))
    users = rank_within_window(counts, k).withColumn("report", F.lit("users"))
    columns = ("report", "window_start", "rank", "item", "n")
    names = F.explode(F.array(*(F.lit(r) for r in rv.REPORTS if r != "users"))).alias("report")
    windows = (hours.select(names, F.col("hour").alias("window_start"))
               .union(starts.select(F.lit("users"), "hour")))
    return hourly.select(*columns).unionByName(users.select(*columns)), windows


def report_corrections(published: DataFrame, posts: DataFrame, added: DataFrame, k: int = 10) -> DataFrame:
    """What changes in ``published`` reports over ``posts`` once ``added`` posts join them.

    Both inputs are enriched posts with a time.

    Returns (report, window_start, item, old_rank, old_n, new_rank, new_n), one row per item
    whose rank or count differs; an item that enters or leaves a report has nulls on the other
    side.  Applied to the published rows, the changes give the new reports.
    """
    recounted, windows = recounted_reports(published, posts, added, k)
    side = lambda df, name: df.select("report", "window_start", "item", F.col("rank").alias(f"{name}_rank"), F.col("n").alias(f"{name}_n"))
    old = side(published.join(windows, ["report", "window_start"], "left_semi"), "old")
    changed = ~(F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col("old_n").eqNullSafe(F.col("new_n")))
    return old.join(side(recounted, "new"), ["report", "window_start", "item"], "full").filter(changed)
