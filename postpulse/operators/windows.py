"""Event-time windows: clock-aligned hours and days, and sliding 12-hour windows.

Windows are half-open, ``[window_start, window_end)``.  Sliding windows are
never built by copying posts: posts are first counted per hour (and key), and
only those hourly counts are spread over the windows that cover the hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.time import floor_day, floor_hour
from postpulse.operators.materialize import cut


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours."""
    return F.make_dt_interval(hours=F.lit(n))


def with_hour(df: DataFrame, ts: str = "created_ts") -> DataFrame:
    """Add the UTC hour ``[window_start, window_end)`` holding ``ts``."""
    return (df.withColumn("window_start", floor_hour(ts))
            .withColumn("window_end", F.col("window_start") + hours(1)))


def with_day(df: DataFrame, ts: str = "created_ts") -> DataFrame:
    """Add the UTC day ``[window_start, window_end)`` holding ``ts``."""
    return (df.withColumn("window_start", floor_day(ts))
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(days=F.lit(1))))


def origin_hour(timed: DataFrame, ts: str = "created_ts") -> Column:
    """The hour of the earliest post, as a scalar subquery usable in any plan."""
    return timed.agg(F.min(floor_hour(ts)).alias("origin")).scalar()


def time_origin(timed: DataFrame, ts: str = "created_ts") -> DataFrame:
    """One row: the earliest post time and its hour, where windows begin."""
    return (timed.agg(F.min(ts).alias("first_ts"))
            .select("first_ts", floor_hour("first_ts").alias("origin_hour")))


def spread_to_sliding(hourly: DataFrame, origin: Column, size_hours: int = 12,
                      hour_col: str = "window_start") -> DataFrame:
    """Spread rows keyed by hour over every sliding window covering that hour.

    A window ``[s, s + size)`` starts on each hour; the hour ``h`` lies in the
    ``size`` windows starting at ``h - size + 1`` to ``h``.  Windows starting
    before ``origin`` are dropped.  The input's other columns are carried along
    and the hour column is replaced by the window bounds.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(size_hours - 1))).alias("_offset")
    others = [c for c in hourly.columns if c != hour_col]
    spread = hourly.select(F.col(hour_col).alias("_hour"), *others, offsets)
    start = F.col("_hour") - F.make_dt_interval(hours=F.col("_offset"))
    return (spread.select(start.alias("window_start"), *others)
            .filter(F.col("window_start") >= origin)
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(hours=F.lit(size_hours))))


def posts_per_hour(timed: DataFrame) -> DataFrame:
    """Posts per UTC hour; only hours with a post appear."""
    return (with_hour(timed).groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("n")))


def posts_per_sliding_window(timed: DataFrame, size_hours: int = 12) -> DataFrame:
    """Posts per sliding window starting on each hour from the origin hour on.

    The hourly counts are stored, so that the posts are scanned once for them and the origin.
    """
    hourly = cut(with_hour(timed).groupBy("window_start").agg(F.count(F.lit(1)).alias("n")))
    return (spread_to_sliding(hourly, hourly.agg(F.min("window_start")).scalar(), size_hours)
            .groupBy("window_start", "window_end").agg(F.sum("n").alias("n")))


def cumulative_by_window(per_window: DataFrame, value: str = "n") -> DataFrame:
    """Add ``running_total``: the sum of ``value`` over this and all earlier windows.

    The input has one row per window, so it is as small as the number of hours;
    the running sum over it is the only step that needs a single ordering.
    """
    w = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_window.withColumn("running_total", F.sum(value).over(w))
