"""Estimates and samples: distinct counts, heavy hitters, quantiles, per-hour samples.

Distinct counts use mergeable HyperLogLog sketches, so a sliding window's
estimate is the union of its hours' sketches rather than a re-count of posts.
Theta sketches can also be subtracted, which tells who came and who left; KLL
sketches answer quantiles of any span of hours from stored summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.time import floor_day, floor_hour
from postpulse.operators.materialize import cut
from postpulse.operators.rank import rank_within_window
from postpulse.operators.windows import origin_hour, spread_to_sliding, with_day, with_hour

QUANTILES = (0.5, 0.9, 0.99)


def approx_participants(posts: DataFrame, size_hours: int = 12, lg_k: int = 14) -> DataFrame:
    """Estimated distinct authors per sliding window from per-hour HLL sketches.

    Each hour's authors become one sketch (``2**lg_k`` buckets, about 0.8 %
    standard error at the default); a window unions its hours' sketches.
    """
    authored = with_hour(posts.filter(F.col("username").isNotNull()))
    hourly = authored.groupBy("window_start").agg(F.hll_sketch_agg("username", lg_k).alias("sketch"))
    spread = spread_to_sliding(hourly, origin_hour(posts), size_hours)
    return (spread.groupBy("window_start", "window_end")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("participants_est")))


def author_turnover(posts: DataFrame, size_hours: int = 12, lg_entries: int = 15) -> DataFrame:
    """Authors of each sliding window, and those gained and lost since the same span before it.

    Returns (window_start, window_end, authors_est, gained_est, lost_est).  Each hour's authors
    become one theta sketch, which then serves the windows covering the hour and the windows
    that it precedes.  Counts are exact up to ``2**lg_entries`` authors and within about 1 %
    of both periods' authors beyond.
    """
    hourly = cut(with_hour(posts).groupBy("window_start").agg(F.theta_sketch_agg("username", lg_entries).alias("sketch"), F.count("username").alias("n")))
    origin, hourly = hourly.agg(F.min("window_start")).scalar(), hourly.filter("n > 0").drop("n")
    # An hour lies in the windows of the same length that start up to 11 hours before it, and precedes the next 12.
    spread = spread_to_sliding(hourly, origin, size_hours)
    union = F.theta_union_agg("sketch", lg_entries)
    now = spread.groupBy("window_start", "window_end").agg(union.alias("now"))
    early = (hourly.select("sketch", F.col("window_start").alias("_hour"), F.explode(F.sequence(F.lit(1), F.lit(size_hours))).alias("_after"))
             .withColumn("window_start", F.col("_hour") + F.make_dt_interval(hours=F.col("_after"))))
    before = early.groupBy("window_start").agg(union.alias("before"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch)
    return (now.join(before, "window_start", "left")
            .select("window_start", "window_end", estimate(F.col("now")).alias("authors_est"),
                    F.when(F.col("before").isNull(), estimate(F.col("now"))).otherwise(estimate(F.theta_difference("now", "before"))).alias("gained_est"),
                    F.when(F.col("before").isNull(), F.lit(0).cast("bigint")).otherwise(estimate(F.theta_difference("before", "now"))).alias("lost_est")))


def lag_summaries(lags: DataFrame, accuracy: int = 1024) -> DataFrame:
    """One small summary per hour of (created_ts, lag): (hour_start, posts, sketch).

    Summaries of any hours can be merged and still give quantiles whose rank is off by less
    than 1 % (with the default ``accuracy``, about 0.3 %).
    """
    return (lags.groupBy(floor_hour("created_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"), F.kll_sketch_agg_bigint("lag", accuracy).alias("sketch")))


def lag_quantiles(summaries: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Lag quantiles per hour, per day and over all hours, from stored summaries alone.

    Returns (span, span_start, span_end, q, posts, lag_q); the whole span runs from the first
    hour with a post to the end of the last.
    """
    hour_end = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1))
    merged = (F.sum("posts").alias("posts"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    day = summaries.groupBy(floor_day("hour_start").alias("span_start")).agg(*merged)
    spans = [summaries.select(F.lit("hour").alias("span"), F.col("hour_start").alias("span_start"), hour_end.alias("span_end"), "posts", "sketch"),
             day.select(F.lit("day").alias("span"), "span_start", (F.col("span_start") + F.make_dt_interval(days=F.lit(1))).alias("span_end"), "posts", "sketch"),
             summaries.agg(F.min("hour_start").alias("span_start"), F.max(hour_end).alias("span_end"), *merged)
             .filter(F.col("posts").isNotNull()).select(F.lit("all").alias("span"), "span_start", "span_end", "posts", "sketch")]
    every = spans[0].unionByName(spans[1]).unionByName(spans[2])
    ranks = F.array(*map(F.lit, quantiles))
    answers = F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("lag_q"))
    return (every.select("span", "span_start", "span_end", "posts", F.explode(answers).alias("a"))
            .select("span", "span_start", "span_end", "a.q", "posts", "a.lag_q"))


def approx_distinct_tags(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hashtags per hour with posts; hours without tags give 0."""
    tags = with_hour(posts).select("window_start", F.explode_outer("hashtags").alias("tag"))
    return tags.groupBy("window_start").agg(
        F.approx_count_distinct("tag", rsd).alias("distinct_est"))


def heavy_hitters(posts: DataFrame, share: float = 0.01) -> DataFrame:
    """Hashtags holding at least ``share`` of a UTC day's occurrences, with counts.

    Counts are combined in each task before the shuffle, so the exchange carries
    one row per distinct (day, tag) per task; the counts are exact, which
    meets any error bound on them.
    """
    tags = with_day(posts).select(F.to_date("window_start").alias("day"), F.explode("hashtags").alias("item"))
    counts = tags.groupBy("day", "item").agg(F.count(F.lit(1)).alias("n_est"))
    totals = counts.groupBy("day").agg(F.sum("n_est").alias("_total"))
    return (counts.join(totals, "day").filter(F.col("n_est") >= F.col("_total") * share)
            .select("day", "item", "n_est"))


def author_post_quantiles(posts: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of posts per author per UTC day (rank error 1/accuracy)."""
    per_author = (with_day(posts.filter(F.col("username").isNotNull()))
                  .groupBy(F.to_date("window_start").alias("day"), "username")
                  .agg(F.count(F.lit(1)).alias("posts")))
    qs = per_author.groupBy("day").agg(
        F.percentile_approx("posts", list(quantiles), accuracy).alias("_values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_values").alias("v"))
    return (qs.select("day", F.explode(pairs).alias("p"))
            .select("day", F.col("p.q").alias("q"), F.col("p.v").cast("bigint").alias("posts_q")))


def sample_per_hour(posts: DataFrame, k: int = 20, seed: int = 17) -> DataFrame:
    """A uniform random sample of up to k rows per hour.

    Every row draws a random key and the k smallest keys of each hour win:
    each subset of size k is equally likely.  The limit sits on a bare
    row_number, so each task keeps only k rows per hour before the shuffle.
    """
    keyed = with_hour(posts).withColumn("_u", F.rand(seed))
    ranked = rank_within_window(keyed, k, ascending=True, value="_u", item="id")
    return ranked.select("window_start", "id")
