"""Activity breakdowns: post kinds, languages, author profiles, hashtag histories.

All are single aggregations keyed by hour, author or tag; Spark combines them
in each task before the shuffle, so an account writing a tenth of all posts
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.time import floor_hour
from postpulse.operators.enrich import hashtags_of
from postpulse.operators.rank import rank_within_window
from postpulse.operators.windows import with_day, with_hour


def post_kind_shares(raw_timed: DataFrame) -> DataFrame:
    """Per hour: posts, and how many are reposts, quotes and originals.

    A repost has a reposted original; otherwise a quote has a quoted one.
    """
    is_repost = F.col("retweeted_status").isNotNull()
    is_quote = ~is_repost & F.col("quoted_status").isNotNull()
    return (with_hour(raw_timed).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(is_repost).alias("reposts"),
                 F.count_if(is_quote).alias("quotes"),
                 F.count_if(~is_repost & ~is_quote).alias("originals")))


def language_mix(raw_timed: DataFrame) -> DataFrame:
    """Posts per hour and declared language; a null language is its own group."""
    return (with_hour(raw_timed).groupBy("window_start", "lang")
            .agg(F.count(F.lit(1)).alias("posts")))


def author_profiles(raw_timed: DataFrame) -> DataFrame:
    """Per author: posts, reposts, first and last post time, distinct active hours."""
    authored = raw_timed.filter(F.col("user.screen_name").isNotNull())
    return (authored.groupBy(F.col("user.screen_name").alias("username"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("retweeted_status").isNotNull()).alias("reposts"),
                 F.min("created_ts").alias("first_ts"),
                 F.max("created_ts").alias("last_ts"),
                 F.count_distinct(floor_hour("created_ts")).alias("active_hours")))


def hashtag_first_seen(posts: DataFrame) -> DataFrame:
    """Per hashtag: earliest post time carrying it, that hour, and all occurrences."""
    tags = posts.select("created_ts", F.explode("hashtags").alias("item"))
    return (tags.groupBy("item")
            .agg(F.min("created_ts").alias("first_ts"), F.count(F.lit(1)).alias("occurrences"))
            .select("item", "first_ts", floor_hour("first_ts").alias("first_hour"), "occurrences"))


def hashtag_case_variants(raw: DataFrame) -> DataFrame:
    """Per case-folded tag: each stored spelling, its occurrences and its share.

    The share divides by the folded tag's total, a window over the few
    spellings of one tag, never over all its occurrences.
    """
    tags = raw.select(F.explode(hashtags_of()).alias("variant"))
    counts = (tags.groupBy(F.lower("variant").alias("tag_key"), "variant")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    total = F.sum("occurrences").over(Window.partitionBy("tag_key"))
    return counts.withColumn("share", F.col("occurrences") / total)


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Per UTC day, posts carrying each unordered pair of distinct tags.

    A post's tags are made distinct and sorted by code point, so each pair is
    produced once per post, in ``tag_a < tag_b`` order.  Pairs are formed only
    inside one post, whose tag count is bounded by its length; the counts are
    then combined map-side like any other.
    """
    tagsets = with_day(posts).select(
        F.to_date("window_start").alias("day"),
        F.array_sort(F.array_distinct("hashtags")).alias("tags"))
    pairs = F.flatten(F.transform(
        "tags",
        lambda a, i: F.transform(F.slice("tags", i + 2, F.size("tags")),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = (tagsets.filter(F.size("tags") >= 2)
                .select("day", F.explode(pairs).alias("p")))
    return (exploded.groupBy("day", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
            .agg(F.count(F.lit(1)).alias("posts")))


def most_reposted(raw_timed: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of reposting, the k originals reposted most.

    The original's author is its most frequent non-null name among the
    reposts, ties broken by code point.  Counting by (day, original, name)
    first keeps the name choice to a handful of rows per original.
    """
    reposts = (with_day(raw_timed.filter(F.col("retweeted_status.id").isNotNull()))
               .select(F.to_date("window_start").alias("day"),
                       F.col("retweeted_status.id").alias("original_id"),
                       F.col("retweeted_status.user.screen_name").alias("name")))
    by_name = reposts.groupBy("day", "original_id", "name").agg(F.count(F.lit(1)).alias("c"))
    pick = F.when(F.col("name").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("name").alias("nm")))
    per_original = (by_name.groupBy("day", "original_id")
                    .agg(F.sum("c").alias("reposts"), F.min(pick)["nm"].alias("original_author")))
    ranked = rank_within_window(per_original, k, partition=("day",), value="reposts",
                                item="original_id")
    return ranked.select("day", "rank", "original_id", "original_author", "reposts")


def burst_flags(counts: DataFrame, min_n: int, factor: float = 3.0,
                history_hours: int = 24) -> DataFrame:
    """Flag (hour, item) counts far above the item's mean over the previous hours.

    ``baseline`` is the item's mean count over the ``history_hours`` clock
    hours before, hours without a row counting 0.  A row is kept when
    ``n >= min_n`` and ``n >= factor * (baseline + 1)``.  The range window is
    keyed by item and ordered by time, so each partition holds at most one row
    per hour for one item.
    """
    secs = F.unix_seconds("window_start")
    w = (Window.partitionBy("item").orderBy(secs)
         .rangeBetween(-history_hours * 3600, -3600))
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("double") / history_hours)
    return (with_base.filter((F.col("n") >= min_n) & (F.col("n") >= factor * (F.col("baseline") + 1)))
            .select("window_start", "item", "n", "baseline"))
