"""Windowed reports over the post archive (the ``tweets`` table).

Each job reads the archive once, with only the columns it needs, and returns
one lazy result.  Hours and days are UTC; 12-hour windows slide by one hour
from the hour of the earliest timed post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import enrich, trends, windows
from postpulse.plans.sql_fragments import (CREATED_TS, POSTS, STOP_WORDS_LIST, TOKEN, WATCHLIST_VALUES,
                                           keyword_form, watch_form)
from postpulse.session import use_utc
from postpulse.tables import read_table


def archive(spark: SparkSession, base: str) -> DataFrame:
    """The stored post archive, spread over all cores if its files split too little."""
    return read_table(use_utc(spark), base, "tweets")


def timed(spark: SparkSession, base: str, ignore_offset: bool = False) -> DataFrame:
    """Enriched archive rows with a readable time."""
    return enrich.timed_posts(archive(spark, base), ignore_offset)


# --- counts -------------------------------------------------------------------

def total_posts(spark: SparkSession, base: str) -> DataFrame:
    """Rows in the archive, and how many of them have a readable time."""
    posts = enrich.enrich_posts(archive(spark, base))
    return posts.agg(F.count(F.lit(1)).alias("posts"),
                     F.count("created_ts").alias("timed"))


TOTAL_POSTS_SQL = f"""WITH {POSTS}
SELECT CAST(count(*) AS BIGINT) AS posts, CAST(count(created_ts) AS BIGINT) AS timed FROM posts_all"""


def time_origin(spark: SparkSession, base: str) -> DataFrame:
    """The earliest post time and its hour, wherever the post stands in the table."""
    return windows.time_origin(timed(spark, base))


TIME_ORIGIN_SQL = f"""WITH {POSTS}
SELECT min(created_ts) AS first_ts, date_trunc('hour', min(created_ts)) AS origin_hour FROM posts"""


def posts_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC hour; hours without posts have no row."""
    return windows.posts_per_hour(timed(spark, base))


POSTS_PER_HOUR_SQL = f"""WITH {POSTS}
SELECT date_trunc('hour', created_ts) AS window_start,
       date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM posts GROUP BY 1, 2"""


def posts_per_12h_window(spark: SparkSession, base: str) -> DataFrame:
    """Posts per 12-hour window sliding by one hour, from the origin hour on."""
    return windows.posts_per_sliding_window(timed(spark, base), 12)


_SLIDING_HOURS = """origin AS (SELECT min(date_trunc('hour', created_ts)) AS o FROM posts),
offsets AS (SELECT unnest(range(12)) AS k)"""

POSTS_PER_12H_WINDOW_SQL = f"""WITH {POSTS}, {_SLIDING_HOURS},
hourly AS (SELECT date_trunc('hour', created_ts) AS h, count(*) AS n FROM posts GROUP BY 1)
SELECT h - k * INTERVAL 1 HOUR AS window_start, h - k * INTERVAL 1 HOUR + INTERVAL 12 HOUR AS window_end,
       CAST(sum(n) AS BIGINT) AS n
FROM hourly, offsets, origin WHERE h - k * INTERVAL 1 HOUR >= o GROUP BY 1, 2"""


def cumulative_posts_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Posts per hour with their running total in time order."""
    per_hour = windows.posts_per_hour(timed(spark, base)).select("window_start", "n")
    return windows.cumulative_by_window(per_hour).orderBy("window_start")


CUMULATIVE_POSTS_BY_HOUR_SQL = f"""WITH {POSTS},
h AS (SELECT date_trunc('hour', created_ts) AS window_start, count(*) AS n FROM posts GROUP BY 1)
SELECT window_start, CAST(n AS BIGINT) AS n,
       CAST(sum(n) OVER (ORDER BY window_start) AS BIGINT) AS running_total FROM h"""


def hourly_hashtag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every hashtag's occurrences per hour, case-sensitive, without a cut."""
    return trends.hashtag_counts(timed(spark, base))


_HASHTAG_HOURLY = """tag_counts AS (
  SELECT date_trunc('hour', created_ts) AS window_start,
         date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS window_end,
         item, count(*) AS n
  FROM (SELECT created_ts, unnest(hashtags) AS item FROM posts) GROUP BY 1, 2, 3)"""

HOURLY_HASHTAG_COUNTS_SQL = f"""WITH {POSTS}, {_HASHTAG_HOURLY}
SELECT window_start, window_end, item, CAST(n AS BIGINT) AS n FROM tag_counts"""


_TOKENS = f"""tokens AS (
  SELECT date_trunc('hour', created_ts) AS window_start,
         date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS window_end,
         unnest(regexp_extract_all(full_text, '{TOKEN}')) AS token
  FROM posts)"""


def hourly_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every keyword form's occurrences per hour, stop words and empty forms removed."""
    return trends.keyword_counts(timed(spark, base))


_KEYWORD_HOURLY = f"""{_TOKENS},
keyword_counts AS (
  SELECT window_start, window_end, {keyword_form('token')} AS item, count(*) AS n
  FROM tokens GROUP BY 1, 2, 3)"""

HOURLY_KEYWORD_COUNTS_SQL = f"""WITH {POSTS}, {_KEYWORD_HOURLY}
SELECT window_start, window_end, item, CAST(n AS BIGINT) AS n FROM keyword_counts
WHERE item <> '' AND NOT list_contains({STOP_WORDS_LIST}, item)"""


def hourly_watchlist_counts(spark: SparkSession, base: str) -> DataFrame:
    """Each watched word's occurrences per hour with posts, zero where absent."""
    return trends.watchlist_counts(timed(spark, base))


_WATCH_HOURLY = f"""{_TOKENS},
hours AS (SELECT DISTINCT date_trunc('hour', created_ts) AS window_start FROM posts),
words(item) AS (VALUES {WATCHLIST_VALUES}),
hits AS (SELECT window_start, {watch_form('token')} AS item, count(*) AS n FROM tokens GROUP BY 1, 2),
watch_counts AS (
  SELECT h.window_start, h.window_start + INTERVAL 1 HOUR AS window_end, w.item,
         CAST(coalesce(hits.n, 0) AS BIGINT) AS n
  FROM hours h CROSS JOIN words w
  LEFT JOIN hits ON hits.window_start = h.window_start AND hits.item = w.item)"""

HOURLY_WATCHLIST_COUNTS_SQL = f"""WITH {POSTS}, {_WATCH_HOURLY}
SELECT window_start, window_end, item, n FROM watch_counts"""


def user_counts_12h(spark: SparkSession, base: str) -> DataFrame:
    """Posts per author in each sliding 12-hour window, without a cut."""
    return trends.user_counts(timed(spark, base), 12)


_USER_12H = f"""{_SLIDING_HOURS},
user_hours AS (SELECT date_trunc('hour', created_ts) AS h, username AS item, count(*) AS n
               FROM posts WHERE username IS NOT NULL GROUP BY 1, 2),
user_counts AS (
  SELECT h - k * INTERVAL 1 HOUR AS window_start,
         h - k * INTERVAL 1 HOUR + INTERVAL 12 HOUR AS window_end, item, sum(n) AS n
  FROM user_hours, offsets, origin WHERE h - k * INTERVAL 1 HOUR >= o GROUP BY 1, 2, 3),
participants AS (SELECT window_start, count(*) AS participants FROM user_counts GROUP BY 1)"""

USER_COUNTS_12H_SQL = f"""WITH {POSTS}, {_USER_12H}
SELECT window_start, window_end, item, CAST(n AS BIGINT) AS n FROM user_counts"""


def participants_12h(spark: SparkSession, base: str) -> DataFrame:
    """Exact number of distinct authors in each sliding 12-hour window."""
    return trends.participant_counts(trends.user_counts(timed(spark, base), 12))


PARTICIPANTS_12H_SQL = f"""WITH {POSTS}, {_USER_12H}
SELECT window_start, window_start + INTERVAL 12 HOUR AS window_end,
       CAST(participants AS BIGINT) AS participants FROM participants"""


# --- ranked reports -----------------------------------------------------------

def _ranked_sql(source: str, order: str = "n DESC, item") -> str:
    return f"""SELECT window_start, window_end, CAST(rank AS BIGINT) AS rank, item, CAST(n AS BIGINT) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY {order}) AS rank FROM {source})
WHERE rank <= 10"""


def top_hashtags_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent hashtags per hour."""
    return trends.top_hashtags(timed(spark, base), 10)


TOP_HASHTAGS_HOURLY_SQL = f"""WITH {POSTS}, {_HASHTAG_HOURLY}
{_ranked_sql('tag_counts')}"""


def top_hashtags_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent hashtags per UTC day."""
    return trends.top_hashtags(timed(spark, base), 10, window="day")


TOP_HASHTAGS_DAILY_SQL = f"""WITH {POSTS},
day_counts AS (
  SELECT date_trunc('day', created_ts) AS window_start,
         date_trunc('day', created_ts) + INTERVAL 1 DAY AS window_end, item, count(*) AS n
  FROM (SELECT created_ts, unnest(hashtags) AS item FROM posts) GROUP BY 1, 2, 3)
{_ranked_sql('day_counts')}"""


def top_keywords_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent keywords per hour, without stop words or empty forms."""
    return trends.top_keywords(timed(spark, base), 10)


TOP_KEYWORDS_HOURLY_SQL = f"""WITH {POSTS}, {_KEYWORD_HOURLY},
kept AS (SELECT * FROM keyword_counts WHERE item <> '' AND NOT list_contains({STOP_WORDS_LIST}, item))
{_ranked_sql('kept')}"""


def top_keywords_hourly_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """Ten keywords per hour with nothing filtered out.

    A stop word counts 1 in each hour it occurs in, and the empty form counts
    like any other form.
    """
    return trends.top_keywords(timed(spark, base), 10, unfiltered=True)


TOP_KEYWORDS_HOURLY_AS_CODED_SQL = f"""WITH {POSTS}, {_KEYWORD_HOURLY},
pinned AS (SELECT window_start, window_end, item,
                  CASE WHEN list_contains({STOP_WORDS_LIST}, item) THEN 1 ELSE n END AS n
           FROM keyword_counts)
{_ranked_sql('pinned')}"""


def watchlist_report_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Each watched word per hour, zeros included, ranked by count."""
    return trends.watchlist_report(timed(spark, base))


WATCHLIST_REPORT_HOURLY_SQL = f"""WITH {POSTS}, {_WATCH_HOURLY}
{_ranked_sql('watch_counts')}"""


def top_users_12h(spark: SparkSession, base: str) -> DataFrame:
    """The ten most active authors per sliding 12-hour window, with its participants."""
    return trends.top_users(timed(spark, base), 10)


def _users_sql(order: str) -> str:
    return f"""WITH {POSTS}, {_USER_12H}
SELECT u.window_start, u.window_end, CAST(u.rank AS BIGINT) AS rank, u.item, CAST(u.n AS BIGINT) AS n,
       CAST(p.participants AS BIGINT) AS participants
FROM (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY {order}) AS rank
      FROM user_counts) u JOIN participants p USING (window_start)
WHERE u.rank <= 10"""


TOP_USERS_12H_SQL = _users_sql("n DESC, item")


def least_active_users_12h(spark: SparkSession, base: str) -> DataFrame:
    """The ten least active authors per sliding 12-hour window."""
    return trends.top_users(timed(spark, base), 10, ascending=True)


LEAST_ACTIVE_USERS_12H_SQL = _users_sql("n ASC, item")


def top_mentioned_users_hourly(spark: SparkSession, base: str) -> DataFrame:
    """The ten most mentioned accounts per hour."""
    return trends.top_mentioned(enrich.with_time(archive(spark, base)), 10)


TOP_MENTIONED_USERS_HOURLY_SQL = f"""WITH timed_raw AS (
  SELECT * FROM (SELECT {CREATED_TS} AS created_ts, entities FROM tweets) WHERE created_ts IS NOT NULL),
mention_counts AS (
  SELECT date_trunc('hour', created_ts) AS window_start,
         date_trunc('hour', created_ts) + INTERVAL 1 HOUR AS window_end, item, count(*) AS n
  FROM (SELECT created_ts, unnest(list_transform(entities.user_mentions, lambda m: m.screen_name)) AS item
        FROM timed_raw) WHERE item IS NOT NULL GROUP BY 1, 2, 3)
{_ranked_sql('mention_counts')}"""
