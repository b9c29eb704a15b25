"""Further analyses of the post archive: kinds, languages, authors, tags, bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import activity, enrich, trends
from postpulse.plans.archive_reports import _WATCH_HOURLY, archive, timed
from postpulse.plans.sql_fragments import CREATED_TS, FULL_TEXT, HASHTAGS, POSTS
from postpulse.vocab import TRACKED_TERMS


def _timed_raw(spark: SparkSession, base: str) -> DataFrame:
    return enrich.with_time(archive(spark, base))


_TIMED_RAW = f"""timed_raw AS (
  SELECT * FROM (SELECT *, {CREATED_TS} AS created_ts FROM tweets) WHERE created_ts IS NOT NULL)"""


def repost_quote_share_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Each hour's posts split into reposts, quotes and originals."""
    return activity.post_kind_shares(_timed_raw(spark, base))


REPOST_QUOTE_SHARE_HOURLY_SQL = f"""WITH {_TIMED_RAW}
SELECT date_trunc('hour', created_ts) AS window_start, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS BIGINT) AS reposts,
       CAST(count(*) FILTER (WHERE retweeted_status IS NULL AND quoted_status IS NOT NULL) AS BIGINT) AS quotes,
       CAST(count(*) FILTER (WHERE retweeted_status IS NULL AND quoted_status IS NULL) AS BIGINT) AS originals
FROM timed_raw GROUP BY 1"""


def language_mix_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Posts per hour by declared language."""
    return activity.language_mix(_timed_raw(spark, base))


LANGUAGE_MIX_HOURLY_SQL = f"""WITH {_TIMED_RAW}
SELECT date_trunc('hour', created_ts) AS window_start, lang, CAST(count(*) AS BIGINT) AS posts
FROM timed_raw GROUP BY 1, 2"""


def author_activity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each author's posts, reposts, first and last post, and active hours."""
    return activity.author_profiles(_timed_raw(spark, base))


AUTHOR_ACTIVITY_PROFILE_SQL = f"""WITH {_TIMED_RAW}
SELECT "user".screen_name AS username, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE retweeted_status IS NOT NULL) AS BIGINT) AS reposts,
       min(created_ts) AS first_ts, max(created_ts) AS last_ts,
       CAST(count(DISTINCT date_trunc('hour', created_ts)) AS BIGINT) AS active_hours
FROM timed_raw WHERE "user".screen_name IS NOT NULL GROUP BY 1"""


def hashtag_first_seen(spark: SparkSession, base: str) -> DataFrame:
    """When each hashtag first appeared, and how often it appeared overall."""
    return activity.hashtag_first_seen(timed(spark, base))


HASHTAG_FIRST_SEEN_SQL = f"""WITH {POSTS}
SELECT item, min(created_ts) AS first_ts, date_trunc('hour', min(created_ts)) AS first_hour,
       CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT created_ts, unnest(hashtags) AS item FROM posts) GROUP BY item"""


def hashtag_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """The spellings each hashtag appears under when case is ignored, with shares."""
    return activity.hashtag_case_variants(archive(spark, base))


HASHTAG_CASE_VARIANTS_SQL = f"""WITH v AS (
  SELECT lower(replace(variant, 'İ', 'i' || chr(775))) AS tag_key, variant, count(*) AS occurrences
  FROM (SELECT unnest({HASHTAGS}) AS variant FROM tweets) GROUP BY 1, 2)
SELECT tag_key, variant, CAST(occurrences AS BIGINT) AS occurrences,
       occurrences / sum(occurrences) OVER (PARTITION BY tag_key) AS share FROM v"""


def hashtag_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """Posts per UTC day carrying each pair of distinct hashtags."""
    return activity.hashtag_pairs(timed(spark, base))


HASHTAG_PAIR_COUNTS_SQL = f"""WITH {POSTS},
sets AS (SELECT CAST(created_ts AS DATE) AS day, list_distinct(hashtags) AS tags FROM posts),
tags AS (SELECT day, row_number() OVER () AS post, unnest(tags) AS tag FROM sets)
SELECT a.day, a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS posts
FROM tags a JOIN tags b ON a.post = b.post AND a.tag < b.tag GROUP BY 1, 2, 3"""


def most_reposted_originals(spark: SparkSession, base: str) -> DataFrame:
    """The ten most reposted originals per UTC day of reposting."""
    return activity.most_reposted(_timed_raw(spark, base), 10)


MOST_REPOSTED_ORIGINALS_SQL = f"""WITH {_TIMED_RAW},
r AS (SELECT CAST(created_ts AS DATE) AS day, retweeted_status.id AS original_id,
             retweeted_status."user".screen_name AS name
      FROM timed_raw WHERE retweeted_status.id IS NOT NULL),
by_name AS (SELECT day, original_id, name, count(*) AS c FROM r GROUP BY 1, 2, 3),
per AS (SELECT day, original_id, sum(c) AS reposts,
               arg_min(name, (-c, name)) FILTER (WHERE name IS NOT NULL) AS original_author
        FROM by_name GROUP BY 1, 2)
SELECT day, CAST(rank AS BIGINT) AS rank, original_id, original_author, CAST(reposts AS BIGINT) AS reposts
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY reposts DESC, original_id) AS rank FROM per)
WHERE rank <= 10"""


def trending_hashtags_burst(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags whose hourly count jumps well above their level over the previous day."""
    counts = trends.hashtag_counts(timed(spark, base)).select("window_start", "item", "n")
    return activity.burst_flags(counts, min_n=5)


def _burst_sql(source: str, min_n: int) -> str:
    return f"""SELECT c.window_start, c.item, CAST(c.n AS BIGINT) AS n,
       coalesce((SELECT sum(p.n) FROM {source} p WHERE p.item = c.item
                 AND p.window_start >= c.window_start - INTERVAL 24 HOUR
                 AND p.window_start < c.window_start), 0) / 24.0 AS baseline
FROM {source} c
WHERE c.n >= {min_n} AND c.n >= 3 * (coalesce((SELECT sum(p.n) FROM {source} p WHERE p.item = c.item
                 AND p.window_start >= c.window_start - INTERVAL 24 HOUR
                 AND p.window_start < c.window_start), 0) / 24.0 + 1)"""


TRENDING_HASHTAGS_BURST_SQL = f"""WITH {POSTS},
tag_counts AS (SELECT date_trunc('hour', created_ts) AS window_start, item, count(*) AS n
               FROM (SELECT created_ts, unnest(hashtags) AS item FROM posts) GROUP BY 1, 2)
{_burst_sql('tag_counts', 5)}"""


def watchlist_spike_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Hours where a watched word is far above its level over the previous day."""
    counts = trends.watchlist_counts(timed(spark, base)).select("window_start", "item", "n")
    return activity.burst_flags(counts, min_n=10)


WATCHLIST_SPIKE_ALERTS_SQL = f"""WITH {POSTS}, {_WATCH_HOURLY}
{_burst_sql('watch_counts', 10)}"""


def tracked_term_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Posts per hour naming each tracked term, zero where none did."""
    return trends.tracked_term_counts(_timed_raw(spark, base))


def _tracked_term_counts_sql() -> str:
    bound = r"[^\p{L}\p{N}_]"
    terms = ", ".join(f"('{t}')" for t in TRACKED_TERMS)

    def match(txt: str) -> str:
        return f"coalesce(regexp_matches({txt}, '(?i)(^|{bound})' || t.term || '({bound}|$)'), false)"
    return f"""WITH {_TIMED_RAW},
p AS (SELECT date_trunc('hour', created_ts) AS window_start, text, {FULL_TEXT} AS full_text FROM timed_raw),
hours AS (SELECT DISTINCT window_start FROM p),
t(term) AS (VALUES {terms}),
hits AS (SELECT window_start, t.term, count(*) AS posts FROM p, t
         WHERE {match('text')} OR {match('full_text')} GROUP BY 1, 2)
SELECT h.window_start, h.window_start + INTERVAL 1 HOUR AS window_end, t.term,
       CAST(coalesce(hits.posts, 0) AS BIGINT) AS posts
FROM hours h CROSS JOIN t LEFT JOIN hits ON hits.window_start = h.window_start AND hits.term = t.term"""


TRACKED_TERM_COUNTS_HOURLY_SQL = _tracked_term_counts_sql()
