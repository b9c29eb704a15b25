"""Row-level views of the post archive: parsing, resolved text, tags, tokens, filters.

Each returns one row per archive row (or per token), repeats included, so the
plans are narrow scans with projections and never shuffle, except the
de-duplication, which combines copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import enrich
from postpulse.plans.archive_reports import archive
from postpulse.plans.sql_fragments import (CREATED_TS, FULL_TEXT, HASHTAGS, TOKEN, keyword_form,
                                           watch_form)
from postpulse.vocab import TRACKED_TERMS


def parse_created_at(spark: SparkSession, base: str) -> DataFrame:
    """Each row's stored created_at and its UTC time (null when unreadable)."""
    return enrich.parsed_times(archive(spark, base))


PARSE_CREATED_AT_SQL = f"SELECT id, created_at, {CREATED_TS} AS created_ts FROM tweets"


def resolve_full_text(spark: SparkSession, base: str) -> DataFrame:
    """Each row's resolved text: the repost's, the quote's or its own."""
    return enrich.resolved_text(archive(spark, base))


RESOLVE_FULL_TEXT_SQL = f"SELECT id, {FULL_TEXT} AS full_text FROM tweets"


def extract_hashtags(spark: SparkSession, base: str) -> DataFrame:
    """Each row's own hashtags as an array and a space-joined string."""
    return enrich.extract_hashtags(archive(spark, base))


EXTRACT_HASHTAGS_SQL = f"""SELECT id, {HASHTAGS} AS hashtags, array_to_string({HASHTAGS}, ' ') AS tags
FROM tweets"""


def rejected_posts(spark: SparkSession, base: str) -> DataFrame:
    """Rows that cannot enter a time-based report, with the reason."""
    return enrich.rejected_posts(archive(spark, base))


REJECTED_POSTS_SQL = f"""SELECT id, created_at,
       CASE WHEN coalesce(created_at, '') = '' THEN 'missing' ELSE 'unreadable' END AS reason
FROM tweets WHERE ({CREATED_TS}) IS NULL"""


RANGE_START = "2024-03-06 00:00:00"
RANGE_END = "2024-03-06 23:59:59"


def posts_in_time_range(spark: SparkSession, base: str, start: str = RANGE_START,
                        end: str = RANGE_END) -> DataFrame:
    """Rows whose time lies in ``[start, end]`` (UTC), both ends included."""
    timed = enrich.enrich_posts(archive(spark, base)).filter(F.col("created_ts").isNotNull())
    return enrich.filter_time_range(timed, start, end).select("id", "created_ts")


POSTS_IN_TIME_RANGE_SQL = f"""SELECT id, created_ts FROM (SELECT id, {CREATED_TS} AS created_ts FROM tweets)
WHERE created_ts BETWEEN TIMESTAMP '{RANGE_START}' AND TIMESTAMP '{RANGE_END}'"""


def filter_tracked_posts(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose own or resolved text names a tracked term, with the terms found."""
    return enrich.filter_tracked(archive(spark, base))


def _tracked_sql() -> str:
    terms = ", ".join(f"'{t}'" for t in sorted(TRACKED_TERMS))
    bound = r"[^\p{L}\p{N}_]"
    def match(txt: str) -> str:
        return f"regexp_matches({txt}, '(?i)(^|{bound})' || t || '({bound}|$)')"
    return f"""SELECT id, terms FROM (
  SELECT id, list_filter([{terms}], lambda t: coalesce({match('text')}, false)
                                       OR coalesce({match('full_text')}, false)) AS terms
  FROM (SELECT id, text, {FULL_TEXT} AS full_text FROM tweets))
WHERE len(terms) > 0"""


FILTER_TRACKED_POSTS_SQL = _tracked_sql()


def post_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each row's id, author and own text."""
    return enrich.post_summary(archive(spark, base))


POST_SUMMARY_SQL = 'SELECT id, "user".screen_name AS username, text FROM tweets'


def dedup_posts_by_id(spark: SparkSession, base: str) -> DataFrame:
    """One row per post id, with the number of re-delivered copies."""
    return enrich.dedup_by_id(archive(spark, base))


DEDUP_POSTS_BY_ID_SQL = """SELECT id, max("user".screen_name) AS username, max(created_at) AS created_at,
       CAST(count(*) AS BIGINT) AS copies
FROM tweets GROUP BY id"""


def post_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every token of every row's resolved text with its keyword and watch forms."""
    return enrich.post_tokens(archive(spark, base))


POST_TOKENS_SQL = f"""SELECT id, CAST(pos AS BIGINT) AS pos, token,
       {keyword_form('token')} AS keyword_form, {watch_form('token')} AS watch_form
FROM (SELECT id, unnest(range(len(toks))) AS pos, unnest(toks) AS token
      FROM (SELECT id, regexp_extract_all({FULL_TEXT}, '{TOKEN}') AS toks FROM tweets))"""
