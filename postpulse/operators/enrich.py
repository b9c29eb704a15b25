"""Enrichment of raw posts: time, author, resolved text and hashtags.

Raw posts carry the archive's nested layout (``postpulse.schema.POST``).  The
enriched table keeps one flat row per raw row; nothing is de-duplicated, so a
re-delivered copy counts again, as a repost counts its original's words again
under the reposter's name and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import (keyword_form, resolve_full_text, tokenize,
                                      tracked_terms_in, watch_form)
from postpulse.functions.time import parse_created_at

def empty_strings() -> Column:
    """An empty ``array<string>``."""
    return F.array().cast("array<string>")


def hashtags_of(entities: Column | str = "entities") -> Column:
    """Texts of the post's own hashtag entities, in stored order, case and repeats kept.

    Null tag texts are dropped; a null ``entities`` or list gives an empty array.
    """
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.coalesce(F.filter(e["hashtags"]["text"], lambda x: x.isNotNull()), empty_strings())


def mentions_of(entities: Column | str = "entities") -> Column:
    """Screen names of the post's mentions, in order, null names dropped."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.coalesce(F.filter(e["user_mentions"]["screen_name"], lambda x: x.isNotNull()),
                      empty_strings())


def enrich_posts(raw: DataFrame, ignore_offset: bool = False) -> DataFrame:
    """One flat row per raw row: id, created_ts, username, full_text, hashtags.

    ``created_ts`` is null when ``created_at`` cannot be read; use
    ``timed_posts`` to keep only the rows that can enter a time-based report.
    """
    return raw.select(
        F.col("id"),
        parse_created_at("created_at", ignore_offset=ignore_offset).alias("created_ts"),
        F.col("user.screen_name").alias("username"),
        resolve_full_text().alias("full_text"),
        hashtags_of().alias("hashtags"),
    )


def timed_posts(raw: DataFrame, ignore_offset: bool = False) -> DataFrame:
    """Enriched posts whose time is readable."""
    return enrich_posts(raw, ignore_offset).filter(F.col("created_ts").isNotNull())


def with_time(raw: DataFrame) -> DataFrame:
    """Raw rows with a readable time, the parsed time added as ``created_ts``."""
    return (raw.withColumn("created_ts", parse_created_at("created_at"))
            .filter(F.col("created_ts").isNotNull()))


def rejected_posts(raw: DataFrame) -> DataFrame:
    """Rows that cannot enter a time-based report: id, created_at, reason.

    ``missing`` for a null or empty created_at, ``unreadable`` otherwise.
    """
    ts = parse_created_at("created_at")
    return (raw.filter(ts.isNull())
            .select("id", "created_at",
                    F.when(F.coalesce(F.col("created_at"), F.lit("")) == "", F.lit("missing"))
                    .otherwise(F.lit("unreadable")).alias("reason")))


def extract_hashtags(raw: DataFrame) -> DataFrame:
    """Each row's hashtags as an array and as one space-joined string."""
    tags = hashtags_of()
    return raw.select("id", tags.alias("hashtags"), F.array_join(tags, " ").alias("tags"))


def post_summary(raw: DataFrame) -> DataFrame:
    """Each row's id, author and own text."""
    return raw.select("id", F.col("user.screen_name").alias("username"), "text")


def resolved_text(raw: DataFrame) -> DataFrame:
    """Each row's id and resolved text."""
    return raw.select("id", resolve_full_text().alias("full_text"))


def parsed_times(raw: DataFrame) -> DataFrame:
    """Each row's id, stored created_at and parsed UTC time."""
    return raw.select("id", "created_at", parse_created_at("created_at").alias("created_ts"))


def post_tokens(raw: DataFrame) -> DataFrame:
    """One row per token of each row's resolved text, with its keyword and watch forms."""
    return (raw.select("id", F.posexplode(tokenize(resolve_full_text())).alias("pos", "token"))
            .select("id", F.col("pos").cast("bigint").alias("pos"), "token",
                    keyword_form("token").alias("keyword_form"),
                    watch_form("token").alias("watch_form")))


def filter_tracked(raw: DataFrame) -> DataFrame:
    """Rows whose own or resolved text names a tracked term, with those terms."""
    terms = tracked_terms_in(F.col("text"), resolve_full_text())
    return (raw.select("id", terms.alias("terms"))
            .filter(F.size("terms") > 0))


def filter_time_range(posts: DataFrame, start: str, end: str, ts: str = "created_ts") -> DataFrame:
    """Posts with ``start <= ts <= end``, both ends included."""
    return posts.filter(F.col(ts).between(F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))))


def dedup_by_id(raw: DataFrame) -> DataFrame:
    """One row per post id with the number of stored copies.

    Copies share their content, so any copy's fields stand for the post; the
    aggregation combines map-side, so a much repeated id never reaches one task
    in full.
    """
    return (raw.groupBy("id")
            .agg(F.max(F.col("user.screen_name")).alias("username"),
                 F.max("created_at").alias("created_at"),
                 F.count(F.lit(1)).alias("copies")))
