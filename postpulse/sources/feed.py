"""Landed feed lines: classify each line and parse the posts with a declared schema.

A line is one message as received.  It is a *post* when it parses as one JSON
object with an integer ``id`` and a string ``text``; a *limit* or *delete*
notice when it is an object with that key; anything else (cut-off records,
empty lines, ``{}``, ``null``, markup) is *other*.  The kind is judged by strict JSON;
fields are read with the declared ``FEED_MESSAGE`` schema, never by inference, and a post
with one field of another type keeps its other fields.  Where an object repeats a key, its
last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.enrich import hashtags_of
from postpulse.schema import FEED_MESSAGE, POST_COLUMNS

CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = T.StructType(list(FEED_MESSAGE.fields) + [T.StructField(CORRUPT, T.StringType())])


def parse_message(line: Column | str = "line") -> Column:
    """The line parsed with the declared message schema; malformed text lands in ``_corrupt_record``."""
    c = F.col(line) if isinstance(line, str) else line
    return F.from_json(c, _PARSE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def _part(line: Column, path: str) -> Column:
    """What strict JSON holds at ``path``; null unless the line is one JSON value that has it."""
    values = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    alone = F.try_variant_get(values, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(values, f"$[0]{path}", "variant"))


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def has_key(line: Column | str, key: str) -> Column:
    """True if the line is one JSON object with this key."""
    return _part(F.col(line) if isinstance(line, str) else line, f".{key}").isNotNull()


def line_kind(line: Column) -> Column:
    """``post``, ``limit``, ``delete`` or ``other``."""
    return (F.when(_is(_part(line, ".id"), "BIGINT") & _is(_part(line, ".text"), "STRING"), F.lit("post"))
            .when(_part(line, ".limit").isNotNull(), F.lit("limit"))
            .when(_part(line, ".delete").isNotNull(), F.lit("delete"))
            .otherwise(F.lit("other")))


def quarantine_reason(line: Column) -> Column:
    """Why a non-post line was set aside."""
    return (F.when(F.trim(F.coalesce(line, F.lit(""))) == "", F.lit("empty"))
            .when(_part(line, "").isNull(), F.lit("malformed"))
            .when(~_is(_part(line, ""), "OBJECT"), F.lit("not_object"))
            .when(_part(line, ".limit").isNotNull(), F.lit("limit_notice"))
            .when(_part(line, ".delete").isNotNull(), F.lit("delete_notice"))
            .otherwise(F.lit("missing_id_or_text")))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let strict parsing take the last value of a repeated key, as the declared schema does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``msg`` (the parsed message) and ``kind`` to each landed line."""
    allow_repeated_keys(lines.sparkSession)
    parsed = lines.withColumn("msg", parse_message("line"))
    return parsed.withColumn("kind", line_kind(F.col("line")))


def feed_posts(lines: DataFrame, keep: tuple[str, ...] = ("seq", "received_at")) -> DataFrame:
    """The post lines as post rows (archive layout) plus the ``keep`` line columns."""
    classified = classify_lines(lines).filter(F.col("kind") == "post")
    return classified.select(*keep, *[F.col("msg")[c].alias(c) for c in POST_COLUMNS])


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-post lines with their seq and the reason they were set aside."""
    classified = classify_lines(lines).filter(F.col("kind") != "post")
    return classified.select("seq", quarantine_reason(F.col("line")).alias("reason"))


def post_rows(posts: DataFrame) -> DataFrame:
    """Flat post rows: seq, id, created_at, text, username, hashtags, nested ids."""
    return posts.select("seq", "id", "created_at", "text",
                        F.col("user.screen_name").alias("username"),
                        hashtags_of().alias("hashtags"),
                        F.col("retweeted_status.id").alias("retweeted_id"),
                        F.col("quoted_status.id").alias("quoted_id"))


def delete_notices(lines: DataFrame) -> DataFrame:
    """Delete notices: the notice's seq and the id of the post it names."""
    return (classify_lines(lines).filter(F.col("kind") == "delete")
            .select("seq", F.col("msg.delete.status.id").alias("id"))
            .filter(F.col("id").isNotNull()))


def limit_notices(lines: DataFrame) -> DataFrame:
    """Rate-limit notices: seq and the undelivered count they report."""
    return (classify_lines(lines).filter(F.col("kind") == "limit")
            .select("seq", F.col("msg.limit.track").alias("track")))
