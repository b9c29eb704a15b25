"""Declared schemas: posts as landed JSON, and the notices the feed carries.

Schemas are declared rather than inferred, so an input without any quote or
repost still has those columns, and nested fields keep their names.
"""

from __future__ import annotations

from pyspark.sql import types as T

_NESTED_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

_LONG_FORM = T.StructType([T.StructField("full_text", T.StringType())])

NESTED_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("text", T.StringType()),
    T.StructField("user", _NESTED_USER),
    T.StructField("extended_tweet", _LONG_FORM),
])

HASHTAG = T.StructType([
    T.StructField("indices", T.ArrayType(T.LongType())),
    T.StructField("text", T.StringType()),
])

MENTION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
])

# One post, as the archive stores it and as the feed lands it.
POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("truncated", T.BooleanType()),
    T.StructField("lang", T.StringType()),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.LongType()),
    ])),
    T.StructField("entities", T.StructType([
        T.StructField("hashtags", T.ArrayType(HASHTAG)),
        T.StructField("user_mentions", T.ArrayType(MENTION)),
    ])),
    T.StructField("extended_tweet", _LONG_FORM),
    T.StructField("retweeted_status", NESTED_POST),
    T.StructField("quoted_status", NESTED_POST),
])

# Everything a landed line may hold: a post, a rate-limit notice or a delete notice.
FEED_MESSAGE = T.StructType(list(POST.fields) + [
    T.StructField("limit", T.StructType([
        T.StructField("track", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
    T.StructField("delete", T.StructType([
        T.StructField("status", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("id_str", T.StringType()),
        ])),
        T.StructField("timestamp_ms", T.StringType()),
    ])),
])

POST_COLUMNS = [f.name for f in POST.fields]
