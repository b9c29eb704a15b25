"""Shared SQL text for the DuckDB statements that state what the jobs return.

These statements run over the stored tables registered as views under their
own names.  They are test oracles: each job's result must equal its
statement's.  The fragments spell out, in SQL, the same rules the column
expressions in ``postpulse.functions`` implement.
"""

from postpulse.functions.text import TOKEN_PATTERN
from postpulse.vocab import STOP_WORDS, WATCHLIST

# A created_at such as 'Mon Mar 04 04:10:00 +0000 2024' as a UTC timestamp, or null.
CREATED_TS = ("CASE WHEN regexp_matches(created_at, '^[A-Za-z]{3} ') THEN "
              "(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC') END")

# The resolved text of a post row of the tweets table.
FULL_TEXT = """CASE
  WHEN retweeted_status IS NOT NULL THEN
    CASE WHEN coalesce(retweeted_status.truncated, false)
              AND retweeted_status.extended_tweet.full_text IS NOT NULL
         THEN retweeted_status.extended_tweet.full_text ELSE retweeted_status.text END
  WHEN quoted_status IS NOT NULL THEN
    CASE WHEN coalesce(quoted_status.truncated, false)
              AND quoted_status.extended_tweet.full_text IS NOT NULL
         THEN text || ':' || quoted_status.extended_tweet.full_text ELSE quoted_status.text END
  WHEN extended_tweet.full_text IS NULL THEN text
  ELSE extended_tweet.full_text END"""

# Runs of characters that are not white space in Python's str.split() sense;
# RE2 reads the same class as Java does.
TOKEN = TOKEN_PATTERN

# Lower-casing as the JVM root locale does it for the dotted capital I.
def lower(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i' || chr(775)))"


def keyword_form(expr: str) -> str:
    return f"translate({lower(expr)}, '!.?\"', '')"


def watch_form(expr: str) -> str:
    return f"translate({lower(expr)}, '!.?\"''', '')"


HASHTAGS = "coalesce(list_filter(list_transform(entities.hashtags, lambda h: h.text), lambda x: x IS NOT NULL), [])"

# Every tweets row, enriched; created_ts may be null.
POSTS = f"""posts_all AS (
  SELECT id, {CREATED_TS} AS created_ts, "user".screen_name AS username,
         {FULL_TEXT} AS full_text, {HASHTAGS} AS hashtags
  FROM tweets),
posts AS (SELECT * FROM posts_all WHERE created_ts IS NOT NULL)"""

WATCHLIST_VALUES = ", ".join(f"('{w}')" for w in WATCHLIST)

STOP_WORDS_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS) + "]"
