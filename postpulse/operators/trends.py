"""Windowed frequency tables and the four trend reports built on them.

Every count is a ``groupBy`` over (window, item), so Spark combines counts in
each task before the shuffle: a hot word or a prolific account costs one
partial row per task, not one row per occurrence.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_form, resolve_full_text, tokenize, tracked_terms_in, watch_form
from postpulse.operators.enrich import mentions_of
from postpulse.operators.materialize import cut
from postpulse.operators.rank import rank_within_window
from postpulse.operators.windows import spread_to_sliding, with_day, with_hour
from postpulse.vocab import STOP_WORDS, TRACKED_TERMS, WATCHLIST

WINDOW_COLS = ("window_start", "window_end")


def _windowed(posts: DataFrame, window: Literal["hour", "day"]) -> DataFrame:
    if window == "hour":
        return with_hour(posts)
    if window == "day":
        return with_day(posts)
    raise ValueError(f"unknown window {window!r}")


def _count_items(exploded: DataFrame) -> DataFrame:
    return exploded.groupBy(*WINDOW_COLS, "item").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(posts: DataFrame, window: Literal["hour", "day"] = "hour") -> DataFrame:
    """Occurrences of each hashtag per window, case-sensitive."""
    exploded = _windowed(posts, window).select(*WINDOW_COLS, F.explode("hashtags").alias("item"))
    return _count_items(exploded)


def mention_counts(raw_timed: DataFrame, window: Literal["hour", "day"] = "hour") -> DataFrame:
    """Mentions of each screen name per window; a name mentioned twice counts twice."""
    exploded = _windowed(raw_timed, window).select(
        *WINDOW_COLS, F.explode(mentions_of()).alias("item"))
    return _count_items(exploded)


def keyword_counts(posts: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS,
                   stop_word_mode: Literal["drop", "pin"] = "drop",
                   keep_empty: bool = False) -> DataFrame:
    """Occurrences of each keyword form per hour over the resolved text.

    By default stop words and empty forms are dropped.  ``stop_word_mode="pin"``
    keeps each stop word with a count of 1 in every hour it occurs in, and
    ``keep_empty=True`` counts the empty form.
    """
    tokens = with_hour(posts).select(*WINDOW_COLS,
                                     F.explode(tokenize("full_text")).alias("token"))
    forms = tokens.select(*WINDOW_COLS, keyword_form("token").alias("item"))
    if not keep_empty:
        forms = forms.filter(F.col("item") != "")
    is_stop = F.col("item").isin(list(stop_words))
    if stop_word_mode == "drop":
        return _count_items(forms.filter(~is_stop))
    counted = _count_items(forms)
    return counted.withColumn("n", F.when(is_stop, F.lit(1).cast("bigint")).otherwise(F.col("n")))


def watch_hits(full_text: str = "full_text", terms: tuple[str, ...] = WATCHLIST):
    """The watch forms of a text's tokens that equal a watched word."""
    forms = F.transform(tokenize(full_text), watch_form)
    return F.filter(forms, lambda f: f.isin(list(terms)))


def _equals(term: str):
    return lambda h: h == F.lit(term)


def watchlist_counts(posts: DataFrame, terms: tuple[str, ...] = WATCHLIST) -> DataFrame:
    """Occurrences of each watched word per hour with posts, zeros included.

    Each post's hits are reduced to a short array first; one aggregation then
    sums a per-term count, so every hour gets exactly one row per term without
    joining hours to terms.
    """
    hits = with_hour(posts).select(*WINDOW_COLS, watch_hits(terms=terms).alias("hits"))
    sums = [F.sum(F.size(F.filter("hits", _equals(t)))).cast("bigint").alias(t) for t in terms]
    per_hour = hits.groupBy(*WINDOW_COLS).agg(*sums)
    return per_hour.unpivot(list(WINDOW_COLS), list(terms), "item", "n")


def tracked_term_counts(raw_timed: DataFrame, terms: tuple[str, ...] = TRACKED_TERMS) -> DataFrame:
    """Posts per hour naming each tracked term in their own or resolved text, zeros included.

    This is the collector's matching rule applied to the archive, so each
    term's share of the collected volume can be followed hour by hour.
    """
    found = with_hour(raw_timed).select(*WINDOW_COLS, tracked_terms_in(F.col("text"), resolve_full_text(),
                                                                      terms=terms).alias("terms"))
    sums = [F.count_if(F.array_contains("terms", t)).alias(t) for t in terms]
    per_hour = found.groupBy(*WINDOW_COLS).agg(*sums)
    return per_hour.unpivot(list(WINDOW_COLS), list(terms), "term", "posts")


def vocabulary_counts(posts: DataFrame) -> DataFrame:
    """Every keyword form per hour with its count, nothing filtered out.

    Both the keyword and the watchlist report can be read off this one table
    (a watch form is a keyword form without apostrophes), so a job that needs
    both tokenizes the posts once.
    """
    tokens = with_hour(posts).select(*WINDOW_COLS, F.explode(tokenize("full_text")).alias("token"))
    return _count_items(tokens.select(*WINDOW_COLS, keyword_form("token").alias("item")))


def keywords_from_vocabulary(vocab: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Keyword counts without stop words and empty forms, from ``vocabulary_counts``."""
    return vocab.filter((F.col("item") != "") & ~F.col("item").isin(list(stop_words)))


def watchlist_from_vocabulary(vocab: DataFrame, hours: DataFrame,
                              terms: tuple[str, ...] = WATCHLIST) -> DataFrame:
    """Watched-word counts per hour with posts, zeros included, from ``vocabulary_counts``.

    ``hours`` lists the hours with posts; each gets one row per term by
    expanding a literal array, and the few counted hits are joined to it.
    """
    hits = (vocab.withColumn("item", F.translate("item", "'", "")).filter(F.col("item").isin(list(terms)))
            .groupBy(*WINDOW_COLS, "item").agg(F.sum("n").alias("_hits")))
    grid = hours.select(*WINDOW_COLS, F.explode(F.array(*[F.lit(t) for t in terms])).alias("item"))
    return (grid.join(hits, [*WINDOW_COLS, "item"], "left")
            .select(*WINDOW_COLS, "item", F.coalesce("_hits", F.lit(0)).cast("bigint").alias("n")))


def user_hour_counts(posts: DataFrame) -> DataFrame:
    """Posts per (hour, author) for authored posts: the input of every 12-hour report."""
    return _all_user_hours(posts).filter(F.col("item").isNotNull())


def _all_user_hours(posts: DataFrame) -> DataFrame:
    # Authorless posts are kept here (item null): they still fix the origin hour.
    return (with_hour(posts).groupBy("window_start", F.col("username").alias("item"))
            .agg(F.count(F.lit(1)).alias("n")))


def user_counts(posts: DataFrame, size_hours: int = 12) -> DataFrame:
    """Posts per author in each sliding window starting on an hour from the origin on.

    The origin is the hour of the earliest timed post, authored or not.  The hourly counts are
    stored, so that the posts are scanned once for them and the origin.
    """
    return user_counts_from_hours(cut(_all_user_hours(posts)), size_hours)


def user_counts_from_hours(hourly_all: DataFrame, size_hours: int = 12) -> DataFrame:
    """Sliding-window author counts from (hour, author-or-null, n) rows.

    The origin is read from the same per-hour rows, so a checkpointed input is
    all the plan needs.
    """
    origin = hourly_all.agg(F.min("window_start")).scalar()
    spread = spread_to_sliding(hourly_all.filter(F.col("item").isNotNull()), origin, size_hours)
    return spread.groupBy(*WINDOW_COLS, "item").agg(F.sum("n").alias("n"))


def participant_counts(user_window_counts: DataFrame) -> DataFrame:
    """Distinct authors per window, from the (window, author) counts."""
    return (user_window_counts.groupBy(*WINDOW_COLS)
            .agg(F.count(F.lit(1)).alias("participants")))


def top_hashtags(posts: DataFrame, k: int = 10,
                 window: Literal["hour", "day"] = "hour") -> DataFrame:
    """The k most frequent hashtags per window."""
    return _ranked(hashtag_counts(posts, window), k)


def top_keywords(posts: DataFrame, k: int = 10, stop_words: tuple[str, ...] = STOP_WORDS,
                 unfiltered: bool = False) -> DataFrame:
    """The k most frequent keyword forms per hour.

    ``unfiltered=True`` keeps stop words (each pinned to 1 per hour) and empty forms.
    """
    counts = (keyword_counts(posts, stop_words, stop_word_mode="pin", keep_empty=True)
              if unfiltered else keyword_counts(posts, stop_words))
    return _ranked(counts, k)


def watchlist_report(posts: DataFrame, terms: tuple[str, ...] = WATCHLIST,
                     k: int = 10) -> DataFrame:
    """Watched words per hour by descending count; k only matters beyond k terms."""
    return _ranked(watchlist_counts(posts, terms), k)


def top_users(posts: DataFrame, k: int = 10, ascending: bool = False,
              size_hours: int = 12) -> DataFrame:
    """The k most (or, with ``ascending``, least) active authors per sliding window.

    Posts are first counted per (hour, author) and that much smaller table is
    checkpointed, so the posts are scanned once although the origin, the
    ranking and the participant count all read it.  The participant count is
    its own aggregate joined to the ranked rows: the top-k keeps its partial
    limit before the shuffle and no window's author list meets in one task.
    """
    hourly_all = cut(_all_user_hours(posts))
    counts = user_counts_from_hours(hourly_all, size_hours)
    ranked = rank_within_window(counts, k, ascending=ascending)
    participants = participant_counts(counts)
    return (ranked.join(participants, list(WINDOW_COLS))
            .select(*WINDOW_COLS, "rank", "item", "n", "participants"))


def top_mentioned(raw_timed: DataFrame, k: int = 10) -> DataFrame:
    """The k most mentioned accounts per hour."""
    return _ranked(mention_counts(raw_timed), k)


def _ranked(counts: DataFrame, k: int | None) -> DataFrame:
    return (rank_within_window(counts, k)
            .select(*WINDOW_COLS, "rank", "item", "n"))
