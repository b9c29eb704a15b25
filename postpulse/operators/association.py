"""Keywords that stand out in the posts naming a watched word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import keyword_form, resolve_full_text, tokenize
from postpulse.operators.materialize import cut
from postpulse.operators.trends import watch_hits
from postpulse.vocab import STOP_WORDS, WATCHLIST


def keyword_lift(raw: DataFrame, terms: tuple[str, ...] = WATCHLIST, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """How much likelier a keyword is in posts naming a watched word than in all posts.

    Returns (word, item, together, item_posts, lift) for every pair that occurs in one post.
    A post counts once per keyword.  One aggregation counts, next to all posts with a keyword,
    those naming each watched word, so nothing is joined and common words meet no hot key.
    """
    text = F.coalesce(resolve_full_text(), F.lit(""))
    keywords = F.filter(F.array_distinct(F.transform(tokenize("text"), keyword_form)), lambda w: (w != "") & ~w.isin(list(stop_words)))
    # The null item stands for the post itself, whatever words it has.
    posts = (raw.select(text.alias("text")).select(watch_hits("text", terms).alias("named"), keywords.alias("items"))
             .select("named", F.explode(F.concat("items", F.array(F.lit(None).cast("string")))).alias("item")))
    counts = cut(posts.groupBy("item").agg(F.count(F.lit(1)).alias("item_posts"),
                                           *(F.count_if(F.array_contains("named", t)).alias(t) for t in terms)))
    totals = counts.filter(F.col("item").isNull()).first()
    if totals is None:
        totals = {"item_posts": 0} | dict.fromkeys(terms, 0)
    naming = F.create_map(*(F.lit(x) for t in terms for x in (t, totals[t])))
    pairs = (counts.filter(F.col("item").isNotNull()).unpivot(["item", "item_posts"], list(terms), "word", "together")
             .filter((F.col("together") > 0) & (F.translate("item", "'", "") != F.col("word"))))
    lift = (F.col("together") / naming[F.col("word")]) / (F.col("item_posts") / F.lit(totals["item_posts"]))
    return pairs.select("word", "item", "together", "item_posts", lift.alias("lift"))
