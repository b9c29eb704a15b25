"""Text expressions: resolved text, tokens, normalised forms and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.vocab import TRACKED_TERMS

# A token is a run of characters that Python's str.split() does not treat as
# white space: tab to carriage return, the four separators 0x1C-0x1F, space,
# next line, no-break space, ogham space, the en quad to hair space range,
# line and paragraph separators, narrow and medium spaces, ideographic space.
# The zero-width space is not white space and stays inside tokens.
TOKEN_PATTERN = (r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

# The white space itself: the same characters, as a run to split on.
WHITESPACE_RUN = TOKEN_PATTERN.replace("[^", "[", 1)

# Characters removed from a lower-cased token to give its keyword form.
KEYWORD_STRIP = '!.?"'
# Watch forms also lose the apostrophe.
WATCH_STRIP = KEYWORD_STRIP + "'"

# What is not part of a word: anything but a letter, a digit or an underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _long_form_present(nested: Column) -> Column:
    # A null truncated flag counts as false; a missing long form as not truncated.
    return (F.coalesce(nested["truncated"], F.lit(False))
            & nested["extended_tweet"]["full_text"].isNotNull())


def resolve_full_text(retweeted: Column | str = "retweeted_status",
                      quoted: Column | str = "quoted_status",
                      text: Column | str = "text",
                      extended: Column | str = "extended_tweet") -> Column:
    """The text a post contributes to the reports; the first matching rule wins.

    1. a repost with a long form: the original's long form;
    2. a repost: the original's text;
    3. a quote with a long form: own text, ``:``, the quoted long form (no space);
    4. a quote: the quoted text (the author's own words are lost);
    5. no own long form: the own text;
    6. otherwise the own long form.
    """
    rt, qt, tx, ext = _col(retweeted), _col(quoted), _col(text), _col(extended)
    return (F.when(rt.isNotNull(),
                   F.when(_long_form_present(rt), rt["extended_tweet"]["full_text"])
                   .otherwise(rt["text"]))
            .when(qt.isNotNull(),
                  F.when(_long_form_present(qt),
                         F.concat(tx, F.lit(":"), qt["extended_tweet"]["full_text"]))
                  .otherwise(qt["text"]))
            .when(ext["full_text"].isNull(), tx)
            .otherwise(ext["full_text"]))


def tokenize(c: Column | str) -> Column:
    """Split on runs of white space as Python's ``str.split()``; no empty tokens.

    Splitting and dropping the empty strings left by leading or trailing
    white space gives the same tokens as extracting ``TOKEN_PATTERN`` runs,
    at about a third of the cost.
    """
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN), "")


def keyword_form(token: Column | str) -> Column:
    """Lower-case (full Unicode), then delete every ``! . ? "``."""
    return F.translate(F.lower(_col(token)), KEYWORD_STRIP, "")


def watch_form(token: Column | str) -> Column:
    """As ``keyword_form``, and also delete ``'``."""
    return F.translate(F.lower(_col(token)), WATCH_STRIP, "")


def tracked_pattern(terms: tuple[str, ...] = TRACKED_TERMS) -> str:
    """Case-insensitive pattern for any term standing as a whole word."""
    alternation = "|".join(sorted(terms, key=lambda t: (-len(t), t)))
    return rf"(?i)(?<!{_WORD_CHAR})({alternation})(?!{_WORD_CHAR})"


def tracked_terms_in(*texts: Column | str, terms: tuple[str, ...] = TRACKED_TERMS) -> Column:
    """Sorted, distinct, lower-case tracked terms found in any of ``texts``."""
    pattern = F.lit(tracked_pattern(terms))
    found = [F.coalesce(F.regexp_extract_all(_col(t), pattern, 1), F.array().cast("array<string>"))
             for t in texts]
    merged = found[0] if len(found) == 1 else F.flatten(F.array(*found))
    return F.array_sort(F.array_distinct(F.transform(merged, lambda x: F.lower(x))))


def mentions_tracked(*texts: Column | str, terms: tuple[str, ...] = TRACKED_TERMS) -> Column:
    """True when any of ``texts`` holds a tracked term as a whole word."""
    pattern = tracked_pattern(terms)
    hits = [F.coalesce(_col(t).rlike(pattern), F.lit(False)) for t in texts]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def ascii_label(c: Column | str, placeholder: str) -> Column:
    """Replace a label holding any character above U+007F by ``placeholder``."""
    c = _col(c)
    return F.when(c.rlike(r"[^\x{00}-\x{7F}]"), F.lit(placeholder)).otherwise(c)


def item_label(item: Column | str, n: Column | str, hashtag: bool = False) -> Column:
    """Leaf name ``label-n``, with ``#`` before hashtags: ``#Flu-12``, ``flu-40``."""
    label = F.concat(F.lit("#"), _col(item)) if hashtag else _col(item)
    return F.concat(label, F.lit("-"), _col(n).cast("string"))
