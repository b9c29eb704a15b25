"""The four reports as one table, and the labels, lines and trees built from it.

``four_reports`` tags the hashtag, keyword, watchlist and user reports and
stacks them; every later view (labels, CSV records, text lines, chart trees)
works on that table, whose size is bounded by windows times k.  Line and
record numbers come from per-window offsets: the rows per window are counted
(one row per window), turned into a running offset, and joined back, so no
step orders a whole report in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.text import ascii_label, item_label, tokenize
from postpulse.functions.time import (inclusive_end, window_csv_date, window_csv_time,
                                      window_heading)
from postpulse.operators import trends, windows
from postpulse.operators.materialize import cut
from postpulse.operators.rank import rank_within_window

REPORTS = ("hashtags", "keywords", "watchlist", "users")
ROOTS = {"hashtags": "Hashtags", "keywords": "KeywordCount", "watchlist": "WordCount", "users": "Users"}
CSV_HEADERS = {
    "hashtags": "date_created,time_created,hashtag,count",
    "keywords": "date_created,time_created,keyword,count",
    "watchlist": "date_created,time_created,word,count",
    "users": "created_date,time_created,username,tweets_posted",
}
HEADINGS = {
    "hashtags": "Top ten trending hashtags at ",
    "keywords": "Top ten keywords at ",
    "watchlist": "Word occurrences at ",
}
LEAF_SIZE = 100
RANKED_COLS = ("report", "window_start", "window_end", "rank", "item", "n", "participants")


def _tagged(df: DataFrame, report: str) -> DataFrame:
    if "participants" not in df.columns:
        df = df.withColumn("participants", F.lit(None).cast("bigint"))
    return df.withColumn("report", F.lit(report)).select(*RANKED_COLS)


def hourly_reports(posts: DataFrame, k: int = 10) -> DataFrame:
    """The hashtag, keyword and watchlist reports, stacked and tagged by ``report``.

    The posts are tokenized once: the per-hour vocabulary is materialised in
    the shared checkpoint folder and both the keyword and the watchlist
    report are read off it.
    """
    def ranked(counts: DataFrame) -> DataFrame:
        return rank_within_window(counts, k).select("window_start", "window_end", "rank", "item", "n")

    vocab = cut(trends.vocabulary_counts(posts))
    hours = windows.posts_per_hour(posts).select("window_start", "window_end")
    return (_tagged(trends.top_hashtags(posts, k), "hashtags")
            .unionByName(_tagged(ranked(trends.keywords_from_vocabulary(vocab)), "keywords"))
            .unionByName(_tagged(ranked(trends.watchlist_from_vocabulary(vocab, hours)), "watchlist")))


def four_reports(posts: DataFrame, k: int = 10) -> DataFrame:
    """The four ranked reports stacked and tagged by ``report``.

    ``participants`` is set for the user report and null for the others.
    """
    return hourly_reports(posts, k).unionByName(_tagged(trends.top_users(posts, k), "users"))


def four_reports_unfiltered(posts: DataFrame, k: int = 10) -> DataFrame:
    """The four reports without the word and order rules that the others apply, with display labels.

    Hashtags holding white space count piece by piece.  Stop words stay, with a count of 1 per
    hour, and so does the empty form.  Authors with the fewest posts come first.  ``label``
    is the item as the CSV shows it: ``#`` before a hashtag, and a placeholder for keywords
    beyond ASCII; it is set after ranking.
    """
    pieces = posts.withColumn("hashtags", F.flatten(F.transform("hashtags", tokenize)))
    ranked = (_tagged(trends.top_hashtags(pieces, k), "hashtags")
              .unionByName(_tagged(trends.top_keywords(posts, k, unfiltered=True), "keywords"))
              .unionByName(_tagged(trends.watchlist_report(posts, k=k), "watchlist"))
              .unionByName(_tagged(trends.top_users(posts, k, ascending=True), "users")))
    label = (F.when(F.col("report") == "hashtags", F.concat(F.lit("#"), F.col("item")))
             .when(F.col("report") == "keywords", ascii_label("item", "emoji[:)]")).otherwise(F.col("item")))
    return ranked.withColumn("label", label)


def report_windows(posts: DataFrame, ranked: DataFrame | None = None) -> DataFrame:
    """Every window that gets a heading: report, window_start, window_end, participants.

    Hourly reports head every hour with posts; the user report heads every
    12-hour window with an authored post.  Each such window has at least one
    ranked author, so when the ranked reports are at hand its windows and
    participant counts are read from them instead of counted again.
    """
    hours = windows.posts_per_hour(posts).select("window_start", "window_end")
    hourly = [hours.select(F.lit(r).alias("report"), "window_start", "window_end",
                           F.lit(None).cast("bigint").alias("participants"))
              for r in ("hashtags", "keywords", "watchlist")]
    if ranked is not None:
        users = (ranked.filter(F.col("report") == "users")
                 .select("report", "window_start", "window_end", "participants").distinct())
    else:
        users = trends.participant_counts(trends.user_counts(posts, 12)).select(
            F.lit("users").alias("report"), "window_start", "window_end", "participants")
    out = hourly[0]
    for df in hourly[1:] + [users]:
        out = out.unionByName(df)
    return out


def window_labels(posts: DataFrame) -> DataFrame:
    """Labels of every hour with posts and every 12-hour window with posts."""
    hours = windows.posts_per_hour(posts).select(F.lit("hour").alias("kind"), "window_start", "window_end")
    halves = windows.posts_per_sliding_window(posts, 12).select(
        F.lit("12h").alias("kind"), "window_start", "window_end")
    both = hours.unionByName(halves)
    return both.select("kind", "window_start", inclusive_end("window_end").alias("last_second"),
                       window_csv_date("window_start").alias("csv_date"),
                       window_csv_time("window_start", "window_end").alias("csv_time"),
                       window_heading("window_start", "window_end").alias("heading"))


def leaf_name(report: Column | str = "report") -> Column:
    r = F.col(report) if isinstance(report, str) else report
    return F.when(r == "hashtags", item_label("item", "n", hashtag=True)).otherwise(item_label("item", "n"))


def leaf_labels(ranked: DataFrame) -> DataFrame:
    """Display name of every ranked item: ``#Flu-12``, ``flu-40``, ``measles-0``."""
    return ranked.select("report", "window_start", "rank", leaf_name().alias("leaf"))


def ascii_labels(ranked: DataFrame, csv_placeholder: str = "emoji[:)]",
                 text_placeholder: str = "emoji :)") -> DataFrame:
    """Ranked keywords with ASCII-only output labels; rows are never merged."""
    return ranked.select("window_start", "rank", "item",
                         ascii_label("item", csv_placeholder).alias("csv_item"),
                         ascii_label("item", text_placeholder).alias("text_item"), "n")


def _numbered(rows: DataFrame, slot: str, number: str, first: int) -> DataFrame:
    """Number rows report by report in window then ``slot`` order, starting at ``first``.

    Each window's row count becomes a running offset over the windows of its
    report (one row per window), which is joined back to the rows.
    """
    per_window = rows.groupBy("report", "window_start").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("report").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_window.withColumn("_offset", F.coalesce(F.sum("_rows").over(w), F.lit(0)))
    within = Window.partitionBy("report", "window_start").orderBy(slot)
    return (rows.withColumn("_pos", F.row_number().over(within))
            .join(offsets.select("report", "window_start", "_offset"), ["report", "window_start"])
            .withColumn(number, (F.col("_offset") + F.col("_pos") - 1 + first).cast("bigint"))
            .drop("_offset", "_pos"))


def csv_field(c: Column) -> Column:
    """A CSV field: quoted, with inner quotes doubled, when it holds , " CR or LF."""
    return (F.when(c.rlike('[,"\\r\\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))
            .otherwise(c))


def csv_records(ranked: DataFrame, ascii_only: bool = False) -> DataFrame:
    """The CSV records of the four reports: report, record_no (0 is the header), record."""
    item = F.when(F.col("report") == "hashtags", F.concat(F.lit("#"), F.col("item"))).otherwise(F.col("item"))
    if ascii_only:
        item = F.when(F.col("report") == "keywords", ascii_label("item", "emoji[:)]")).otherwise(item)
    data = ranked.select(
        "report", "window_start", "rank",
        F.concat_ws(",", csv_field(window_csv_date("window_start")),
                    csv_field(window_csv_time("window_start", "window_end")),
                    csv_field(item), F.col("n").cast("string")).alias("record"))
    numbered = _numbered(data, "rank", "record_no", 1).select("report", "record_no", "record")
    headers = ranked.sparkSession.createDataFrame(
        [(r, 0, CSV_HEADERS[r]) for r in REPORTS], "report string, record_no bigint, record string")
    return headers.unionByName(numbered)


def text_lines(ranked: DataFrame, headed: DataFrame, ascii_only: bool = False) -> DataFrame:
    """The text report lines: a heading per headed window, then ``r. item n`` lines."""
    label = window_heading("window_start", "window_end")
    heading = (F.when(F.col("report") == "users",
                      F.concat(F.lit("Top ten participants of "), F.col("participants").cast("string"),
                               F.lit(" at "), label))
               .otherwise(F.concat(F.element_at(F.create_map(*[x for r, h in HEADINGS.items()
                                                                for x in (F.lit(r), F.lit(h))]),
                                                F.col("report")), label)))
    heads = headed.select("report", "window_start", F.lit(0).cast("bigint").alias("rank"),
                          heading.alias("line"))
    item = F.when(F.col("report") == "hashtags", F.concat(F.lit("#"), F.col("item"))).otherwise(F.col("item"))
    if ascii_only:
        item = F.when(F.col("report") == "keywords", ascii_label("item", "emoji :)")).otherwise(item)
    items = ranked.select("report", "window_start", "rank",
                          F.concat(F.col("rank").cast("string"), F.lit(". "), item, F.lit(" "),
                                   F.col("n").cast("string")).alias("line"))
    return _numbered(heads.unionByName(items), "rank", "line_no", 1).select("report", "line_no", "line")


def _size(leaf_size: int | str) -> Column:
    """A leaf's size: a constant (the charts use 100) or a column such as ``n``."""
    if isinstance(leaf_size, str):
        return F.col(leaf_size).cast("bigint")
    return F.lit(leaf_size).cast("bigint")


def tree_windows(ranked: DataFrame, leaf_size: int | str = LEAF_SIZE) -> DataFrame:
    """One row per report and window with ranked rows; leaves in rank order.

    Leaves are gathered per window, at most k of them, so the collect is
    bounded by k whatever the data size.
    """
    leaf = F.struct(F.col("rank").alias("rank"), leaf_name().alias("name"), _size(leaf_size).alias("size"))
    grouped = ranked.groupBy("report", "window_start", "window_end").agg(
        F.array_sort(F.collect_list(leaf)).alias("_leaves"))
    root = F.element_at(F.create_map(*[x for r, n in ROOTS.items() for x in (F.lit(r), F.lit(n))]),
                        F.col("report"))
    return grouped.select(
        "report", root.alias("root"), "window_start",
        window_csv_date("window_start").alias("date_label"),
        window_csv_time("window_start", "window_end").alias("window_label"),
        F.transform("_leaves", lambda x: F.struct(x["name"].alias("name"), x["size"].alias("size")))
        .alias("leaves"))


def tree_totals(ranked: DataFrame, leaf_size: int | str = LEAF_SIZE) -> DataFrame:
    """Leaf sizes summed up to window, date and root nodes (a rollup)."""
    labelled = ranked.withColumn("date_label", window_csv_date("window_start"))
    rolled = (labelled.rollup("report", "date_label", "window_start")
              .agg(F.sum(_size(leaf_size)).cast("bigint").alias("total"),
                   F.grouping_id().alias("_gid"),
                   F.min("window_start").alias("_first")))
    level = (F.when(F.col("_gid") == 0, F.lit("window")).when(F.col("_gid") == 1, F.lit("date"))
             .when(F.col("_gid") == 3, F.lit("root")))
    return (rolled.withColumn("level", level).filter(F.col("level").isNotNull())
            .select("report", "level", "date_label", "window_start", "total", "_first"))


def tree_order(ranked: DataFrame, leaf_size: int | str = LEAF_SIZE) -> DataFrame:
    """Position of every non-root node among its siblings, as the charts draw them.

    Dates and windows go by descending total, then time; the hashtag chart
    is drawn unsorted, so its nodes go by time alone.  Leaves go by rank.
    """
    totals = tree_totals(ranked, leaf_size)
    by_total = F.when(F.col("report") == "hashtags", F.lit(0)).otherwise(F.col("total"))
    dates = totals.filter(F.col("level") == "date").withColumn(
        "position", F.row_number().over(Window.partitionBy("report").orderBy(by_total.desc(), "_first")))
    wins = totals.filter(F.col("level") == "window").withColumn(
        "position", F.row_number().over(
            Window.partitionBy("report", "date_label").orderBy(by_total.desc(), "window_start")))
    nodes = dates.unionByName(wins).select("report", "level", "date_label", "window_start",
                                           F.lit(None).cast("bigint").alias("rank"), "total",
                                           F.col("position").cast("bigint").alias("position"))
    leaves = ranked.select("report", F.lit("leaf").alias("level"),
                           window_csv_date("window_start").alias("date_label"), "window_start", "rank",
                           _size(leaf_size).alias("total"),
                           F.col("rank").alias("position"))
    return nodes.unionByName(leaves)
