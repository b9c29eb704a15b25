"""Report output jobs: labels, CSV and text files, chart trees and the full batch run.

File outputs go to fresh folders under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import corrections
from postpulse.operators import report_views as rv
from postpulse.operators import stored_posts as sp
from postpulse.operators.enrich import timed_posts
from postpulse.operators.materialize import cut
from postpulse.operators.rank import rank_within_window
from postpulse.plans import archive_reports as ar
from postpulse.plans.feed_jobs import _KINDS
from postpulse.plans.sql_fragments import CREATED_TS, HASHTAGS, POSTS, TOKEN
from postpulse.session import fresh_path
from postpulse.sources import feed, report_files
from postpulse.tables import read_table


def ranked_reports(spark: SparkSession, base: str) -> DataFrame:
    """The four ranked reports (k = 10), stacked and tagged."""
    return rv.four_reports(ar.timed(spark, base), 10)


def _wrap(stmt: str) -> str:
    return f"({stmt})"


FOUR_REPORTS_SQL = f"""SELECT 'hashtags' AS report, window_start, window_end, rank, item, n,
       CAST(NULL AS BIGINT) AS participants FROM {_wrap(ar.TOP_HASHTAGS_HOURLY_SQL)}
UNION ALL SELECT 'keywords', window_start, window_end, rank, item, n, NULL FROM {_wrap(ar.TOP_KEYWORDS_HOURLY_SQL)}
UNION ALL SELECT 'watchlist', window_start, window_end, rank, item, n, NULL FROM {_wrap(ar.WATCHLIST_REPORT_HOURLY_SQL)}
UNION ALL SELECT 'users', window_start, window_end, rank, item, n, participants FROM {_wrap(ar.TOP_USERS_12H_SQL)}"""

_CSV_DATE = "strftime(window_start, '%b %d %Y')"
_CSV_TIME = "strftime(window_start, '%H:%M:%S') || '-' || strftime(window_end - INTERVAL 1 SECOND, '%H:%M:%S')"
_HEADING = ("strftime(window_start, '%a %b %d %Y %H:%M:%S') || '-' || "
            "strftime(window_end - INTERVAL 1 SECOND, '%H:%M:%S')")
_LABEL = "CASE WHEN report = 'hashtags' THEN '#' || item ELSE item END"


def window_labels(spark: SparkSession, base: str) -> DataFrame:
    """Heading and CSV labels of every hour and 12-hour window with posts."""
    return rv.window_labels(ar.timed(spark, base))


WINDOW_LABELS_SQL = f"""SELECT kind, window_start, window_end - INTERVAL 1 SECOND AS last_second,
       {_CSV_DATE} AS csv_date, {_CSV_TIME} AS csv_time, {_HEADING} AS heading
FROM (SELECT 'hour' AS kind, window_start, window_end FROM {_wrap(ar.POSTS_PER_HOUR_SQL)}
      UNION ALL SELECT '12h', window_start, window_end FROM {_wrap(ar.POSTS_PER_12H_WINDOW_SQL)})"""


def report_leaf_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display name of every ranked item of the four reports."""
    return rv.leaf_labels(ranked_reports(spark, base))


REPORT_LEAF_LABELS_SQL = f"""SELECT report, window_start, rank, {_LABEL} || '-' || CAST(n AS VARCHAR) AS leaf
FROM ({FOUR_REPORTS_SQL})"""


def ascii_keyword_labels(spark: SparkSession, base: str) -> DataFrame:
    """The hourly keyword report with ASCII-only output labels."""
    ranked = ar.top_keywords_hourly(spark, base)
    return rv.ascii_labels(ranked)


ASCII_KEYWORD_LABELS_SQL = f"""SELECT window_start, rank, item,
       CASE WHEN regexp_matches(item, '[^\\x00-\\x7F]') THEN 'emoji[:)]' ELSE item END AS csv_item,
       CASE WHEN regexp_matches(item, '[^\\x00-\\x7F]') THEN 'emoji :)' ELSE item END AS text_item, n
FROM {_wrap(ar.TOP_KEYWORDS_HOURLY_SQL)}"""


def report_tree(spark: SparkSession, base: str) -> DataFrame:
    """Each report nested for charting: one row per window with its leaves in rank order."""
    return rv.tree_windows(ranked_reports(spark, base))


REPORT_TREE_SQL = f"""SELECT report,
       CASE report WHEN 'hashtags' THEN 'Hashtags' WHEN 'keywords' THEN 'KeywordCount'
                   WHEN 'watchlist' THEN 'WordCount' ELSE 'Users' END AS root,
       window_start, {_CSV_DATE} AS date_label, {_CSV_TIME} AS window_label,
       list(struct_pack(name := {_LABEL} || '-' || CAST(n AS VARCHAR), size := CAST(100 AS BIGINT))
            ORDER BY rank) AS leaves
FROM ({FOUR_REPORTS_SQL}) GROUP BY report, window_start, window_end"""


def report_tree_totals(spark: SparkSession, base: str) -> DataFrame:
    """Leaf sizes summed to window, date and root nodes of each report tree."""
    return rv.tree_totals(ranked_reports(spark, base)).drop("_first")


REPORT_TREE_TOTALS_SQL = f"""WITH r AS (SELECT *, {_CSV_DATE} AS date_label FROM ({FOUR_REPORTS_SQL}))
SELECT report, 'window' AS level, date_label, window_start, CAST(count(*) * 100 AS BIGINT) AS total
FROM r GROUP BY report, date_label, window_start
UNION ALL SELECT report, 'date', date_label, NULL, CAST(count(*) * 100 AS BIGINT) FROM r GROUP BY report, date_label
UNION ALL SELECT report, 'root', NULL, NULL, CAST(count(*) * 100 AS BIGINT) FROM r GROUP BY report"""


def report_tree_order(spark: SparkSession, base: str) -> DataFrame:
    """Position of every non-root node among its siblings, as the charts draw them."""
    return rv.tree_order(ranked_reports(spark, base))


REPORT_TREE_ORDER_SQL = f"""WITH r AS (SELECT *, {_CSV_DATE} AS date_label FROM ({FOUR_REPORTS_SQL})),
d AS (SELECT report, date_label, count(*) * 100 AS total, min(window_start) AS first FROM r GROUP BY 1, 2),
w AS (SELECT report, date_label, window_start, count(*) * 100 AS total FROM r GROUP BY 1, 2, 3)
SELECT report, 'date' AS level, date_label, NULL::TIMESTAMP AS window_start, NULL::BIGINT AS rank,
       CAST(total AS BIGINT) AS total,
       CAST(row_number() OVER (PARTITION BY report ORDER BY CASE WHEN report = 'hashtags' THEN 0 ELSE total END DESC,
                               first) AS BIGINT) AS position FROM d
UNION ALL
SELECT report, 'window', date_label, window_start, NULL, CAST(total AS BIGINT),
       CAST(row_number() OVER (PARTITION BY report, date_label
                               ORDER BY CASE WHEN report = 'hashtags' THEN 0 ELSE total END DESC, window_start) AS BIGINT)
FROM w
UNION ALL
SELECT report, 'leaf', date_label, window_start, rank, CAST(100 AS BIGINT), rank FROM r"""


def write_report_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the four reports as CSV files and return the records written."""
    records = rv.csv_records(ranked_reports(spark, base))
    path = fresh_path(spark, "report-csv")
    records_path = fresh_path(spark, "report-csv-records")
    records.write.parquet(records_path)
    stored = spark.read.parquet(records_path)
    report_files.write_csv_reports(stored, path)
    return stored


def _csv_field(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '[,\"\\r\\n]') THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' "
            f"ELSE {expr} END")


WRITE_REPORT_CSV_SQL = f"""SELECT * FROM (VALUES
  ('hashtags', CAST(0 AS BIGINT), 'date_created,time_created,hashtag,count'),
  ('keywords', 0, 'date_created,time_created,keyword,count'),
  ('watchlist', 0, 'date_created,time_created,word,count'),
  ('users', 0, 'created_date,time_created,username,tweets_posted')) AS h(report, record_no, record)
UNION ALL
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY window_start, rank) AS BIGINT),
       {_csv_field(_CSV_DATE)} || ',' || {_csv_field(_CSV_TIME)} || ',' || {_csv_field(_LABEL)} || ',' || CAST(n AS VARCHAR)
FROM ({FOUR_REPORTS_SQL})"""


def render_text_reports(spark: SparkSession, base: str) -> DataFrame:
    """Render the four text reports, write one file per report, and return the lines."""
    posts = ar.timed(spark, base)
    ranked = cut(rv.four_reports(posts, 10))
    lines = rv.text_lines(ranked, rv.report_windows(posts, ranked))
    lines_path = fresh_path(spark, "report-lines")
    lines.write.parquet(lines_path)
    stored = spark.read.parquet(lines_path)
    report_files.write_text_reports(stored, fresh_path(spark, "report-text"))
    return stored


RENDER_TEXT_REPORTS_SQL = f"""WITH heads AS (
  SELECT r.report, window_start, CAST(0 AS BIGINT) AS rank,
         CASE r.report WHEN 'hashtags' THEN 'Top ten trending hashtags at '
                       WHEN 'keywords' THEN 'Top ten keywords at ' ELSE 'Word occurrences at ' END
         || {_HEADING} AS line
  FROM {_wrap(ar.POSTS_PER_HOUR_SQL)} CROSS JOIN (VALUES ('hashtags'), ('keywords'), ('watchlist')) AS r(report)
  UNION ALL
  SELECT 'users', window_start, 0,
         'Top ten participants of ' || CAST(participants AS VARCHAR) || ' at ' || {_HEADING}
  FROM {_wrap(ar.PARTICIPANTS_12H_SQL)}),
items AS (SELECT report, window_start, rank,
                 CAST(rank AS VARCHAR) || '. ' || {_LABEL} || ' ' || CAST(n AS VARCHAR) AS line
          FROM ({FOUR_REPORTS_SQL})),
a AS (SELECT * FROM heads UNION ALL SELECT * FROM items)
SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY window_start, rank) AS BIGINT) AS line_no, line
FROM a"""


def read_report_csv(spark: SparkSession, base: str) -> DataFrame:
    """Write the report CSVs, then load them back into typed rows."""
    records = rv.csv_records(ranked_reports(spark, base))
    path = fresh_path(spark, "report-csv")
    report_files.write_csv_reports(records, path)
    return report_files.read_result_csv(spark, path)


READ_REPORT_CSV_SQL = f"""SELECT report, {_CSV_DATE} AS csv_date, {_CSV_TIME} AS csv_time, {_LABEL} AS item,
       CAST(n AS BIGINT) AS n, false AS malformed
FROM ({FOUR_REPORTS_SQL})"""


def store_enriched_posts(spark: SparkSession, base: str) -> DataFrame:
    """Write the enriched archive once, partitioned by posting date; return the dated rows."""
    path = fresh_path(spark, "enriched-posts")
    sp.store_posts(ar.archive(spark, base), path)
    sp.stored_rejects(spark, path).write.parquet(fresh_path(spark, "rejected-posts"))
    return sp.stored_posts(spark, path)


STORE_ENRICHED_POSTS_SQL = f"""WITH {POSTS}
SELECT id, created_ts, CAST(created_ts AS DATE) AS created_date, username, full_text, hashtags FROM posts"""


def run_trend_reports(spark: SparkSession, raw: DataFrame, out: str, k: int = 10) -> DataFrame:
    """The whole batch job over a raw post archive, writing everything below ``out``.

    1. one scan enriches every row into ``out/posts`` (partitioned by date);
    2. rows without a readable time go to ``out/rejects``, their count to ``out/summary``;
    3. the four reports are ranked once into ``out/ranked``;
    4. CSV files go to ``out/csv`` and text reports to ``out/text``.

    Returns the stored ranked rows.
    """
    sp.store_posts(raw, f"{out}/posts")
    posts = sp.stored_posts(spark, f"{out}/posts")
    rejects = sp.stored_rejects(spark, f"{out}/posts")
    rejects.write.parquet(f"{out}/rejects")
    (spark.read.parquet(f"{out}/rejects").agg(F.count(F.lit(1)).alias("rejected"))
     .write.parquet(f"{out}/summary"))
    rv.four_reports(posts, k).write.parquet(f"{out}/ranked")
    ranked = spark.read.parquet(f"{out}/ranked")
    report_files.write_csv_reports(rv.csv_records(ranked), f"{out}/csv")
    report_files.write_text_reports(rv.text_lines(ranked, rv.report_windows(posts, ranked)), f"{out}/text")
    return ranked


def trend_reports_batch(spark: SparkSession, base: str) -> DataFrame:
    """Read the archive, enrich it once, and write the four reports as CSV and text."""
    return run_trend_reports(spark, ar.archive(spark, base), fresh_path(spark, "trend-reports"))


TREND_REPORTS_BATCH_SQL = FOUR_REPORTS_SQL


def trend_reports_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """The four reports by wall-clock time and without filters, written as CSV and text.

    For comparing with old results that were made so: offsets are ignored, stop words and
    empty forms count, and the least active authors come first.
    """
    posts, out = ar.timed(spark, base, ignore_offset=True), fresh_path(spark, "unfiltered-reports")
    ranked = cut(rv.four_reports_unfiltered(posts))
    report_files.write_csv_reports(rv.csv_records(ranked, ascii_only=True), f"{out}/csv")
    report_files.write_text_reports(rv.text_lines(ranked, rv.report_windows(posts, ranked), ascii_only=True), f"{out}/text")
    return ranked.select("report", "window_start", "window_end", "rank", "item", "n", "participants", "label")


def _as_coded_sql() -> str:
    """The four statements over posts timed by their wall clock, with hashtags cut at white space."""
    clock = ("CASE WHEN regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ') THEN "
             "try_strptime(substr(created_at, 5, 16) || substr(created_at, 27), '%b %d %H:%M:%S %Y') END")
    pieces = f"flatten(list_transform({HASHTAGS}, lambda t: regexp_extract_all(t, '{TOKEN}')))"
    reports = (FOUR_REPORTS_SQL.replace(ar.TOP_KEYWORDS_HOURLY_SQL, ar.TOP_KEYWORDS_HOURLY_AS_CODED_SQL)
               .replace(ar.TOP_USERS_12H_SQL, ar.LEAST_ACTIVE_USERS_12H_SQL)
               .replace(CREATED_TS, clock).replace(HASHTAGS, pieces))
    return f"""SELECT *, CASE WHEN report = 'hashtags' THEN '#' || item
                   WHEN report = 'keywords' AND regexp_matches(item, '[^\x00-\x7F]') THEN 'emoji[:)]'
                   ELSE item END AS label FROM ({reports})"""


TREND_REPORTS_AS_CODED_SQL = _as_coded_sql()


def report_corrections_after_feed(spark: SparkSession, base: str) -> DataFrame:
    """What changes in the published reports once the feed's posts join the archive.

    The batch job publishes the reports and stores the enriched posts by date.  Of these, only
    the dates around the feed's posts are read again.
    """
    out = fresh_path(spark, "published-reports")
    published = run_trend_reports(spark, ar.archive(spark, base), out)
    lines = read_table(spark, base, "feed_lines")
    added = cut(timed_posts(feed.feed_posts(lines)))
    return corrections.report_corrections(published, sp.stored_posts(spark, f"{out}/posts"), added)


_FEED_FIELDS = ('{"created_at": "VARCHAR", "text": "VARCHAR", "extended_tweet": {"full_text": "VARCHAR"}, '
                '"entities": {"hashtags": [{"text": "VARCHAR"}]}, "user": {"screen_name": "VARCHAR"}, '
                '"retweeted_status": {"truncated": "BOOLEAN", "text": "VARCHAR", "extended_tweet": {"full_text": "VARCHAR"}}, '
                '"quoted_status": {"truncated": "BOOLEAN", "text": "VARCHAR", "extended_tweet": {"full_text": "VARCHAR"}}}')
_LONG_TEXT = "struct_pack(full_text := {0}.extended_tweet.full_text)"
_NESTED = ("CASE WHEN {0} IS NOT NULL THEN struct_pack(truncated := {0}.truncated, text := {0}.text, extended_tweet := " + _LONG_TEXT + ") END AS {0}")

REPORT_CORRECTIONS_AFTER_FEED_SQL = f"""WITH {_KINDS},
old AS ({FOUR_REPORTS_SQL}),
both_tables AS (
  SELECT created_at, text, struct_pack(full_text := extended_tweet.full_text) AS extended_tweet,
         struct_pack(hashtags := list_transform(entities.hashtags, lambda h: struct_pack(text := h.text))) AS entities,
         struct_pack(screen_name := "user".screen_name) AS "user", {_NESTED.format('retweeted_status')}, {_NESTED.format('quoted_status')}
  FROM tweets
  UNION ALL BY NAME SELECT j.* FROM (SELECT json_transform(line, '{_FEED_FIELDS}') AS j FROM kinds WHERE kind = 'post')),
new AS ({FOUR_REPORTS_SQL.replace('FROM tweets', 'FROM (SELECT 0 AS id, * FROM both_tables)')})
SELECT report, window_start, item, old.rank AS old_rank, old.n AS old_n, new.rank AS new_rank, new.n AS new_n
FROM old FULL JOIN new USING (report, window_start, item)
WHERE old.rank IS DISTINCT FROM new.rank OR old.n IS DISTINCT FROM new.n"""


def chart_trees(ranked: DataFrame) -> DataFrame:
    """Chart trees, one row per report and date, with totals and sibling positions.

    Each row nests the date's windows (ordered as drawn) and their leaves;
    ``tree_json`` is the same node as JSON, ready for the charts.
    """
    windows = rv.tree_windows(ranked)
    order = rv.tree_order(ranked)
    win_pos = order.filter(F.col("level") == "window").select(
        "report", "window_start", F.col("total").alias("w_total"), F.col("position").alias("w_pos"))
    date_pos = order.filter(F.col("level") == "date").select(
        "report", "date_label", F.col("total").alias("total"), F.col("position").alias("position"))
    node = F.struct(F.col("w_pos").alias("position"), F.col("window_label").alias("name"),
                    "window_start", F.col("w_total").alias("total"), F.col("leaves").alias("children"))
    per_date = (windows.join(win_pos, ["report", "window_start"])
                .groupBy("report", "root", "date_label").agg(F.array_sort(F.collect_list(node)).alias("children")))
    out = per_date.join(date_pos, ["report", "date_label"])
    tree = F.struct(F.col("date_label").alias("name"), "total",
                    F.transform("children", lambda c: F.struct(c["name"].alias("name"), c["total"].alias("total"),
                                                               c["children"].alias("children"))).alias("children"))
    return out.select("report", "root", "date_label", "total", "position", "children",
                      F.to_json(tree).alias("tree_json"))


def ranked_from_csv(rows: DataFrame) -> DataFrame:
    """Typed report rows from the CSVs, with window bounds rebuilt and ranks recomputed.

    The files hold no rank, so rows are ranked again per window by count,
    then item; the window end follows from the time range, across midnight too.
    """
    ok = rows.filter(~F.col("malformed"))
    start = F.try_to_timestamp(F.concat_ws(" ", "csv_date", F.substring("csv_time", 1, 8)),
                               F.lit("MMM dd yyyy HH:mm:ss"))

    def secs(hms):
        return (F.substring(hms, 1, 2).cast("int") * 3600 + F.substring(hms, 4, 2).cast("int") * 60
                + F.substring(hms, 7, 2).cast("int"))

    span = F.pmod(secs(F.substring("csv_time", 10, 8)) - secs(F.substring("csv_time", 1, 8)), F.lit(86400)) + 1
    item = F.when((F.col("report") == "hashtags") & F.col("item").startswith("#"),
                  F.substring("item", F.lit(2), F.length("item"))).otherwise(F.col("item"))
    typed = ok.select("report", start.alias("window_start"),
                      (start + F.make_dt_interval(secs=span)).alias("window_end"), item.alias("item"), "n")
    return rank_within_window(typed, None, partition=("report", "window_start"))


def report_charts_build(spark: SparkSession, base: str) -> DataFrame:
    """The chart data job: result CSVs in, ordered date/window/item trees out."""
    records = rv.csv_records(ranked_reports(spark, base))
    path = fresh_path(spark, "report-csv")
    report_files.write_csv_reports(records, path)
    ranked = ranked_from_csv(report_files.read_result_csv(spark, path))
    return chart_trees(ranked)

