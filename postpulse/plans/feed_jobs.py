"""Jobs over the landed feed, the collector sessions and archive maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import floor_hour, parse_created_at
from postpulse.operators import maintenance, sessions, sketches, trends
from postpulse.operators.enrich import enrich_posts
from postpulse.operators.materialize import cut
from postpulse.plans.archive_reports import archive
from postpulse.plans.sql_fragments import CREATED_TS
from postpulse.session import fresh_path, use_utc
from postpulse.sources import feed
from postpulse.tables import read_table


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The landed feed lines, spread over all cores if their files split too little."""
    return read_table(use_utc(spark), base, "feed_lines")


def collector_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The collector runs."""
    return read_table(use_utc(spark), base, "collector_sessions")


# SQL: the kind of a landed line, as the feed source classifies it.
LINE_KIND = """CASE
  WHEN json_valid(line) AND json_type(line) = 'OBJECT'
       AND json_type(line, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(line, '$.text') = 'VARCHAR'
    THEN 'post'
  WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_exists(line, '$.limit') THEN 'limit'
  WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND json_exists(line, '$.delete') THEN 'delete'
  ELSE 'other' END"""

_KINDS = f"kinds AS (SELECT *, {LINE_KIND} AS kind FROM feed_lines)"

_POST_LINES = f"""{_KINDS},
post_lines AS (SELECT seq, received_at, line, CAST(json_extract(line, '$.id') AS BIGINT) AS id,
                      json_extract_string(line, '$.created_at') AS created_at
               FROM kinds WHERE kind = 'post')"""


def parse_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Post lines as typed rows; other lines go to a quarantine table with a reason."""
    lines = feed_lines(spark, base)
    feed.quarantined_lines(lines).write.parquet(fresh_path(spark, "quarantine"))
    return feed.post_rows(feed.feed_posts(lines))


PARSE_FEED_LINES_SQL = f"""WITH {_KINDS}
SELECT seq, CAST(json_extract(line, '$.id') AS BIGINT) AS id,
       json_extract_string(line, '$.created_at') AS created_at,
       json_extract_string(line, '$.text') AS text,
       json_extract_string(line, '$.user.screen_name') AS username,
       coalesce(list_filter(json_extract_string(line, '$.entities.hashtags[*].text'),
                            lambda x: x IS NOT NULL), []) AS hashtags,
       CAST(json_extract(line, '$.retweeted_status.id') AS BIGINT) AS retweeted_id,
       CAST(json_extract(line, '$.quoted_status.id') AS BIGINT) AS quoted_id
FROM kinds WHERE kind = 'post'"""


def feed_line_kinds_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Landed lines per hour of arrival and kind."""
    classified = feed.classify_lines(feed_lines(spark, base))
    return (classified.groupBy(floor_hour("received_at").alias("hour_start"), "kind")
            .agg(F.count(F.lit(1)).alias("lines")))


FEED_LINE_KINDS_HOURLY_SQL = f"""WITH {_KINDS}
SELECT date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, kind,
       CAST(count(*) AS BIGINT) AS lines
FROM kinds GROUP BY 1, 2"""


def post_lags(lines: DataFrame) -> DataFrame:
    """Time of posting and whole seconds until arrival of every post line: (created_ts, lag)."""
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("created_ts")) / F.lit(1_000_000))
    return (feed.feed_posts(lines).withColumn("created_ts", parse_created_at("created_at"))
            .filter(F.col("created_ts").isNotNull()).select("created_ts", lag.cast("bigint").alias("lag")))


def feed_arrival_lag(spark: SparkSession, base: str) -> DataFrame:
    """How late feed posts land, per hour of creation."""
    return (post_lags(feed_lines(spark, base))
            .groupBy(floor_hour("created_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(F.col("lag") > 3600).alias("late"),
                 F.max("lag").alias("max_lag")))


FEED_ARRIVAL_LAG_SQL = f"""WITH {_POST_LINES},
t AS (SELECT received_at AT TIME ZONE 'UTC' AS received, {CREATED_TS} AS created_ts FROM post_lines),
l AS (SELECT created_ts, CAST(floor((epoch_us(received) - epoch_us(created_ts)) / 1000000) AS BIGINT) AS lag
      FROM t WHERE created_ts IS NOT NULL)
SELECT date_trunc('hour', created_ts) AS hour_start, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late, max(lag) AS max_lag
FROM l GROUP BY 1"""


def arrival_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Quantiles of the arrival lag per hour, per day and overall, from stored hourly summaries."""
    return sketches.lag_quantiles(cut(sketches.lag_summaries(post_lags(feed_lines(spark, base)))))


def collector_downtime(spark: SparkSession, base: str) -> DataFrame:
    """Gaps between consecutive collector sessions of each host."""
    return sessions.downtime(collector_sessions(spark, base))


COLLECTOR_DOWNTIME_SQL = """WITH s AS (
  SELECT host, session_id, ended_at AT TIME ZONE 'UTC' AS gap_start,
         lead(started_at) OVER (PARTITION BY host ORDER BY started_at, session_id) AT TIME ZONE 'UTC' AS gap_end
  FROM collector_sessions)
SELECT host, session_id, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS seconds
FROM s WHERE gap_start IS NOT NULL AND gap_end IS NOT NULL"""


def collection_coverage_hourly(spark: SparkSession, base: str) -> DataFrame:
    """How much of each hour every collector host ran, and what it landed."""
    return sessions.coverage_per_hour(feed.classify_lines(feed_lines(spark, base)), collector_sessions(spark, base))


COLLECTION_COVERAGE_HOURLY_SQL = f"""WITH {_KINDS},
newest AS (SELECT max(received_at) AT TIME ZONE 'UTC' AS t FROM feed_lines),
s AS (SELECT host, first_seq, last_seq, started_at AT TIME ZONE 'UTC' AS a,
             least(coalesce(ended_at AT TIME ZONE 'UTC', t), t) AS b FROM collector_sessions, newest),
hours AS (SELECT host, unnest(generate_series(date_trunc('hour', min(a)), (SELECT date_trunc('hour', t) FROM newest),
                                              INTERVAL 1 HOUR)) AS hour_start FROM s GROUP BY host),
parts AS (SELECT h.host, hour_start, greatest(a, hour_start) AS x, least(b, hour_start + INTERVAL 1 HOUR) AS y
          FROM hours h JOIN s ON s.host = h.host AND a < hour_start + INTERVAL 1 HOUR AND b > hour_start),
reached AS (SELECT *, max(y) OVER (PARTITION BY host, hour_start ORDER BY x, y
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS z FROM parts),
run AS (SELECT host, hour_start, sum(greatest(epoch_us(y) - epoch_us(greatest(x, coalesce(z, x))), 0)) / 1000000 AS secs
        FROM reached GROUP BY host, hour_start),
landed AS (SELECT host, date_trunc('hour', received_at AT TIME ZONE 'UTC') AS hour_start, count(DISTINCT seq) AS lines,
                  count(DISTINCT seq) FILTER (WHERE kind = 'post') AS posts,
                  count(DISTINCT seq) FILTER (WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT'
                                              AND json_exists(line, '$.limit') ELSE false END) AS limits
           FROM kinds JOIN s ON seq BETWEEN first_seq AND last_seq GROUP BY 1, 2)
SELECT host, hour_start, CAST(coalesce(secs, 0) AS DOUBLE) AS running_seconds, CAST(coalesce(lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(posts, 0) AS BIGINT) AS posts, CAST(coalesce(limits, 0) AS BIGINT) AS limit_notices
FROM hours LEFT JOIN run USING (host, hour_start) LEFT JOIN landed USING (host, hour_start)"""


def limit_notices_by_session(spark: SparkSession, base: str) -> DataFrame:
    """Rate-limit notices per collector session and the largest count they report."""
    notices = feed.limit_notices(feed_lines(spark, base))
    return sessions.limit_notices_per_session(notices, collector_sessions(spark, base))


LIMIT_NOTICES_BY_SESSION_SQL = f"""WITH {_KINDS},
n AS (SELECT seq, CAST(json_extract(line, '$.limit.track') AS BIGINT) AS track FROM kinds WHERE kind = 'limit')
SELECT s.session_id, s.host, CAST(count(n.seq) AS BIGINT) AS notices, max(n.track) AS max_track
FROM collector_sessions s LEFT JOIN n ON n.seq BETWEEN s.first_seq AND s.last_seq
GROUP BY s.session_id, s.host"""


def session_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines, post lines and resent post lines written by each collector session."""
    classified = feed.classify_lines(feed_lines(spark, base))
    return sessions.line_counts_per_session(classified, collector_sessions(spark, base))


SESSION_LINE_COUNTS_SQL = f"""WITH {_KINDS},
p AS (SELECT seq, line FROM kinds WHERE kind = 'post'),
f AS (SELECT line, min(seq) AS first_seq FROM p GROUP BY line),
marked AS (SELECT k.seq, k.kind = 'post' AS is_post, (k.kind = 'post' AND k.seq > f.first_seq) AS resent
           FROM kinds k LEFT JOIN f ON k.kind = 'post' AND f.line = k.line)
SELECT s.session_id, CAST(count(m.seq) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE m.is_post) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE m.resent) AS BIGINT) AS resent
FROM collector_sessions s LEFT JOIN marked m ON m.seq BETWEEN s.first_seq AND s.last_seq
GROUP BY s.session_id"""


def apply_delete_notices(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite the archive without posts named by delete notices; return the kept ids.

    The purged ids are recorded with the seq of the notice that named them.
    """
    notices = feed.delete_notices(feed_lines(spark, base))
    kept, purged = maintenance.purge_deleted(archive(spark, base), notices)
    kept_path, purged_path = fresh_path(spark, "archive-purged"), fresh_path(spark, "purged-ids")
    kept.write.parquet(kept_path)
    purged.write.parquet(purged_path)
    return spark.read.parquet(kept_path).select("id")


APPLY_DELETE_NOTICES_SQL = f"""WITH {_KINDS},
d AS (SELECT DISTINCT CAST(json_extract(line, '$.delete.status.id') AS BIGINT) AS id
      FROM kinds WHERE kind = 'delete' AND json_type(line, '$.delete.status.id') IN ('BIGINT', 'UBIGINT'))
SELECT id FROM tweets WHERE id NOT IN (SELECT id FROM d WHERE id IS NOT NULL)"""


def upsert_posts_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Merge the feed's posts into the archive keyed by id; merging them again would change nothing."""
    posts = feed.feed_posts(feed_lines(spark, base))
    return cut(maintenance.upsert_posts(maintenance.keyed_archive(archive(spark, base)), posts))


UPSERT_POSTS_BY_ID_SQL = f"""WITH {_POST_LINES},
a AS (SELECT id, 'archive' AS source, max(created_at) AS created_at, max("user".screen_name) AS username
      FROM tweets GROUP BY id),
f AS (SELECT id, arg_max(created_at, seq) AS created_at,
             arg_max(json_extract_string(line, '$.user.screen_name'), seq) AS username
      FROM post_lines GROUP BY id)
SELECT * FROM a
UNION ALL
SELECT id, 'feed' AS source, created_at, username FROM f WHERE id NOT IN (SELECT id FROM a)"""


def _hashtag_hour_counts(posts: DataFrame) -> DataFrame:
    timed = enrich_posts(posts).filter(F.col("created_ts").isNotNull())
    return trends.hashtag_counts(timed).select("window_start", "item", "n")


def _append_counts(counts: DataFrame, path: str, fold: int) -> None:
    """Write one fold's partial counts by day; repeating the fold replaces them."""
    (counts.withColumn("day", F.to_date("window_start")).hint("rebalance", "day")
     .write.partitionBy("day").mode("overwrite").parquet(f"{path}/fold={fold}"))


def merge_hourly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Fold the feed's post lines into stored hourly hashtag counts of the archive.

    Only the feed's own counts and the ranges of its seqs are added to what is stored, so
    the cost follows the new lines, and folding the same lines in again adds nothing.
    """
    counts_path, applied_path = fresh_path(spark, "hourly-tag-counts"), fresh_path(spark, "applied-seqs")
    _append_counts(_hashtag_hour_counts(archive(spark, base)), counts_path, 0)
    applied = spark.createDataFrame([], maintenance.SEQ_RANGES)
    delta, ranges = maintenance.fold_counts(applied, feed.feed_posts(feed_lines(spark, base)), _hashtag_hour_counts)
    _append_counts(delta, counts_path, 1)
    ranges.write.parquet(f"{applied_path}/fold=1")
    stored = spark.read.schema("window_start timestamp, item string, n bigint, fold int, day date").parquet(counts_path)
    return stored.groupBy("window_start", "item").agg(F.sum("n").cast("bigint").alias("n"))


MERGE_HOURLY_COUNTS_SQL = f"""WITH {_POST_LINES},
tags AS (
  SELECT {CREATED_TS} AS created_ts, unnest(coalesce(list_filter(list_transform(entities.hashtags, lambda h: h.text),
                                                             lambda x: x IS NOT NULL), [])) AS item
  FROM tweets
  UNION ALL
  SELECT {CREATED_TS} AS created_ts,
         unnest(coalesce(list_filter(json_extract_string(line, '$.entities.hashtags[*].text'),
                                     lambda x: x IS NOT NULL), [])) AS item
  FROM post_lines)
SELECT date_trunc('hour', created_ts) AS window_start, item, CAST(count(*) AS BIGINT) AS n
FROM tags WHERE created_ts IS NOT NULL GROUP BY 1, 2"""


def annotator_majority_labels(spark: SparkSession, base: str) -> DataFrame:
    """One label per judged post from its annotators' latest votes."""
    return maintenance.majority_labels(read_table(use_utc(spark), base, "post_labels"))


ANNOTATOR_MAJORITY_LABELS_SQL = """WITH v AS (SELECT DISTINCT id, annotator, labeled_at, is_report
                                    FROM post_labels WHERE is_report IS NOT NULL),
latest AS (SELECT id, annotator, arg_max(is_report, (labeled_at, is_report)) AS vote FROM v GROUP BY 1, 2),
t AS (SELECT id, count(*) FILTER (WHERE vote) AS vt, count(*) FILTER (WHERE NOT vote) AS vf FROM latest GROUP BY id)
SELECT i.id, CAST(coalesce(vt, 0) AS BIGINT) AS votes_true, CAST(coalesce(vf, 0) AS BIGINT) AS votes_false,
       CASE WHEN coalesce(vt, 0) > coalesce(vf, 0) THEN true WHEN coalesce(vt, 0) < coalesce(vf, 0) THEN false END AS label
FROM (SELECT DISTINCT id FROM post_labels) i LEFT JOIN t USING (id)"""
