"""Feed lines, collector sessions and archive maintenance on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from postpulse.operators import maintenance, sessions
from postpulse.sources import feed

T0 = dt.datetime(2024, 3, 4)


def post_line(i, text="flu", **extra):
    return json.dumps({"id": i, "text": text, "created_at": "Mon Mar 04 04:10:00 +0000 2024", **extra})


# Made-up landed lines: posts, notices, a cut-off record, empty and non-object lines, markup.
LINES = [
    post_line(1), '{"limit": {"track": 7, "timestamp_ms": "1"}}', '{"delete": {"status": {"id": 3}}}',
    '{"id": 2, "text": "cut', "", "{}", "null", "<html><body>error</body></html>", post_line(1),
    '{"id": "4", "text": "string id"}', post_line(5, user={"screen_name": "u_e"},
                                                   entities={"hashtags": [{"text": "a"}, {"text": None}]}),
]


def lines_df(spark, lines=LINES):
    rows = [(i, T0 + dt.timedelta(minutes=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, received_at timestamp, line string")


def test_line_kinds(spark):
    kinds = [r["kind"] for r in feed.classify_lines(lines_df(spark)).orderBy("seq").collect()]
    assert kinds == ["post", "limit", "delete", "other", "other", "other", "other", "other", "post", "other", "post"]


def test_only_strict_json_posts_count(spark):
    # Made-up damaged lines: pseudo-JSON, two objects on one line, texts that are no strings, a bare limit.
    bad = ["{'id': 1, 'text': 'flu'}", '{"id": 1, "text": "a"}{"id": 2, "text": "b"}', '{"id": 1, "text": "a"},{"id": 2, "text": "b"}',
           '{"id": 1, "text": 5}', '{"id": 1, "text": {"a": 1}}', '{"limit": 5}']
    kinds = [r["kind"] for r in feed.classify_lines(lines_df(spark, bad)).orderBy("seq").collect()]
    assert kinds == ["other"] * 5 + ["limit"]


def test_a_post_with_one_odd_field_keeps_the_others(spark):
    line = '{"id": 7, "text": "flu", "entities": [], "user": {"screen_name": "u_a"}}'
    row = feed.post_rows(feed.feed_posts(lines_df(spark, [line]))).first()
    assert (row["id"], row["text"], row["username"], row["hashtags"]) == (7, "flu", "u_a", [])


def test_post_rows_and_quarantine(spark):
    lines = lines_df(spark)
    rows = feed.post_rows(feed.feed_posts(lines)).orderBy("seq").collect()
    assert [(r["seq"], r["id"]) for r in rows] == [(0, 1), (8, 1), (10, 5)]
    assert rows[2]["username"] == "u_e" and rows[2]["hashtags"] == ["a"]
    reasons = {r["seq"]: r["reason"] for r in feed.quarantined_lines(lines).collect()}
    assert reasons[3] == "malformed" and reasons[4] == "empty" and reasons[1] == "limit_notice"
    assert reasons[9] == "missing_id_or_text" and reasons[5] == "missing_id_or_text"


def test_range_join_matches_brute_force(spark):
    rnd = random.Random(3)
    bounds, start = [], 0
    for sid in range(6):
        size = rnd.randint(0, 40)
        bounds.append((sid, start, start + size - 1) if size else (sid, None, None))
        start += size
    sess = spark.createDataFrame([(s, f, last) for s, f, last in bounds],
                                 "session_id bigint, first_seq bigint, last_seq bigint")
    points = spark.createDataFrame([(i,) for i in range(start + 5)], "seq bigint")
    got = {(r["seq"], r["session_id"]) for r in sessions.assign_to_sessions(points, sess, bucket=8).collect()}
    want = {(p, s) for s, f, last in bounds if f is not None for p in range(f, last + 1)}
    assert got == want


def test_downtime_rounds_down_and_allows_overlap(spark):
    rows = [(1, "h", T0, T0 + dt.timedelta(seconds=10.5)), (2, "h", T0 + dt.timedelta(seconds=20), None),
            (3, "g", T0, T0 + dt.timedelta(seconds=30)), (4, "g", T0 + dt.timedelta(seconds=29.5), None)]
    sess = spark.createDataFrame(rows, "session_id bigint, host string, started_at timestamp, ended_at timestamp")
    got = {r["session_id"]: r["seconds"] for r in sessions.downtime(sess).collect()}
    assert got == {1: 9, 3: -1}


def test_purge_law(spark):
    archive = spark.createDataFrame([(1,), (1,), (2,), (3,)], "id bigint")
    notices = spark.createDataFrame([(10, 1), (11, 9)], "seq bigint, id bigint")
    kept, purged = maintenance.purge_deleted(archive, notices)
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]
    assert [tuple(r) for r in purged.collect()] == [(1, 10)]


def test_upsert_is_idempotent(spark):
    feed_rows = spark.createDataFrame(
        [(1, 5, "c1", ("a",)), (2, 6, "c2", ("b",)), (3, 2, "old", ("x",)), (4, 3, "new", ("y",))],
        "seq bigint, id bigint, created_at string, user struct<screen_name:string>")
    table = spark.createDataFrame([(5, "archive", "c0", "z")],
                                  "id bigint, source string, created_at string, username string")
    once = maintenance.upsert_posts(table, feed_rows)
    twice = maintenance.upsert_posts(once, feed_rows)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r["id"]: (r["source"], r["created_at"]) for r in once.collect()} == {
        5: ("archive", "c0"), 6: ("feed", "c2"), 2: ("feed", "old"), 3: ("feed", "new")}


def test_fold_counts_twice_adds_nothing(spark):
    counts = spark.createDataFrame([(T0, "a", 2)], "window_start timestamp, item string, n bigint")
    applied = spark.createDataFrame([], maintenance.SEQ_RANGES)
    lines = spark.createDataFrame([(1, "a"), (2, "b")], "seq bigint, item string")

    def count_fn(df):
        return df.groupBy(F.lit(T0).alias("window_start"), "item").agg(F.count(F.lit(1)).alias("n"))

    delta, ranges = maintenance.fold_counts(applied, lines, count_fn)
    summed = counts.union(delta).groupBy("window_start", "item").agg(F.sum("n"))
    assert sorted(map(tuple, summed.collect())) == [(T0, "a", 3), (T0, "b", 1)]
    again, none = maintenance.fold_counts(ranges, lines, count_fn)
    assert again.isEmpty() and none.isEmpty()
    more = lines.union(spark.createDataFrame([(3, "b")], lines.schema))
    assert [tuple(r) for r in maintenance.fold_counts(ranges, more, count_fn)[0].collect()] == [(T0, "b", 1)]


def test_seq_ranges_are_runs_within_buckets(spark):
    seqs = [0, 1, 1, 2, 5, 4094, 4095, 4096, 4097, 9000]
    got = maintenance.seq_ranges(spark.createDataFrame([(s,) for s in seqs], "seq bigint")).collect()
    assert sorted(map(tuple, got)) == [(0, 0, 2), (0, 5, 5), (0, 4094, 4095), (1, 4096, 4097), (2, 9000, 9000)]


def test_majority_labels(spark):
    t = [T0 + dt.timedelta(hours=h) for h in range(4)]
    rows = [(1, "x", True, t[0]), (1, "x", False, t[1]), (1, "y", False, t[0]), (1, "y", False, t[0]),
            (2, "x", True, t[0]), (2, "y", False, t[0]), (3, "x", None, t[0]), (4, "x", True, t[0]),
            (4, "x", None, t[2])]
    labels = spark.createDataFrame(rows, "id bigint, annotator string, is_report boolean, labeled_at timestamp")
    got = {r["id"]: (r["votes_true"], r["votes_false"], r["label"])
           for r in maintenance.majority_labels(labels).collect()}
    assert got == {1: (0, 2, False), 2: (1, 1, None), 3: (0, 0, None), 4: (1, 0, True)}


def test_session_line_counts(spark):
    sess = spark.createDataFrame([(1, 0, 5), (2, 6, 10), (3, None, None)],
                                 "session_id bigint, first_seq bigint, last_seq bigint")
    got = {r["session_id"]: (r["lines"], r["posts"], r["resent"])
           for r in sessions.line_counts_per_session(feed.classify_lines(lines_df(spark)), sess).collect()}
    assert got == {1: (6, 1, 0), 2: (5, 2, 1), 3: (0, 0, 0)}
