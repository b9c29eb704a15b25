"""The four trend reports and their building blocks on seven hand-made posts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import enrich, trends, windows
from tests.sample_posts import RESOLVED, SEVEN_POSTS


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, h)


@pytest.fixture
def posts(posts_from):
    return enrich.timed_posts(posts_from(SEVEN_POSTS))


def ranked_items(df, start):
    rows = df.filter(F.col("window_start") == start).orderBy("rank").collect()
    return [(r["item"], r["n"]) for r in rows]


def test_resolved_text_follows_the_six_rules(posts):
    got = {r["id"]: r["full_text"] for r in posts.collect()}
    assert got == RESOLVED


def test_posts_per_hour_and_running_total(posts):
    per_hour = windows.posts_per_hour(posts).select("window_start", "n")
    rows = windows.cumulative_by_window(per_hour).orderBy("window_start").collect()
    assert [(r["window_start"], r["n"], r["running_total"]) for r in rows] == [
        (hour(4), 3, 3), (hour(5), 3, 6), (hour(18), 1, 7)]


def test_top_hashtags_are_case_sensitive_and_own_only(posts):
    top = trends.top_hashtags(posts)
    assert ranked_items(top, hour(4)) == [("Flu", 2), ("flu", 1)]
    assert top.filter(F.col("window_start") != hour(4)).count() == 0


def test_top_keywords_drop_stop_words_and_empty_forms(posts):
    top = trends.top_keywords(posts)
    assert ranked_items(top, hour(4)) == [
        ("flu", 2), ("'zika'", 1), ("ebola", 1), ("flu,", 1), ("news", 1), ("season", 1), ("zika", 1)]
    assert ranked_items(top, hour(5)) == [
        ("#hidden", 1), ("again", 1), ("café", 1), ("diarrhea", 1), ("headache:flu", 1), ("measles", 1), ("my", 1)]
    assert ranked_items(top, hour(18)) == [("here", 1), ("nothing", 1)]


def test_unfiltered_keywords_pin_stop_words_and_count_empty_forms(posts):
    top = trends.top_keywords(posts, unfiltered=True)
    assert ranked_items(top, hour(4)) == [
        ("", 2), ("flu", 2), ("'zika'", 1), ("and", 1), ("ebola", 1), ("flu,", 1), ("news", 1), ("season", 1),
        ("the", 1), ("zika", 1)]


def test_watchlist_has_seven_rows_per_hour_with_zeros(posts):
    report = trends.watchlist_report(posts)
    assert ranked_items(report, hour(4))[:3] == [("flu", 2), ("zika", 2), ("ebola", 1)]
    assert [n for _, n in ranked_items(report, hour(4))[3:]] == [0, 0, 0, 0]
    assert ranked_items(report, hour(5))[:2] == [("diarrhea", 1), ("measles", 1)]
    assert [n for _, n in ranked_items(report, hour(18))] == [0] * 7
    assert report.groupBy("window_start").count().filter("count != 7").count() == 0


def test_user_report_windows_start_at_the_origin(posts):
    top = trends.top_users(posts)
    assert top.select("window_start").distinct().count() == 14
    assert top.count() == 18
    assert ranked_items(top, hour(4)) == [("u_a", 3), ("u_b", 2), ("u_c", 1)]
    assert top.filter(F.col("window_start") == hour(4)).first()["participants"] == 3
    assert top.filter(F.col("window_start") == hour(6)).count() == 0
    assert ranked_items(top, hour(18)) == [("u_c", 1)]


def test_least_active_users_order_ascending(posts):
    top = trends.top_users(posts, ascending=True)
    assert ranked_items(top, hour(4)) == [("u_c", 1), ("u_b", 2), ("u_a", 3)]


def test_ranks_have_no_gaps_and_ties_break_by_code_point(spark):
    counts = spark.createDataFrame(
        [(hour(1), hour(2), "b", 2), (hour(1), hour(2), "a", 2), (hour(1), hour(2), "B", 2), (hour(1), hour(2), "é", 5)],
        "window_start timestamp, window_end timestamp, item string, n bigint")
    from postpulse.operators.rank import rank_within_window
    rows = rank_within_window(counts, 3).orderBy("rank").collect()
    assert [(r["rank"], r["item"]) for r in rows] == [(1, "é"), (2, "B"), (3, "a")]


def test_sums_agree_across_granularities(posts):
    total = posts.count()
    assert windows.posts_per_hour(posts).agg(F.sum("n")).first()[0] == total
    user_total = trends.user_counts(posts).agg(F.sum("n")).first()[0]
    sliding_total = windows.posts_per_sliding_window(posts).agg(F.sum("n")).first()[0]
    assert user_total == sliding_total


def test_dirty_records(posts_from):
    # Made-up dirty records: a notice, a cut-off line, an impossible date, a truncated repost without
    # its long form, a post without user or entities, a non-zero offset, and a repeated post.
    made_up = SEVEN_POSTS + [
        '{"limit": {"track": 5}}',
        '{"id": 8, "created_at": "Mon Jan 01 04',
        {"id": 9, "created_at": "Fri Feb 30 04:00:00 +0000 2024", "text": "x"},
        {"id": 10, "created_at": "Mon Jan 01 04:30:00 +0000 2024", "text": "RT", "user": {"screen_name": "u_d"},
         "retweeted_status": {"truncated": True, "text": "short flu"}},
        {"id": 11, "created_at": "Mon Jan 01 03:00:00 +0000 2024", "text": "zika"},
        {"id": 12, "created_at": "Mon Jan 01 04:10:11 +0200 2024", "text": "late", "user": {"screen_name": "u_e"}},
        SEVEN_POSTS[0],
    ]
    raw = posts_from(made_up)
    rejects = sorted((r["reason"], r["id"] or 0) for r in enrich.rejected_posts(raw).collect())
    assert rejects == [("missing", 0), ("missing", 0), ("unreadable", 9)]
    posts = enrich.timed_posts(raw)
    by_id = {r["id"]: r for r in posts.collect()}
    assert by_id[10]["full_text"] == "short flu"
    assert by_id[10]["hashtags"] == []
    assert by_id[11]["username"] is None
    assert by_id[12]["created_ts"] == dt.datetime(2024, 1, 1, 2, 10, 11)
    assert windows.time_origin(posts).first()["origin_hour"] == dt.datetime(2024, 1, 1, 2)
    assert posts.filter("id = 1").count() == 2
    users = trends.user_counts(posts)
    assert users.filter(F.col("item").isNull()).count() == 0


def test_results_do_not_depend_on_row_order_or_partitions(posts_from):
    raw = posts_from(SEVEN_POSTS * 3)
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    for build in (trends.top_hashtags, trends.top_keywords, trends.watchlist_report, trends.top_users):
        a = sorted(map(tuple, build(enrich.timed_posts(raw)).collect()))
        b = sorted(map(tuple, build(enrich.timed_posts(shuffled)).collect()))
        assert a == b


def test_vocabulary_gives_the_same_keyword_and_watch_counts(posts):
    vocab = trends.vocabulary_counts(posts)
    hours = windows.posts_per_hour(posts).select("window_start", "window_end")
    for a, b in ((trends.keywords_from_vocabulary(vocab), trends.keyword_counts(posts)),
                 (trends.watchlist_from_vocabulary(vocab, hours), trends.watchlist_counts(posts))):
        cols = ["window_start", "window_end", "item", "n"]
        assert sorted(map(tuple, a.select(cols).collect())) == sorted(map(tuple, b.select(cols).collect()))


def test_tracked_term_counts_per_hour(posts_from):
    raw = enrich.with_time(posts_from(SEVEN_POSTS))
    got = {(r["window_start"].hour, r["term"]): r["posts"] for r in trends.tracked_term_counts(raw).collect()}
    assert len(got) == 3 * 6
    assert got[(4, "flu")] == 1 and got[(4, "zika")] == 1 and got[(4, "ebola")] == 1
    assert got[(5, "headache")] == 1 and got[(5, "flu")] == 1 and got[(5, "measles")] == 1
    assert got[(5, "diarrhea")] == 1 and got[(18, "flu")] == 0
