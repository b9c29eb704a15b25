"""Jobs over one small made-up archive and feed, with the exact rows they must return."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from postpulse.plans import  post_rows, report_jobs


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-06 {clock}")


def post(i, clock, user, text, tags=(), mentions=(), **more):
    stamp = clock and at(clock).strftime("%a %b %d %H:%M:%S +0000 %Y")
    return {"id": i, "created_at": stamp, "text": text, "user": {"screen_name": user}, "lang": "en",
            "entities": {"hashtags": [{"text": t} for t in tags], "user_mentions": [{"screen_name": m} for m in mentions]}} | more


def repost(i, clock, user, original=50, author="o_a", **more):
    status = {"id": original, "text": "measles news", "created_at": "Wed Mar 06 03:00:00 +0000 2024", "user": {"screen_name": author}}
    return post(i, clock, user, "RT", retweeted_status=status, **more)


QUOTE = post(4, "05:00:00", "u_a", "so true", ["flu"], quoted_status={"text": "quoted"}, lang="es")
ARCHIVE = [
    post(1, "04:00:00", "u_a", "flu and cough", ["Flu", "Zika"], ["u_b", "u_c"]),
    repost(2, "04:30:00", "u_b", mentions=["u_b"]),
    repost(3, "04:45:00", "u_a", lang=None),
    QUOTE, QUOTE,
    post(5, None, "u_d", "no time", ["Flu"]),
    *[post(10 + i, f"06:0{i}:00", "u_s", "measles cough", ["boom"]) for i in range(10)],
]
# Made-up landed lines: two posts, one of them sent again, two notices and a cut-off record.
FEED = [
    (0, at("04:00:30"), post(90, "04:00:00", "u_f", "flu")), (1, at("04:01:00"), {"limit": {"track": 7}}),
    (2, at("05:30:00"), post(91, "04:10:00", "u_a", "cough", ["Flu"])), (3, at("05:40:00"), {"limit": {"track": 9}}),
    (4, at("05:45:00"), post(90, "04:00:00", "u_f", "flu")), (5, at("05:50:00"), '{"id": 3, "text'),
]
SESSIONS = [  # two runs of h1 overlap by ten minutes and by one line; the last run is still open
    ("s1", "h1", at("03:50:00"), at("04:20:00"), 0, 2), ("s2", "h1", at("04:10:00"), at("04:30:00"), 2, 3),
    ("s3", "h2", at("05:40:00"), None, 4, 5),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    from postpulse.sources.archive import read_posts_json
    base = tmp_path_factory.mktemp("tables")
    (base / "posts.jsonl").write_text("\n".join(map(json.dumps, ARCHIVE)))
    read_posts_json(spark, str(base / "posts.jsonl")).write.parquet(f"{base}/tweets.parquet")
    lines = [(seq, time, line if isinstance(line, str) else json.dumps(line)) for seq, time, line in FEED]
    spark.createDataFrame(lines, "seq bigint, received_at timestamp, line string").write.parquet(f"{base}/feed_lines.parquet")
    (spark.createDataFrame(SESSIONS, "session_id string, host string, started_at timestamp, ended_at timestamp, first_seq bigint, last_seq bigint")
     .write.parquet(f"{base}/collector_sessions.parquet"))
    return str(base)


H4, H5, H6 = at("04:00:00"), at("05:00:00"), at("06:00:00")
H7 = at("07:00:00")
DAY = dt.date(2024, 3, 6)


def plain(row):
    return tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row)


def test_copies_of_a_post_count_once(spark, tables):
    rows = {r["id"]: (r["username"], r["copies"]) for r in post_rows.dedup_posts_by_id(spark, tables).collect()}
    assert len(rows) == 15 and rows[4] == ("u_a", 2) and rows[1] == ("u_a", 1)


def test_corrections_turn_the_published_reports_into_the_new_ones(spark, tables):
    """The feed adds u_f (twice) and u_a at 04, the tag Flu, and the words flu and cough."""
    rows = {(r["report"], r["window_start"], r["item"]): tuple(r)[3:] for r in report_jobs.report_corrections_after_feed(spark, tables).collect()}
    assert rows["hashtags", H4, "Flu"] == (1, 1, 1, 2)
    assert rows["users", H4, "u_f"] == (None, None, 3, 2)
    assert rows["users", H4, "u_a"] == (2, 4, 2, 5)
    assert rows["users", H4, "u_b"] == (3, 1, 4, 1)
    assert rows["keywords", H4, "cough"][1::2] == (1, 2)
    assert {w for _, w, _ in rows} == {H4}, "windows without new posts stay as they are"


def test_reports_by_wall_clock_keep_stop_words_and_rank_quiet_authors_first(spark, tables):
    rows = report_jobs.trend_reports_as_coded(spark, tables).collect()
    users = [(r["rank"], r["item"], r["n"]) for r in rows if r["report"] == "users" and r["window_start"] == H4]
    assert users == [(1, "u_b", 1), (2, "u_a", 4), (3, "u_s", 10)]
    words = {r["item"]: r["n"] for r in rows if r["report"] == "keywords" and r["window_start"] == H4}
    assert words["and"] == 1 and words["measles"] == 2
    assert {r["label"] for r in rows if r["report"] == "hashtags"} == {"#Flu", "#Zika", "#flu", "#boom"}
