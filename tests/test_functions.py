"""Column expressions checked against plain-Python definitions."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.functions.text import (ascii_label, item_label, keyword_form, tokenize, tracked_terms_in,
                                      watch_form)
from postpulse.functions.time import parse_created_at, window_csv_date, window_csv_time, window_heading

SPACES = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0        　"
ODD = "​xé!.?\"'#,:İΣς"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=SPACES + ODD + "ab", max_size=30), min_size=1, max_size=40))
def test_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: list(r["tokens"]) for r in df.select("i", tokenize("t").alias("tokens")).collect()}
    assert got == {i: t.split() for i, t in enumerate(texts)}


def test_zero_width_space_stays_inside_a_token(spark):
    row = spark.createDataFrame([("a​b c",)], "t string").select(tokenize("t").alias("x")).first()
    assert row["x"] == ["a​b", "c"]


def test_keyword_and_watch_forms(spark):
    tokens = ["Flu!", "'Zika'", '"headache"', "...", "flu,", "#Flu", "İstanbul", "ΟΔΟΣ", "EBOLA?"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    rows = df.select("t", keyword_form("t").alias("k"), watch_form("t").alias("w")).collect()
    got = {r["t"]: (r["k"], r["w"]) for r in rows}
    assert got["Flu!"] == ("flu", "flu")
    assert got["'Zika'"] == ("'zika'", "zika")
    assert got['"headache"'] == ("headache", "headache")
    assert got["..."] == ("", "")
    assert got["flu,"] == ("flu,", "flu,")
    assert got["#Flu"] == ("#flu", "#flu")
    assert got["İstanbul"][0] == "i̇stanbul"
    assert got["ΟΔΟΣ"][0] == "οδος"
    assert got["EBOLA?"] == ("ebola", "ebola")


def test_parse_created_at(spark):
    cases = [
        ("Mon Mar 04 04:10:00 +0000 2024", dt.datetime(2024, 3, 4, 4, 10)),
        ("Tue Mar 05 11:56:17 +0200 2024", dt.datetime(2024, 3, 5, 9, 56, 17)),
        ("Tue Mar 05 11:56:17 -0500 2024", dt.datetime(2024, 3, 5, 16, 56, 17)),
        ("Sun Mar 04 04:10:00 +0000 2024", dt.datetime(2024, 3, 4, 4, 10)),
        ("Fri Feb 30 08:14:05 +0000 2024", None),
        ("2024-03-05T05:43:39Z", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want timestamp")
    rows = df.select("want", parse_created_at("s").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_parse_created_at_can_ignore_the_offset(spark):
    df = spark.createDataFrame([("Mon Jan 01 04:10:11 +0200 2024",)], "s string")
    assert df.select(parse_created_at("s", ignore_offset=True)).first()[0] == dt.datetime(2024, 1, 1, 4, 10, 11)


def test_window_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 18), dt.datetime(2024, 3, 5, 6))],
                               "s timestamp, e timestamp")
    row = df.select(window_csv_date("s"), window_csv_time("s", "e"), window_heading("s", "e")).first()
    assert tuple(row) == ("Mar 04 2024", "18:00:00-05:59:59", "Mon Mar 04 2024 18:00:00-05:59:59")


def test_tracked_terms(spark):
    cases = [("#flu and Flu!", ["flu"]), ("flu, zika", ["flu", "zika"]), ("influenza", []),
             ("headache:flu", ["flu", "headache"]), ("EBOLA_x ebola2", []), ("mEaSlEs.", ["measles"])]
    df = spark.createDataFrame(cases, "t string, want array<string>")
    rows = df.select("want", tracked_terms_in("t").alias("got")).collect()
    assert [list(r["got"]) for r in rows] == [list(r["want"]) for r in rows]


def test_labels(spark):
    df = spark.createDataFrame([("café", 3), ("flu", 40)], "item string, n bigint")
    rows = df.select(ascii_label("item", "emoji[:)]").alias("a"), item_label("item", "n", hashtag=True).alias("h"),
                     item_label("item", "n").alias("p")).collect()
    assert [tuple(r) for r in rows] == [("emoji[:)]", "#café-3", "café-3"), ("flu", "#flu-40", "flu-40")]


def test_no_python_evaluation_in_report_plans(spark, posts_from):
    from postpulse.operators import enrich, trends
    from tests.sample_posts import SEVEN_POSTS
    posts = enrich.timed_posts(posts_from(SEVEN_POSTS))
    for df in (trends.top_hashtags(posts), trends.top_keywords(posts), trends.watchlist_report(posts)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan
        assert "WindowGroupLimit" in plan


def test_created_at_needs_a_weekday_name(spark):
    times = spark.createDataFrame([("Foo Mar 04 04:10:00 +0000 2024",), ("Mon Mar 04 04:10:00 +0000 2024",)], "t string")
    assert [r[0] is None for r in times.select(parse_created_at("t")).collect()] == [True, False]
