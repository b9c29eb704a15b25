"""Report files, labels and chart trees."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import enrich
from postpulse.operators import report_views as rv
from postpulse.plans.report_jobs import chart_trees, ranked_from_csv
from postpulse.sources import report_files
from tests.sample_posts import SEVEN_POSTS

RANKED_SCHEMA = ("report string, window_start timestamp, window_end timestamp, rank bigint, item string, "
                 "n bigint, participants bigint")


@pytest.fixture
def posts(posts_from):
    return enrich.timed_posts(posts_from(SEVEN_POSTS))


def test_text_report_lines(posts):
    lines = rv.text_lines(rv.four_reports(posts), rv.report_windows(posts))
    hashtags = [r["line"] for r in lines.filter("report = 'hashtags'").orderBy("line_no").collect()]
    assert hashtags == [
        "Top ten trending hashtags at Mon Jan 01 2024 04:00:00-04:59:59", "1. #Flu 2", "2. #flu 1",
        "Top ten trending hashtags at Mon Jan 01 2024 05:00:00-05:59:59",
        "Top ten trending hashtags at Mon Jan 01 2024 18:00:00-18:59:59"]
    users = [r["line"] for r in lines.filter("report = 'users'").orderBy("line_no").collect()]
    assert users[:4] == ["Top ten participants of 3 at Mon Jan 01 2024 04:00:00-15:59:59",
                         "1. u_a 3", "2. u_b 2", "3. u_c 1"]
    numbers = [r["line_no"] for r in lines.filter("report = 'keywords'").orderBy("line_no").collect()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_csv_round_trip_with_awkward_fields(spark, tmp_path):
    # Made-up items chosen to need quoting: comma, quote, line break, non-ASCII, empty.
    rows = [("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), i + 1, item, 5 - i, None)
            for i, item in enumerate(["a,b", 'say "hi"', "two\nlines", "café", ""])]
    ranked = spark.createDataFrame(rows, RANKED_SCHEMA)
    records = rv.csv_records(ranked)
    got = [r["record"] for r in records.filter("report = 'keywords'").orderBy("record_no").collect()]
    assert got[0] == "date_created,time_created,keyword,count"
    assert got[1] == 'Jan 01 2024,04:00:00-04:59:59,"a,b",5'
    assert got[2] == 'Jan 01 2024,04:00:00-04:59:59,"say ""hi""",4'
    out = str(tmp_path / "csv")
    report_files.write_csv_reports(records, out)
    back = report_files.read_result_csv(spark, out, reports=("keywords",)).collect()
    assert [(r["item"], r["n"], r["malformed"]) for r in back] == [
        ("a,b", 5, False), ('say "hi"', 4, False), ("two\nlines", 3, False), ("café", 2, False), ("", 1, False)]


def test_malformed_records_are_flagged(spark, tmp_path):
    folder = tmp_path / "bad" / "report=users"
    folder.mkdir(parents=True)
    # A made-up, deliberately damaged report file: five fields, three fields, a non-integer count.
    (folder / "part.csv").write_text(
        "created_date,time_created,username,tweets_posted\n"
        "Jan 01 2024,04:00:00-15:59:59,u_a,3\n"
        "Jan 01 2024,04:00:00-15:59:59,u,b,2\n"
        "Jan 01 2024,04:00:00-15:59:59,u_c\n"
        "Jan 01 2024,04:00:00-15:59:59,u_e,4,\n"
        "Jan 01 2024,04:00:00-15:59:59,u_d,many\n", encoding="utf-8")
    rows = report_files.read_result_csv(spark, str(tmp_path / "bad"), reports=("users",)).collect()
    assert [(r["item"], r["n"], r["malformed"]) for r in rows] == [
        ("u_a", 3, False), *[(None, None, True)] * 4]


def test_tree_keeps_the_final_date_and_sums_leaves(spark):
    rows = [("watchlist", dt.datetime(2024, 1, d, 4), dt.datetime(2024, 1, d, 5), r, f"w{r}", 10 - r, None)
            for d in (1, 2) for r in (1, 2, 3)]
    rows += [("watchlist", dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 2, 8), 1, "w1", 4, None)]
    ranked = spark.createDataFrame(rows, RANKED_SCHEMA)
    tree = rv.tree_windows(ranked)
    assert sorted(r["date_label"] for r in tree.collect()) == ["Jan 01 2024", "Jan 02 2024", "Jan 02 2024"]
    first = tree.filter(F.col("window_start") == dt.datetime(2024, 1, 1, 4)).first()
    assert [leaf["name"] for leaf in first["leaves"]] == ["w1-9", "w2-8", "w3-7"]
    totals = {(r["level"], r["date_label"], r["window_start"]): r["total"]
              for r in rv.tree_totals(ranked).collect()}
    assert totals[("root", None, None)] == 700
    assert totals[("date", "Jan 02 2024", None)] == 400
    order = rv.tree_order(ranked).filter("level = 'date'").orderBy("position").collect()
    assert [r["date_label"] for r in order] == ["Jan 02 2024", "Jan 01 2024"]


def test_charts_rebuilt_from_csv_match_the_ranked_rows(spark, posts, tmp_path):
    ranked = rv.four_reports(posts)
    out = str(tmp_path / "csv")
    report_files.write_csv_reports(rv.csv_records(ranked), out)
    again = ranked_from_csv(report_files.read_result_csv(spark, out))
    cols = ["report", "window_start", "window_end", "rank", "item", "n"]
    assert sorted(map(tuple, again.select(cols).collect())) == sorted(map(tuple, ranked.select(cols).collect()))
    trees = chart_trees(again).collect()
    assert {r["report"] for r in trees} == {"hashtags", "keywords", "watchlist", "users"}
    assert all(r["tree_json"].startswith('{"name":') for r in trees)


def test_tree_sizes_can_follow_the_counts(spark):
    rows = [("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), 1, "flu", 7, None),
            ("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), 2, "zika", 3, None)]
    ranked = spark.createDataFrame(rows, RANKED_SCHEMA)
    root = rv.tree_totals(ranked, leaf_size="n").filter("level = 'root'").first()
    assert root["total"] == 10
    leaves = rv.tree_windows(ranked, leaf_size="n").first()["leaves"]
    assert [leaf["size"] for leaf in leaves] == [7, 3]


def test_stored_posts_prune_by_date(spark, posts_from, tmp_path):
    from postpulse.operators import stored_posts as sp

    path = str(tmp_path / "stored")
    sp.store_posts(posts_from(SEVEN_POSTS), path)
    some = sp.stored_posts_between(spark, path, "2024-01-01 05:00:00", "2024-01-01 05:59:59")
    assert sorted(r["id"] for r in some.collect()) == [4, 5, 6]
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_date" in plan
    assert "PushedFilters: [IsNotNull(created_ts), GreaterThanOrEqual(created_ts" in plan
    assert sorted(r["reason"] for r in sp.stored_rejects(spark, path).collect()) == []


def test_ascii_only_labels_replace_non_ascii_keywords_after_ranking(spark):
    rows = [("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), 1, "café", 3, None),
            ("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), 2, "😀", 2, None),
            ("keywords", dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 5), 3, "flu", 1, None)]
    ranked = spark.createDataFrame(rows, RANKED_SCHEMA)
    records = [r["record"] for r in rv.csv_records(ranked, ascii_only=True)
               .filter("report = 'keywords' AND record_no > 0").orderBy("record_no").collect()]
    assert [r.split(",")[2] for r in records] == ["emoji[:)]", "emoji[:)]", "flu"]
    headed = ranked.select("report", "window_start", "window_end", "participants").distinct()
    lines = [r["line"] for r in rv.text_lines(ranked, headed, ascii_only=True).orderBy("line_no").collect()]
    assert lines[1:] == ["1. emoji :) 3", "2. emoji :) 2", "3. flu 1"]
