"""Turnover, lag summaries, posting sessions, phrases and spread against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.functions.text import resolve_full_text
from postpulse.operators import reposts, sittings, sketches
from postpulse.sources import feed

T0 = dt.datetime(2024, 3, 4)


def test_turnover_is_within_five_percent(spark):
    """Each hour has 3,000 of 120,000 authors, a block that moves on by 1,000 an hour."""
    posts = (spark.range(40 * 6000).select((F.col("id") % 40).alias("h"), (F.col("id") / 40).cast("int").alias("i"))
             .select((F.lit(T0) + F.make_dt_interval(hours=F.col("h"))).alias("created_ts"),
                     F.concat(F.lit("u"), F.col("h") * 1000 + F.col("i") % 3000).alias("username")))
    rows = {r["window_start"]: r for r in sketches.author_turnover(posts, 12, lg_entries=12).collect()}
    assert len(rows) == 40
    authors = lambda hours: {h * 1000 + i for h in hours if 0 <= h < 40 for i in range(3000)}
    for start in range(40):
        now, before = authors(range(start, start + 12)), authors(range(start - 12, start))
        row = rows[T0 + dt.timedelta(hours=start)]
        bound = 0.05 * len(now | before)
        assert abs(row["authors_est"] - len(now)) <= bound
        assert abs(row["gained_est"] - len(now - before)) <= bound
        assert abs(row["lost_est"] - len(before - now)) <= bound


def test_merged_lag_summaries_keep_the_rank_bound(spark):
    rng = np.random.default_rng(8)
    lags = [(T0 + dt.timedelta(hours=int(h)), int(x)) for h, x in zip(rng.integers(0, 48, 60_000), rng.exponential(900, 60_000))]
    summaries = sketches.lag_summaries(spark.createDataFrame(lags, "created_ts timestamp, lag bigint"))
    rows = sketches.lag_quantiles(summaries, (0.5, 0.9, 0.99)).collect()
    assert {(r["span"]) for r in rows} == {"hour", "day", "all"} and len(rows) == 3 * (48 + 2 + 1)
    for r in rows:
        held = np.sort([x for t, x in lags if r["span_start"] <= t < r["span_end"]])
        low, high = np.searchsorted(held, r["lag_q"], "left"), np.searchsorted(held, r["lag_q"], "right")
        assert r["posts"] == len(held)
        assert low / len(held) - 0.01 <= r["q"] <= high / len(held) + 0.01


def test_lag_quantiles_of_no_posts(spark):
    none = spark.createDataFrame([], "created_ts timestamp, lag bigint")
    assert sketches.lag_quantiles(sketches.lag_summaries(none)).count() == 0


def test_posting_sessions_equal_a_plain_grouping(spark):
    rng = random.Random(4)
    rows = [(f"u{rng.randrange(4)}", T0 + dt.timedelta(seconds=rng.choice((1, 60, 600)) * rng.randrange(900)), rng.random() < 0.3) for _ in range(900)]
    # Exactly half an hour apart stays one session, a second more does not; one lies across midnight.
    rows += [("edge", T0 + dt.timedelta(seconds=s), False) for s in (0, 1800, 3601, 86_000, 87_000)] + [(None, T0, False)]
    want = []
    for name in {n for n, _, _ in rows if n}:
        last = None
        for time, again in sorted((t, r) for n, t, r in rows if n == name):
            if last is None or time - last > dt.timedelta(minutes=30):
                want.append([name, time, time, 0, 0])
            want[-1][2:] = [time, want[-1][3] + 1, want[-1][4] + again]
            last = time
    raw = (spark.createDataFrame(rows, "name string, created_ts timestamp, again boolean")
           .select("created_ts", F.struct(F.col("name").alias("screen_name")).alias("user"), F.when(F.col("again"), F.struct(F.lit(1).alias("id"))).alias("retweeted_status")))
    assert sorted(map(list, sittings.posting_sessions(raw).collect())) == sorted(want)


def test_half_of_a_hot_originals_reposts(spark):
    """One original holds nearly all reposts, many of them in the same second."""
    rng = random.Random(6)
    times = {1: [rng.randrange(0, 9000, 7) for _ in range(3000)] + [5000] * 500, 2: [40], 3: [10, 20, 30]}
    rows = [(i, T0 + dt.timedelta(seconds=s), f"u{s % 11}") for i, seconds in times.items() for s in seconds]
    status = F.struct("id", F.lit("Mon Mar 04 00:00:00 +0000 2024").alias("created_at"))
    raw = (spark.createDataFrame(rows, "id bigint, created_ts timestamp, name string")
           .select("created_ts", F.struct(F.col("name").alias("screen_name")).alias("user"), status.alias("retweeted_status")))
    got = {r["original_id"]: (r["reposts"], r["first_after"], r["half_after"]) for r in reposts.spread_speed(raw).collect()}
    assert got == {i: (len(s), min(s), sorted(s)[(len(s) + 1) // 2 - 1]) for i, s in times.items()}


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made-up lines whose objects repeat a key.
    lines = ['{"id":1,"text":"a","x":1,"x":2}', '{"id":1,"text":"a","text":"b"}', '{"id":1,"id":"one","text":"a"}']
    rows = spark.createDataFrame([(i, T0, line) for i, line in enumerate(lines)], "seq bigint, received_at timestamp, line string")
    got = [(r["kind"], r["msg"]["text"]) for r in feed.classify_lines(rows).orderBy("seq").collect()]
    assert got[:2] == [("post", "a"), ("post", "b")] and got[2][0] == "other"
