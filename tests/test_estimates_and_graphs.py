"""Sketches, sampling and graph jobs checked against brute force on made-up data."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from postpulse.operators import communities, graph, sketches

T0 = dt.datetime(2024, 3, 4)


def made_up_posts(spark, n=3000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        ts = T0 + dt.timedelta(minutes=rnd.randint(0, 60 * 30))
        user = f"u{min(int(rnd.paretovariate(1.2)), 400)}" if rnd.random() > 0.02 else None
        tags = [f"t{int(rnd.paretovariate(1.0)) % 300}" for _ in range(rnd.randint(0, 3))]
        rows.append((i, ts, user, tags))
    return spark.createDataFrame(rows, "id bigint, created_ts timestamp, username string, hashtags array<string>"), rows


def test_approx_participants_within_five_percent(spark):
    posts, rows = made_up_posts(spark)
    est = {r["window_start"]: r["participants_est"] for r in sketches.approx_participants(posts).collect()}
    origin = min(r[1] for r in rows).replace(minute=0)
    exact = defaultdict(set)
    for _, ts, user, _ in rows:
        if user is None:
            continue
        h = ts.replace(minute=0, second=0)
        for k in range(12):
            start = h - dt.timedelta(hours=k)
            if start >= origin:
                exact[start].add(user)
    assert set(est) == set(exact)
    assert all(abs(est[w] - len(exact[w])) <= 0.05 * len(exact[w]) for w in exact)


def test_heavy_hitters_and_quantiles(spark):
    posts, rows = made_up_posts(spark)
    hh = {(r["day"], r["item"]): r["n_est"] for r in sketches.heavy_hitters(posts).collect()}
    per_day = defaultdict(Counter)
    for _, ts, _, tags in rows:
        per_day[ts.date()].update(tags)
    for day, c in per_day.items():
        total = sum(c.values())
        for tag, n in c.items():
            if n >= 0.01 * total:
                assert hh[(day, tag)] == n
            if n < 0.005 * total:
                assert (day, tag) not in hh
    qs = sketches.author_post_quantiles(posts).collect()
    per_author = defaultdict(Counter)
    for _, ts, user, _ in rows:
        if user is not None:
            per_author[ts.date()][user] += 1
    for r in qs:
        values = sorted(per_author[r["day"]].values())
        lo = sum(v < r["posts_q"] for v in values)
        hi = sum(v <= r["posts_q"] for v in values)
        target = r["q"] * len(values)
        assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_sample_size_per_hour(spark):
    posts, rows = made_up_posts(spark)
    sample = sketches.sample_per_hour(posts, 20).collect()
    hour_of = {i: ts.replace(minute=0, second=0) for i, ts, _, _ in rows}
    sizes = Counter(hour_of.values())
    got = Counter(r["window_start"] for r in sample)
    assert got == Counter({h: min(20, n) for h, n in sizes.items()})
    assert all(hour_of[r["id"]] == r["window_start"] for r in sample)
    assert len({r["id"] for r in sample}) == len(sample)


def test_pagerank_matches_power_iteration(spark):
    # A made-up repost graph with a sink ("d") and a weighted edge.
    edges = [("a", "b", 2.0), ("a", "c", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("e", "d", 1.0), ("c", "d", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, w double")
    got = {r["node"]: r["score"] for r in graph.pagerank(df).collect()}
    nodes = sorted({x for e in edges for x in e[:2]})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    x = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.full(n, 0.15 / n)
        nxt += 0.85 * sum(x[idx[v]] for v in nodes if out[v] == 0) / n
        for s, d, w in edges:
            nxt[idx[d]] += 0.85 * x[idx[s]] * w / out[s]
        x = nxt
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - x[idx[v]]) < 1e-9 for v in nodes)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    posts = [[f"t{rnd.randint(0, 60)}" for _ in range(rnd.randint(0, 4))] for _ in range(80)]
    raw = spark.createDataFrame([({"hashtags": [{"text": t} for t in p]},) for p in posts],
                                "entities struct<hashtags: array<struct<text: string>>>")
    nodes = raw.select(F.explode("entities.hashtags.text").alias("node")).distinct()
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, graph.tag_links(raw)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for p in posts:
        for t in p:
            find(t)
        for a, b in zip(p, p[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for t in parent:
        groups[find(t)].append(t)
    want = {t: min(g) for g in groups.values() for t in g}
    assert got == want


def test_communities_are_the_two_cliques(spark):
    links = [(a, b, 1.0) for group in (["a1", "a2", "a3", "a4"], ["b1", "b2", "b3"])
             for a in group for b in group if a != b]
    links.append(("a1", "b1", 0.1))
    links.append(("b1", "a1", 0.1))
    df = spark.createDataFrame(links, "a string, b string, w double")
    got = {r["node"]: r["community"] for r in communities.communities(df).collect()}
    assert got == {n: n[0] + "1" for n in ("a1", "a2", "a3", "a4", "b1", "b2", "b3")}
    assert communities.communities(df.filter("false")).count() == 0


def test_communities_of_planted_groups(spark):
    """Eight groups of 25 accounts, most of whose links stay inside: all but a few accounts are placed with their group."""
    rnd = random.Random(2)
    pairs = {(a, b if rnd.random() < 0.85 else rnd.randrange(200)) for a in range(200) for b in rnd.sample(range(a // 25 * 25, a // 25 * 25 + 25), 8)}
    links = [(f"n{x:03}", f"n{y:03}", 1.0) for a, b in pairs if a != b for x, y in ((a, b), (b, a))]
    df = spark.createDataFrame(links, "a string, b string, w double").groupBy("a", "b").agg(F.sum("w").alias("w"))
    got = {int(r["node"][1:]): r["community"] for r in communities.communities(df).collect()}
    groups = [Counter(got[a] for a in range(g * 25, g * 25 + 25)).most_common(1)[0] for g in range(8)]
    assert len({name for name, _ in groups}) == 8 and sum(n for _, n in groups) >= 190


def test_rounds_of_communities_move_numbers_and_write_once(spark, monkeypatch):
    """A round writes one table, which holds no names: on large graphs the rounds take nearly all of the time."""
    steps, step = [], communities.checkpoint_step
    monkeypatch.setattr(communities, "checkpoint_step", lambda df: steps.append(dict(df.dtypes)) or step(df))
    links = [(a, b, 1.0) for group in (["a1", "a2", "a3", "a4"], ["b1", "b2", "b3"]) for a in group for b in group if a != b]
    df = spark.createDataFrame([*links, ("a1", "b1", 0.1), ("b1", "a1", 0.1)], "a string, b string, w double")
    got = {r["node"]: r["community"] for r in communities.communities(df).collect()}
    assert got == {n: n[0] + "1" for n in ("a1", "a2", "a3", "a4", "b1", "b2", "b3")}
    assert not any("string" in kinds.values() for kinds in steps)
    assert sum("next" in kinds for kinds in steps) >= len(steps) - 4
