"""Exact copies, near copies, close vectors and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import exact_copies, near_copies, repeated_passages, vectors
from postpulse.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, digest string, id long, copies int"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None, "x", 0, 0) for i, t in enumerate(texts)], DOCS)


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(words))


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["Abc", "aBC", "É", "é", None, "", "abc ", "x" * 200_000, "X" * 200_000]
    got = {r["doc_id"]: r for r in exact_copies.group_copies(documents(spark, texts)).collect()}
    assert [got[i]["keep_id"] for i in range(9)] == [1, 1, 2, 3, 5, 5, 6, 8, 8]
    assert [got[i]["group_size"] for i in range(9)] == [2, 2, 1, 1, 2, 2, 1, 2, 2]
    assert got[1]["kept"] and not got[0]["kept"] and got[0]["digest"] == hashlib.sha256(b"abc").hexdigest()


def test_texts_with_equal_digests_are_told_apart(spark):
    docs = documents(spark, ["a", "b", "a", "b", "c"])
    got = exact_copies.group_copies(docs, digest=lambda text: F.lit("same")).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == [(0, 2, 2), (1, 3, 2), (2, 2, 2), (3, 3, 2), (4, 4, 1)]


def test_state_remembers_earlier_files(spark, tmp_path):
    landed, state = str(tmp_path / "landed"), str(tmp_path / "state")
    for ids in ([1, 2], [7]):
        spark.createDataFrame([("d", i, "") for i in ids], "digest string, doc_id long, locator string").write.mode("append").parquet(landed)
        row = exact_copies.fold_into_state(spark, landed, state).first()
    assert (row["keep_id"], row["size"]) == (7, 3)


@pytest.mark.parametrize("block", [200, 3])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
    rng = random.Random(5)
    texts = [None, "", "  !", "two words", "Two, words", prose(rng, 30_000)]
    for _ in range(6):
        base = prose(rng, 120).split()
        for edits in (0, 0, 1, 2, 4, 1, 2, 3):
            copy = list(base)
            for at in rng.sample(range(len(base)), edits):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets = [set(near_copies.shingles(t).tolist()) for t in texts]
    linked = {(i, j) for i in range(len(sets)) for j in range(len(sets)) if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    reach = list(range(len(sets)))
    for _ in sets:
        for i, j in linked:
            reach[i] = reach[j] = min(reach[i], reach[j])
    got = {r["doc_id"]: r for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert [got[i]["class_id"] for i in range(len(texts))] == reach
    assert [got[i]["n_links"] for i in range(len(texts))] == [sum(i == a for a, _ in linked) for i in range(len(texts))]


def test_a_repeated_row_is_one_copy(spark):
    docs = documents(spark, ["one two three four five six", "something else"])
    got = near_copies.near_copies(docs.union(docs)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in got) == [(0, 0, 1), (0, 0, 1), (1, 1, 1), (1, 1, 1)]


def test_pruning_follows_the_posterior():
    assert near_copies.least_matches(16, 0.8, 1e-9) < near_copies.least_matches(128, 0.8, 1e-9) < 103
    # With 0 of 1 matches the posterior is Beta(1, 2): its chance of 0.8 or more is 0.04.
    assert near_copies.least_matches(1, 0.8, 0.039) == 0 and near_copies.least_matches(1, 0.8, 0.041) == 1


@pytest.mark.parametrize("block", [1000, 8])
def test_close_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng, rows = np.random.default_rng(4), []
    for label in (0, 1):
        for center in rng.normal(size=(6, 8)):
            rows += [((center + rng.normal(size=8) * 0.08).tolist(), label) for _ in range(8)]
    rows += [(rows[0][0], 0)] * 3 + [(rows[0][0], None), (None, 0), ([], 0), ([0.0] * 8, 0), ([math.nan] * 8, 0), ([None] + [1.0] * 7, 0), ([math.inf] * 8, 0)]
    table = spark.createDataFrame([(i, v, k, 0) for i, (v, k) in enumerate(rows)], "vec_id long, embedding array<double>, label int, id int")
    usable = [i for i, (v, k) in enumerate(rows) if k is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    unit = {i: np.array(rows[i][0]) / np.linalg.norm(rows[i][0]) for i in usable}
    near = {i: [j for j in usable if j != i and rows[i][1] == rows[j][1] and unit[i] @ unit[j] >= 0.98] for i in usable}
    got = {r["vec_id"]: r for r in vectors.close_vectors(table).collect()}
    assert len(got) == len(rows)
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(near.get(todo.pop(), [])) - seen
            seen |= new
            todo += new
        assert (got[i]["n_links"], got[i]["component_id"]) == (len(near.get(i, [])), min(seen)), i


def test_radius_covers_a_node_around_its_stored_centre(spark, monkeypatch):
    # Spark promises no order for collected lists: here each evaluation gives another one.
    mix, collect = F.udf(lambda v: random.SystemRandom().sample(v, len(v)), "array<array<double>>").asNondeterministic(), F.collect_list
    monkeypatch.setattr(F, "collect_list", lambda c: mix(collect(c)))
    points = np.random.default_rng(3).normal(size=(400, 4))
    rows = spark.createDataFrame([(i, p.tolist(), str(i % 8)) for i, p in enumerate(points)], "id long, vector array<double>, node string")
    for node in vectors._nodes(rows).collect():
        away = np.linalg.norm(points[int(node["node"])::8] - np.array(node["center"]), axis=1)
        assert node["size"] == 50 and math.isclose(node["radius"], away.max())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}


def test_strings_that_share_a_hash_are_told_apart():
    data = np.frombuffer(b"a" * 400 + b"b" * 400 + b"a" * 400, np.uint8)
    places = np.array([0, 400, 800])
    assert list(repeated_passages.occurrences(data, np.zeros(3, np.uint64), places)) == [2, 1, 2]
    assert list(repeated_passages.occurrences(data, np.array([5, 9, 5], np.uint64), places)) == [2, 1, 2]
    assert len(repeated_passages.occurrences(data, np.zeros(0, np.uint64), places[:0])) == 0


@pytest.mark.parametrize("hot", [5000, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(repeated_passages, "HOT_ROWS", hot)
    rng = random.Random(9)
    shared = prose(rng, 90)
    texts = [None, "", "short", shared, "é" * 450, prose(rng, 300), prose(rng, 40) + shared + prose(rng, 60), prose(rng, 50) + shared[:420],
             shared[50:449] + prose(rng, 80), "ab " * 300, prose(rng, 70) + shared[30:] + prose(rng, 90) + shared]
    data, seen = [(t or "").encode() for t in texts], {}
    for x in data:
        for p in range(len(x) - 399):
            seen[x[p:p + 400]] = seen.get(x[p:p + 400], 0) + 1
    got = {r["doc_id"]: r for r in repeated_passages.remove_repeats(documents(spark, texts)).collect()}
    for i, x in enumerate(data):
        cover = [False] * len(x)
        for p in range(len(x) - 399):
            if seen[x[p:p + 400]] > 1:
                cover[p:p + 400] = [True] * 400
        kept = hashlib.sha256(bytes(b for b, c in zip(x, cover) if not c)).hexdigest()
        runs = sum(c and (p == 0 or not cover[p - 1]) for p, c in enumerate(cover))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"], got[i]["kept_sha256"]) == (len(x), sum(cover), runs, kept), i


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert exact_copies.group_copies(empty).count() == near_copies.near_copies(empty).count() == repeated_passages.remove_repeats(empty).count() == 0
    assert vectors.close_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
