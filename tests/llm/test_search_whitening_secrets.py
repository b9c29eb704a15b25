"""Ranked search, whitening and the secrets scan on small made-up rows, against plain versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from postpulse.llm import ranked_search, secrets, whitening
from postpulse.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, terms int, id int"


def plain_search(docs, items, k):
    """Score every document for every item, term by term."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs]
    n, all_terms, df = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for i, c in held:
            length = 10 + 90 * sum(c.values()) * n // max(all_terms, 1)
            parts = (math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if t in c)
            scores.append((-sum(parts), i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)] + ["Ärger", "日本", "ſ", "K9"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(1, 30), p=np.arange(44, 0, -1) / 990))) for i in range(600)]
    docs += [(600 + i, "w3, W3! w5") for i in range(50)] + [(700, None), (701, ""), (702, "?! --"), (703, "w7 " * 30_000)]
    items = [(1, "w3 w5 W3"), (2, "ärger Ärger 日本 w39"), (3, None), (4, "unknown"), (5, " ".join(words)), (6, "k9 ſ")]
    want = plain_search(docs, items, 10)
    tables = spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, ranked_search.best_documents(*tables).collect())) == want
    monkeypatch.setattr(ranked_search, "POINTS_PER_RANGE", 500)
    monkeypatch.setattr(ranked_search, "TERMS_PER_PASS", 20)
    assert sorted(map(tuple, ranked_search.best_documents(*tables).collect())) == want


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.best_documents(docs, items).count() == 0
    assert ranked_search.best_documents(spark.createDataFrame([(1, "a", 0, 0)], DOCS), items.limit(0)).count() == 0


def test_items_with_one_id_are_one(spark):
    docs = spark.createDataFrame([(1, "a x", 0, 0), (2, "b x", 0, 0), (3, "y", 0, 0)], DOCS)
    items = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a")], "item_id long, text string")
    assert [r["doc_id"] for r in sorted(ranked_search.best_documents(docs, items).collect(), key=lambda r: r["rank"])] == [1, 2]


def test_whitened_components_equal_a_local_decomposition(spark):
    rng = np.random.default_rng(5)
    good = (rng.normal(size=(300, 6)) * [3, 2, 1, .5, .25, .1]).tolist()
    bad = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(good + bad + good[:5])], "vec_id long, embedding array<double>, index int")
    got = whitening.whitened_vectors(table, 4).toPandas()
    rows = np.array(good + good[:5])
    ids = [*range(300), *range(306, 311)]
    x = np.floor(1024 * rows).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = got.pivot(index="vec_id", columns="component", values="whitened").loc[ids].to_numpy()
    assert len(got) == 4 * n and (got["n"] == n).all() and np.allclose(np.abs(found), np.abs(want), atol=1e-9)
    assert (got[got["component"] == 1].set_index("vec_id").loc[ids, "deviation"] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)).all()
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:4] / values.sum()) and got["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whitened_vectors(spark.createDataFrame([(1, None)], schema)).count() == 0
    line = whitening.whitened_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 3.0])], schema)).toPandas()
    assert np.allclose(line[line["component"] == 1]["whitened"].abs(), 1) and line[line["component"] == 2]["whitened"].isna().all()
    same = whitening.whitened_vectors(spark.createDataFrame([(1, [1.0, 1.0])] * 3, schema)).toPandas()
    assert len(same) == 6 and same["whitened"].isna().all() and (same["deviation"] == 0).all()


# The credentials in these tests are made up for them.
def test_secrets_by_pattern_and_by_tokens(spark):
    key = "wJalr7UtnFEMIqK7MDENGbPxRfiCYzzQ9aB"
    texts = ['my Token = "abc123" ok', "token: abcde", "é AKIA" + "Z9" * 8, "x " + "0f" * 12, f"run key={key}== now", f"secret={key}", "d41d8cd98f00b204E9800998ecf8427e",
             "123e4567-e89b-12d3-A456-426614174000", "http_request_timeout_seconds_for_all", "ünten" + key, None, "", "ſecret=abcdefg", "a" * 100_000 + " " + "password " * 5000]
    found = secrets.find_secrets(spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int"), tokenizer_path(secrets.RANKS))
    spans = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in found.collect()}
    assert spans == {0: [(3, 18, "assign")], 1: [], 2: [(2, 22, "access")], 3: [(2, 26, "hex")], 4: [(8, 45, "random")], 5: [(0, 42, "assign")], 6: [], 7: [], 8: [], 9: [],
                     10: [], 11: [], 12: [], 13: [(0, 100_000, "hex")]}


def test_secrets_of_no_documents(spark):
    assert secrets.find_secrets(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path(secrets.RANKS)).count() == 0
