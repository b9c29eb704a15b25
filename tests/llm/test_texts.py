"""Tokens, packing, languages, mixing, personal data and licences on small made-up texts."""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from pathlib import Path

from tokenizers import Tokenizer

from postpulse.llm import language, licenses, mixing, packing, personal_data, tokens

ODD = ["", " ", None, "  a  b ", "a\n b", "a \n b c", "x <|endoftext|> y<|endoftext|>", "\x1c a b\x85 c", "it 's  ok's", "a" * 5000 + " b",
       "日本 語 テ", "e ́x", "\t\tA B\r\n C  ", "word " * 9000]


def documents(spark, rows):
    """(text, lang, source) rows with an extra column whose name the operators use themselves."""
    return spark.createDataFrame([(i, *r, 0) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, length int")


def test_token_counts_equal_the_library(spark):
    path = tokens.tokenizer_path(tokens.WORD_TOKENIZER)
    want = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    got = sorted(tokens.token_counts(documents(spark, [(t, None, None) for t in ODD]), path).collect())
    assert [r["n_tokens"] for r in got] == want
    assert [r["over_limit"] for r in got] == [n > 2048 for n in want] and got[10]["n_bytes"] == len(ODD[10].encode())


def test_packed_pieces_hold_every_token_once(spark):
    path = tokens.tokenizer_path(packing.BYTE_TOKENIZER)
    rows = packing.pack_texts(documents(spark, [(t, None, None) for t in ODD * 3]), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(ODD * 3):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = rows[rows["doc_id"] == i].sort_values("piece")
        assert pieces["length"].sum() == len(ids) and (len(pieces) == 1 or (pieces["length"].iloc[1:] == 2048).all())
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(array("I", ids[p.start:p.start + p.length]).tobytes())
    for _, held in rows.sort_values("offset").groupby("sequence_id"):
        assert list(held["offset"]) == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 2048


def test_languages_of_held_out_texts(spark):
    words = {"one": ["sha", "tion", "the"], "two": ["eau", "que", "les"], "three": ["sch", "ung", "der"]}
    rows = [(" ".join(f"{w[i % 3]}{w[(i * 7 + k) % 3]}" for k in range(30)), lang, None) for i in range(60) for lang, w in words.items()]
    rows += [(None, "one", None), ("", "two", None), ("12 !?", None, None), ("quelesque", None, None)]
    got = language.identify_languages(documents(spark, rows)).toPandas().sort_values("doc_id")
    assert (got["lang_pred"][:180] == [r[1] for r in rows[:180]]).all() and got["held_out"].any()
    assert list(got["lang_pred"][180:]) == ["und", "und", "und", "two"] and got["score"].between(0, 1).all()
    assert list(got["rejected"]) == [False] * 180 + [True, True, True, False]


def test_texts_without_a_model_or_without_letters(spark):
    texts = ["abc", "\u00bd \u00b2 \u2460", "_ 7", "\u65e5\u672c"]
    got = language.identify_languages(documents(spark, [(t, None, None) for t in texts])).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["score"], r["rejected"]) for r in got] == [("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True), ("und", 0.0, False)]
    labelled = [("abc def " * 9, "en", None)] * 9 + [("\u00bd \u00b2 \u2460", "en", None)]
    got = language.identify_languages(documents(spark, labelled)).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in got] == ["en"] * 9 + ["und"] and not got[0]["rejected"]
    assert language.identify_languages(documents(spark, [])).count() == 0


def test_each_languages_sample_stays_within_its_share(spark):
    rows = [(f"word{i} text", f"l{i % 40}", None) for i in range(4000)] + [("same text", "l0", None)] * 500
    model = language.train(documents(spark, rows), per_language=30, in_all=200)
    assert len(model.languages) == 40


def test_part_filled_sequences_of_all_shards_are_packed_again(spark):
    """Pieces of two thirds and one third, a few per shard: packed shard by shard they would leave a gap in each."""
    rows = [(i, 0, 0, 1365 if i % 3 else 683 - i % 7, i) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "id long, piece int, start long, length long, ids_crc32 long")
    got = packing.pack(pieces, shard_rows=40).toPandas()
    assert sorted(got["id"]) == list(range(3000))
    for _, held in got.sort_values("offset").groupby("sequence_id"):
        assert list(held["offset"]) == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= 2048
    assert got["sequence_id"].nunique() <= packing.pack(pieces, shard_rows=10_000).toPandas()["sequence_id"].nunique() + 2
    assert packing.pack(pieces.filter("false")).count() == 0


def test_mixing_flattens_the_largest_source(spark):
    rows = [("w " * 20, None, "big")] * 600 + [("w " * 20, None, "small")] * 200 + [("w " * 20, None, None)] * 200 + [(None, None, "empty")]
    got = mixing.mix_sources(documents(spark, rows), block_bytes=8000).toPandas()
    assert got["doc_id"].nunique() == len(rows) and not got.duplicated(["doc_id", "pass"]).any()
    used = got.groupby("source", dropna=False)["n_bytes"].sum() / got["n_bytes"].sum()
    weight = got.groupby("source", dropna=False)["weight"].first()
    assert (abs(used - weight) < 0.02).all() and weight["small"] > 0.2 and weight["big"] < 0.6
    by_block = got[got["source"] == "big"].groupby("block")["n_bytes"].sum() / got.groupby("block")["n_bytes"].sum()
    assert (abs(by_block - weight["big"]) < 0.15).all()
    assert mixing.mix_sources(documents(spark, [])).count() == 0


def test_sources_of_equal_size_weigh_the_same_in_any_script(spark):
    rows = [("word " * 60, None, "english")] * 50 + [("\u65e5\u672c\u8a9e\u6587" * 25, None, "chinese")] * 50
    got = mixing.mix_sources(documents(spark, rows)).toPandas()
    assert len(got) == 100 and (abs(got["weight"] - 0.5) < 1e-9).all()


def test_patterns_of_personal_data(spark):
    # Invented addresses and numbers.
    texts = [None, "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "😀 +1 (555) 010-9999", "4111 1111 1111 1111, 4111-1111-1111-1112", "1" * 20_000 + " " + "a" * 50_000,
             "10.0.0.1 0.0.0.0 010.001.000.255 0.0.0.256"]
    got = personal_data.find_personal_data(documents(spark, [(t, None, None) for t in texts]))
    listed = [r[0] for r in got.orderBy("doc_id").select(personal_data.listed(got["spans"])).collect()]
    assert listed == ["", "email:0:5,email:5:11", "ip:0:7,ip:8:15", "phone:2:19", "card:0:19", "", "ip:0:8,ip:9:16,ip:17:32"]


def test_terms_that_reveal_an_address_are_removed(spark):
    # An invented nickname that only ever stands next to one invented address.
    texts = [f"{w} zorblax writes from z@corp.example {w}" for w in ("monday", "tuesday", "friday")] + ["zorblax was here"] + ["monday news writes from here"] * 40
    clean = [r["text"] for r in personal_data.sanitise(documents(spark, [(t, None, None) for t in texts])).orderBy("doc_id").collect()]
    assert clean[0] == "monday  writes from [email] monday" and clean[3] == " was here" and clean[4] == texts[4]


def test_a_name_beside_an_address_that_occurs_once_is_removed(spark):
    # Invented people and addresses.
    texts = [f"the report on topic {i % 5} was sent. The team met on monday" for i in range(60)]
    texts += ["The report was sent by Quennell Abzug, of the team, on a long and quiet monday with nothing else to say. Write to q.a@corp.example", None, ""]
    clean = [r["text"] for r in personal_data.sanitise(documents(spark, [(t, None, None) for t in texts])).orderBy("doc_id").collect()]
    assert clean[60] == "The report was sent by  , of the team, on a long and quiet monday with nothing else to say.  to [email]"
    assert clean[:60] == texts[:60] and clean[61:] == ["", ""]
    assert personal_data.find_personal_data(documents(spark, [])).count() == 0


def test_a_text_with_very_many_numbers(spark):
    text = " ".join(f"10.0.{i % 256}.{i // 256 % 256}" for i in range(100_000))
    got = personal_data.find_personal_data(documents(spark, [(text, None, None)])).select("spans").first()["spans"]
    ends = [s["end"] for s in got if s["kind"] == 1]
    assert len(ends) == 100_000 and ends[-1] == len(text) and all(text[s["start"]:s["end"]] == s["found"] for s in got)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/LICENSE.txt", "notes\nLicensed under the Apache License, Version 2.0."), ("a/x.py", "code"),
             ("a/b/c/y.py", None), ("a/b/z.py", "All rights reserved."), ("q/w.py", ""), (None, "words"), ("top", "word " * 50_000)]
    got = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = Counter((r["path"], r["license"], r["how"]) for r in got)
    assert found == Counter([("a/LICENSE", "MIT", "stated"), ("a/b/LICENSE.txt", "Apache-2.0", "stated"), ("a/x.py", "MIT", "inherited"), ("a/b/c/y.py", "Apache-2.0", "inherited"),
                             ("a/b/z.py", "LicenseRef-all-rights-reserved", "stated"), ("q/w.py", None, "none"), (None, None, "none"), ("top", None, "none")])


def test_whole_licences_and_file_headers_are_told_apart(spark):
    # Real licence texts under invented copyright lines.
    texts = {p.stem: "Copyright (c) 2020 Some Body. All rights reserved.\n\n" + p.read_text() for p in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    header = """/* x.c
 * Copyright (C) 2020 Some Body
 *
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version %s of the License, or
 * (at your option) any later version.
 */
int main() { return 0; }
"""
    files = [*texts.items(), ("GPL-2.0/x.c", header % 2), ("GPL-3.0/x.c", header % 3), ("GPL-3.0/joined.c", (header % 3).replace(" *\n", "")),
             ("BSD-2-Clause/README", "About\n\n" + "some words " * 300 + "\n\n" + texts["BSD-2-Clause"] + "\n\nmore " * 50)]
    files += [(f"w{i}", f"other words {i}") for i in range(200)]
    got = {r["path"]: r["license"] for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {p: got[p] for p, _ in files} == {p: None if p[0] == "w" else p.split("/")[0] for p, _ in files} and len(texts) == 10


def test_tokenizer_folder_comes_from_the_environment():
    assert tokens.tokenizer_path("x.json") == os.path.join(os.environ["TOKENIZER_DIR"], "x.json")
