"""Licence scan: statements matched to templates, then inherited down the folders.

Notices, file headers and whole licence texts are compared with templates by the cosine of
their TF-IDF vectors.  Files without a statement take the licence of the nearest folder above them that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from math import log, sqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code
from postpulse.operators.materialize import cut


def _gnu_header(kind: str, version: str, work: str = "program") -> str:
    """The file header that the GNU licences recommend."""
    return (f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by the Free Software Foundation, "
            f"either version {version} of the License, or (at your option) any later version.\n\n"
            f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. "
            f"See the GNU {kind} for more details.\n\nYou should have received a copy of the GNU {kind} along with this {work}. If not, see")


GNU_HEADERS = {
    "GPL-2.0": _gnu_header("General Public License", "2"),
    "GPL-3.0": _gnu_header("General Public License", "3"),
    "LGPL-2.0": _gnu_header("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu_header("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu_header("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu_header("Affero General Public License", "3"),
}
# Usual one-line notices, titles and the openings of standard headers and licence texts, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at",
                   "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
}
for _name, _header in GNU_HEADERS.items():
    TEMPLATES[_name].append(_header.split("\n\n")[0])
# These count only where nothing else is stated: both BSD licences open alike, and licensed files reserve rights too.
WEAK_TEMPLATES = {
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "LicenseRef-all-rights-reserved": ["All rights reserved"],
}
TEXTS = Path(__file__).with_name("license_texts")
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
TOKEN = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
SENTENCE = re.compile(r"(?<=[.;:!?])\s+")
PARAGRAPH = re.compile(r"\n(?:[^\w\n]*\n)+")  # a line of comment marks alone parts paragraphs too
MIN_SIMILARITY = 0.7


def long_templates() -> list[tuple[str, str]]:
    """Whole licence texts and whole file headers, by SPDX identifier."""
    return [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))] + list(GNU_HEADERS.items())


def template_terms() -> list[str]:
    short = [t for templates in (TEMPLATES, WEAK_TEMPLATES) for texts in templates.values() for t in texts]
    return sorted({w for t in [*short, *(t for _, t in long_templates())] for w in TOKEN.findall(t.lower())})


def _unit(words: Iterable[str], idf: dict[str, float], other: float) -> dict[str, float]:
    """Sparse TF-IDF vector of length one; terms outside the templates only add to the length."""
    weights = {w: n * idf.get(w, other) for w, n in Counter(words).items()}
    length = sqrt(sum(v * v for v in weights.values())) or 1.0
    return {w: v / length for w, v in weights.items() if w in idf}


def _matcher(idf: dict[str, float], other: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    unit = lambda text: _unit(TOKEN.findall(text.lower()), idf, other)
    templates = [(weak, name, unit(text)) for weak, group in enumerate((TEMPLATES, WEAK_TEMPLATES)) for name, texts in group.items() for text in texts]
    whole = sorted(((len(TOKEN.findall(text.lower())), name, unit(text)) for name, text in long_templates()), key=lambda x: x[0])
    long_names, any_case = {name for _, name, _ in whole}, re.compile(TOKEN.pattern, re.IGNORECASE | re.ASCII)
    # A match of 0.7 needs one of each template's weightiest terms: the others together stay below it.
    telling = set()
    for _, _, vector in templates:
        rest = sorted(vector.items(), key=lambda x: x[1])
        while rest and sqrt(sum(v * v for _, v in rest)) >= MIN_SIMILARITY:
            telling.add(rest.pop()[0])
    hint = re.compile(r"(?<![a-z0-9])(?:" + "|".join(map(re.escape, sorted(telling))) + r")(?![a-z0-9])")

    def similarity(one: dict[str, float], template: dict[str, float]) -> float:
        less, more = sorted((one, template), key=len)
        return sum(v * more.get(w, 0.0) for w, v in less.items())

    def longest(text: str, start: int) -> Iterator[tuple[float, str, str]]:
        """Matches of long templates with as many words as each has, from ``start`` on."""
        found, words, end, vector = any_case.finditer(text, start), [], start, {}
        for size, name, template in whole:
            more = list(islice(found, size - len(words)))
            if more:
                words += [m.group().lower() for m in more]
                end, vector = more[-1].end(), _unit(words, idf, other)
            yield similarity(vector, template), name, text[start:end]

    def best(text: str) -> tuple[float, str | None, str | None]:
        tops = [(0.0, None, None), (0.0, None, None)]
        lower = text.lower()
        if len(lower) == len(text) and not hint.search(lower):
            return tops[0]
        starts, at = {0}, 0
        for block in PARAGRAPH.split(text):
            at = text.index(block, at)
            lines = [line for line in block.split("\n") if hint.search(line.lower())]
            for passage in dict.fromkeys([*([block] if lines else []), *lines, *(s for line in lines for s in SENTENCE.split(line))]):
                vector = unit(passage)
                for weak, name, template in templates:
                    score = similarity(vector, template)
                    if score >= MIN_SIMILARITY and name in long_names:
                        starts.add(at)
                    if score > tops[weak][0] + 1e-9:
                        tops[weak] = (score, name, passage)
            at += len(block)
        for start in sorted(starts):
            for match in longest(text, start):
                if match[0] > tops[0][0] + 1e-9:
                    tops[0] = match
        return next((top for top in tops if top[0] >= MIN_SIMILARITY), (0.0, None, None))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(t.as_py() or "") for t in batch.column(1)]
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.string(), pa.string()), strict=True))],
                                             names=["path", "similarity", "license", "statement"])
    return scan


def term_weights(files: DataFrame) -> tuple[dict[str, float], float]:
    """Inverse document frequency of each template term over all files, and that of an unseen term."""
    terms = F.split(F.lit(" ".join(template_terms())), " ")
    words = F.array_intersect(F.split(F.lower("text"), r"[^a-z0-9.]+|\.(?![0-9])"), terms)
    counts = {r["term"]: r["count"] for r in files.select(F.explode(words).alias("term")).groupBy("term").count().collect()}
    total = files.count()
    return {w: 1 + log((1 + total) / (1 + counts.get(w, 0))) for w in template_terms()}, 1 + log((1 + total) / 2)


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of every file (path, text).

    Returns (path, license, similarity, statement, how, license_path).  ``how`` is ``stated``
    for the best match among the file's own paragraphs, lines and sentences, and the longer
    passages that begin with the file or with a matching paragraph, ``inherited``
    from the licence file of the nearest folder above, or ``none``.  The whole text counts.
    Of equal matches the first template wins, of licence files in one folder the best match,
    then the first path.  A null text states nothing; a null path inherits nothing.
    """
    ship_code(files.sparkSession)
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("similarity", T.DoubleType()), T.StructField("license", T.StringType()), T.StructField("statement", T.StringType())])
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), F.lit(""))
    stated = cut(files.select("path", "text").mapInArrow(_matcher(*term_weights(files)), schema).withColumn("folder", folder))

    named = F.regexp_replace("path", "^.*/", "").rlike(LICENSE_FILE)
    holders = (stated.filter(named & F.col("license").isNotNull()).groupBy(F.col("folder").alias("above"))
               .agg(F.min(F.struct((-F.col("similarity")).alias("s"), "path", "license")).alias("given")))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    folders = stated.filter(F.col("license").isNull() & F.col("folder").isNotNull()).select("folder").distinct()
    nearest = (folders.select("folder", F.inline(above)).join(holders, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "given")).alias("near")).select("folder", "near.given.license", "near.given.path"))
    inherited = nearest.select("folder", F.col("license").alias("_license"), F.col("path").alias("_path"))
    own = F.col("license").isNotNull()
    return (stated.join(inherited, "folder", "left")
            .select("path", F.coalesce("license", "_license").alias("license"), "similarity", "statement",
                    F.when(own, "stated").when(F.col("_license").isNotNull(), "inherited").otherwise("none").alias("how"),
                    F.when(own, F.col("path")).otherwise(F.col("_path")).alias("license_path")))
