"""Secrets in texts: credential patterns, and random strings that a tokenizer compresses badly."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code
from postpulse.llm.tokens import tokenizer_path

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Runs worth a look: random keys are long and unbroken, and not glued to letters of other scripts.
RUN = re.compile(r"(?<![\w+/-])[A-Za-z0-9+/_-]{20,}={0,2}(?![\w+/-])")
#: Digests (MD5 to SHA-512) and identifiers, which look random but give nothing away.
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})")
IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[+/_-]+|$))+")
#: English has about four characters a token, invented or foreign words two to three, random keys 1.3.
MOST_CHARS_PER_TOKEN = 1.75
PIECE = 256

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("kind", T.StringType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    lines = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("runs", pat_str=SPLIT, mergeable_ranks={base64.b64decode(a): int(b) for a, b in lines}, special_tokens={})


def chars_per_token(run: str, ranks: bytes) -> float:
    """Characters of a run per token; long runs are encoded in pieces, which keeps the time linear."""
    pieces = [run[i:i + PIECE] for i in range(0, len(run), PIECE)]
    return len(run) / max(1, sum(len(_encoding(ranks).encode_ordinary(p)) for p in pieces))


def credentials(text: str) -> list[tuple[int, int, str]]:
    """Assignments of a value of six or more characters, access key ids and long hexadecimal strings."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def random_strings(text: str, ranks: bytes, known: list[tuple[int, int, str]], most: float = MOST_CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """Runs with few characters per token that are no digest or identifier and touch no ``known`` span."""
    found, at = [], 0
    for m in RUN.finditer(text):
        start, end = m.span()
        while at < len(known) and known[at][1] <= start:
            at += 1
        if any(a < end and start < b for a, b, _ in known[at:at + len(KINDS)]) or DIGEST.fullmatch(m[0]) or IDENTIFIER.fullmatch(m[0]):
            continue
        if chars_per_token(m[0], ranks) < most:
            found.append((start, end, "random"))
    return found


def _finder(ranks: bytes, most: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = lambda spans: [{"start": a, "end": b, "kind": k} for a, b, k in spans]
        for batch in batches:
            base, every = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                known = credentials(text)
                base.append(named(known))
                every.append(named(sorted(known + random_strings(text, ranks, known, most), key=lambda s: (s[0], KINDS.index(s[2])))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, _ARROW_SPANS), pa.array(every, _ARROW_SPANS)], names=["id", "base", "spans"])
    return find


def find_secrets(docs: DataFrame, ranks_file: str, most_chars_per_token: float = MOST_CHARS_PER_TOKEN) -> DataFrame:
    """Secrets in every whole text of (doc_id, text): (doc_id, base, spans), one row per row.

    ``base`` holds the pattern matches; ``spans`` holds these and random strings, which are
    long runs that the vocabulary in ``ranks_file`` (tiktoken ranks) encodes at fewer than
    ``most_chars_per_token`` characters a token.  Digests, UUIDs, numbers and names made of
    words are no secrets, nor is what a pattern has found already.  Places are code
    points, ends exclusive, sorted by start and kind.  Null and empty texts have no spans;
    other columns are not read.
    """
    ship_code(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("base", SPANS), T.StructField("spans", SPANS)])
    return docs.select("doc_id", "text").mapInArrow(_finder(ranks, most_chars_per_token), schema).withColumnRenamed("id", "doc_id")


def listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path(RANKS))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
