"""Remove passages that occur more than once anywhere in the corpus.

Every string of 400 bytes is tied to an anchor, the 64-byte piece in it with the least hash, so
equal strings share their anchor.  Only around anchors that occur twice are strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from postpulse.llm.shipping import ship_code
from postpulse.operators.materialize import cut

LENGTH = 400
ANCHOR = 64
BUCKET_ROWS = 2_000
HOT_ROWS = 500
STEP = 18
COMPARED_AT_ONCE = 10_000


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``length`` bytes, built from halves that double in size."""
    parts, size, whole, done = _byte_values()[data], 1, None, 0
    while True:
        if length & size:  # append this power of two to what the lower bits have covered
            part = parts[done:]
            whole = part if whole is None else whole[:len(part)] * np.uint64(0xD6E8FEB86659FD93) + (part ^ (part >> np.uint64(32)))
            done += size
        if done == length:
            return whole[:max(len(data) - length + 1, 0)]
        parts = parts[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + (parts[size:] ^ (parts[size:] >> np.uint64(29)))
        size *= 2


def anchor_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the first and last start of the strings that are tied to each."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    hashes, width = rolling_hashes(data, ANCHOR), LENGTH - ANCHOR + 1
    order = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(order) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(order)] = order
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - LENGTH + 1
    place = np.minimum(behind[:starts], ahead[width - 1:width - 1 + starts]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.diff(place, prepend=place[0] + np.uint64(1)))
    return hashes[place[first].astype(np.int64)].view(np.int64), first, np.append(first[1:], starts) - 1


def _bytes(text: str | None) -> bytes:
    return (text or "").encode(errors="surrogatepass")


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [anchor_runs(np.frombuffer(_bytes(t.as_py()), np.uint8)) for t in batch.column(1)]
        rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        columns = [pa.array(np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]), pa.int64()) for k in range(3)]
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], names=["id", "anchor", "first", "last"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings tied to each repeated anchor; of equal ones a batch sends one."""
    for batch in batches:
        sent, ids, rows = set(), [], []
        for i, (text, runs) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True)):
            data = _bytes(text.as_py())
            for run in runs:
                body = data[run["first"]:run["last"] + LENGTH]
                key = xxh3_128_digest(body)
                ids.append(i)
                rows.append((key, run["anchor"], run["first"], None if key in sent else body))
                sent.add(key)
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(ids, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                         names=["id", "around", "anchor", "first", "body"])


def occurrences(data: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How often the 400-byte string at each of ``places`` in ``data`` stands at any of them.

    Strings are brought together by hash and then compared byte by byte, so that two strings
    which only share their hash are told apart.
    """
    order, group = np.argsort(hashes, kind="stable"), np.empty(len(hashes), np.int64)
    new = np.diff(hashes[order], prepend=hashes[order[:1]]) != 0
    group[order] = np.cumsum(new)
    follows = np.flatnonzero(~new[1:])
    strings, differ = np.lib.stride_tricks.sliding_window_view(data, LENGTH), []
    for k in range(0, len(follows), COMPARED_AT_ONCE):
        part = follows[k:k + COMPARED_AT_ONCE]
        unequal = (strings[places[order[part]]] != strings[places[order[part + 1]]]).any(axis=1)
        differ.append(group[order[part[unequal]]])
    if any(map(len, differ)):
        known: dict[bytes, int] = {}
        for i in np.flatnonzero(np.isin(group, np.concatenate(differ))):
            group[i] = len(hashes) + known.setdefault(strings[places[i]].tobytes(), len(known))
    return np.bincount(group)[group]


def _windows(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of occurrences, body number and start of every 400-byte string in the bodies."""
    sizes = np.array([len(b) for b in bodies])
    begins = np.cumsum(sizes) - sizes
    body = np.repeat(np.arange(len(bodies)), sizes - LENGTH + 1)
    count = np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1)
    start = np.arange(len(body)) - count[body]
    data, places = np.frombuffer(b"".join(bodies), np.uint8), begins[body] + start
    return occurrences(data, rolling_hashes(data, LENGTH)[places], places), body, start


def _ranges(body: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes covered by strings given in order: body number, start and end."""
    new = np.ones(len(body), bool)
    new[1:] = (np.diff(body) != 0) | (np.diff(start) > LENGTH)
    opens = np.flatnonzero(new)
    closes = np.append(opens[1:], len(body))[:len(opens)] - 1
    return body[opens], start[opens], start[closes] + LENGTH


def _repeats(table: pa.Table) -> pa.Table:
    """Ranges of each body whose 400-byte strings occur again in this group of whole anchors."""
    bodies = table.column("body").to_pylist()
    count, body, start = _windows(bodies)
    again = (count > 1) | (table.column("copies").to_numpy()[body] > 1)
    body, begin, end = _ranges(body[again], start[again])
    return pa.table({"around": table.column("around").take(pa.array(body)), "begin": pa.array(begin, pa.int64()), "end": pa.array(end, pa.int64())})


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each body's strings in steps of up to 18 neighbours, counted from the anchor.

    All strings of a step share a core of at least 383 bytes, so equal strings have equal
    cores.  ``part`` stands for all bytes of the step, and ``strings`` hold what each string has besides the core.
    """
    for batch in batches:
        rows = []
        for around, body, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            data = np.frombuffer(body, np.uint8)
            last, begin = len(data) - LENGTH, 0
            anchor = last + int(np.argmin(rolling_hashes(data[last:], ANCHOR) >> np.uint64(32)))
            while begin <= last:
                edge = anchor - (anchor - begin) // STEP * STEP
                end = min(edge, last)
                after = edge - STEP + 1 + LENGTH
                core, part = body[edge:after], body[begin:end + LENGTH]
                strings = [bytes([edge - i]) + body[i:edge] + body[after:i + LENGTH] for i in range(begin, end + 1)]
                rows.append((around, copies, begin, xxh3_128_digest(core, anchor - edge), xxh3_128_digest(part, anchor - begin), strings))
                begin = end + 1
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.binary()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["around", "copies", "begin", "core", "part", "strings"])


def _hot_repeats(bodies: DataFrame) -> DataFrame:
    """The ranges that ``_repeats`` finds, for anchors with too many surroundings for one task.

    Steps with equal bytes repeat as a whole.  Single strings are compared only between
    steps that differ around a common core.  Strings of one step overlap, so what repeats in it
    is one range.
    """
    steps = cut(bodies.mapInArrow(_steps, "around binary, copies long, begin long, core binary, part binary, strings array<binary>"))
    parts = cut(steps.groupBy("core", "part").agg(F.sum("copies").alias("n"), F.first("strings").alias("strings")))
    shared = cut(parts.groupBy("core").agg(F.count(F.lit(1)).alias("_parts")).filter("_parts > 1").select("core"))
    strings = parts.join(shared, "core").select("core", "part", F.posexplode("strings").alias("at", "string"))
    again = cut(strings.groupBy("core", "string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("core", "string"))
    whole = parts.filter("n > 1").select("part", F.lit(0).alias("low"), (F.size("strings") - 1).alias("high"))
    ranges = cut(strings.join(again, ["core", "string"]).select("part", F.col("at").alias("low"), F.col("at").alias("high")).union(whole)
                 .groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high")))
    return steps.join(ranges, "part").select("around", (F.col("begin") + F.col("low")).alias("begin"), (F.col("begin") + F.col("high") + LENGTH).alias("end"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data, at, kept, removed, spans = _bytes(text.as_py()), 0, sha256(), 0, 0
            last = -1
            for r in sorted(ranges or [], key=lambda r: (r["begin"], r["end"])):
                if r["begin"] > last:
                    kept.update(data[at:r["begin"]])
                    spans += 1
                    last = at = r["begin"]
                if r["end"] > at:
                    removed += r["end"] - at
                    last = at = r["end"]
            kept.update(data[at:])
            rows.append((len(data), removed, spans, kept.hexdigest()))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True))],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Byte ranges of (doc_id, text) covered by 400-byte strings that start anywhere else too.

    Returns (id, ranges), for documents that have any; ranges may touch or overlap.  Strings
    are read as UTF-8, may overlap their repeats and never cross documents.
    """
    ship_code(docs.sparkSession)
    id_field = T.StructField("id", docs.schema["doc_id"].dataType)
    long = lambda *names: [T.StructField(n, T.LongType()) for n in names]
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    runs = cut(texts.mapInArrow(_anchors, T.StructType([id_field, *long("anchor", "first", "last")])))
    # Written first: Spark splits a very common anchor in the join only if no aggregate feeds it directly.
    twice = cut(runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"))
    listed = runs.join(twice, "anchor").groupBy("id").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs"))
    around = cut(texts.join(listed, "id").select("id", "text", "runs").mapInArrow(
        _surroundings, T.StructType([id_field, T.StructField("around", T.BinaryType()), *long("anchor", "first"), T.StructField("body", T.BinaryType())])))

    single = around.groupBy("around", "anchor").agg(F.count(F.lit(1)).alias("copies"), F.first("body", ignorenulls=True).alias("body"))
    sizes = cut(around.select("around", "anchor").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("n")))
    groups = max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_ROWS))
    single = cut(single.join(sizes, "anchor"))
    schema = T.StructType([T.StructField("around", T.BinaryType()), *long("begin", "end")])
    found = (single.filter(F.col("n") <= HOT_ROWS).select("around", "copies", "body", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
             .groupBy("group").applyInArrow(_repeats, schema))
    ranges = found.union(_hot_repeats(single.filter(F.col("n") > HOT_ROWS).select("around", "body", "copies")))
    return (around.select("id", "around", "first").join(ranges, "around")
            .groupBy("id").agg(F.collect_list(F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))).alias("ranges")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document (doc_id, text) without its repeated passages.

    Returns (doc_id, n_bytes, n_removed, n_spans, kept_sha256): removed bytes, the number of
    removed runs and the SHA-256 of the other bytes.  Null and short texts lose nothing.
    Rows are told apart by doc_id.
    """
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept_sha256", T.StringType())])
    return (docs.select("doc_id", "text").join(cut(repeated_ranges(docs)).withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "text", "ranges").mapInArrow(_without, schema))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
