"""Near-duplicate documents: a Jaccard join on word sequences with Bayesian pruning of candidates."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from postpulse.llm.components import components, local_components
from postpulse.llm.shipping import ship_code
from postpulse.operators.materialize import cut

WORDS = 5
BANDS, BAND_HASHES = 32, 4
TOLERANCE = 1e-9
BLOCK_ROWS = 200
BLOCK_GRAMS = 1_000_000
WORD = re.compile(r"\w+")
MEMO_WORDS = 100_000
_numbers = np.random.default_rng(23)
MULTIPLIERS = _numbers.integers(1, 1 << 31, BANDS * BAND_HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
FLIPS = _numbers.integers(0, 1 << 32, BANDS * BAND_HASHES, np.uint32)
BAND_MULTIPLIERS = _numbers.integers(1, 1 << 63, BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hash of each word, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > MEMO_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


@cache
def word_hashes() -> WordHashes:
    return WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five lower-cased words.

    A shorter text is one run of all its words; a text without words has none.
    """
    found = WORD.findall((text or "").lower())
    words = np.fromiter(map(word_hashes().__getitem__, found), np.uint64, len(found))
    if not len(words):
        return words
    runs, width = np.zeros(max(len(words) - WORDS + 1, 1), np.uint64), min(WORDS, len(words))
    for k in range(width):
        runs = (runs ^ words[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The least 32-bit value of the set under each of 128 hash functions."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(short), 1024):
        least = np.minimum(least, ((short[start:start + 1024, None] ^ FLIPS) * MULTIPLIERS).min(axis=0))
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key per band of four MinHash values; equal bands give equal keys."""
    mixed = (signature.reshape(*signature.shape[:-1], BANDS, BAND_HASHES).astype(np.uint64) + np.uint64(1)) * BAND_MULTIPLIERS
    return np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(31)), axis=-1).view(np.int64)


def least_matches(hashes: int, similarity: float, tolerance: float) -> int:
    """The fewest equal MinHash values out of ``hashes`` that keep a pair alive.

    With a uniform prior, the similarity's posterior after m of n matches is
    Beta(m + 1, n - m + 1), which exceeds s as often as n + 1 draws of chance s give m hits at most.
    """
    chance = 0.0
    for m in range(hashes + 1):
        chance += comb(hashes + 1, m) * similarity**m * (1 - similarity) ** (hashes + 1 - m)
        if chance >= tolerance:
            return m
    return hashes


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, bands, grams_held = [], [], []
        for text in batch.column(1):
            grams = shingles(text.as_py())
            sets.append(blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            bands.append(band_keys(minhashes(grams)) if len(grams) else None)
            grams_held.append(len(grams))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(grams_held, pa.int64())], names=["id", "set", "bands", "grams"])


def linked_pairs(sets: list[np.ndarray], sides: np.ndarray | None, pools: np.ndarray, band: int, similarity: float,
                 tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets that this group has to find and whose Jaccard similarity suffices.

    With a ``band`` these are the pairs that share it as their first band and are not in one
    pool (numbered from 0; -1 for none); with band -1, those in one pool.

    MinHash values are compared sixteen at a time; a pair is dropped once the posterior
    probability of reaching ``similarity`` falls below ``tolerance``.  The rest are
    verified on the whole sets.  With ``sides`` only pairs between two sides count.
    """
    signatures = np.stack([minhashes(s) for s in sets])
    keys, sizes = band_keys(signatures), np.array([len(s) for s in sets])
    needed = {n: least_matches(n, similarity, tolerance) for n in range(16, len(MULTIPLIERS) + 1, 16)}
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends, held = np.cumsum(sizes), np.zeros(len(values), bool)
    left, right = [], []
    for i in range(len(sets)):
        j = np.arange(i + 1, len(sets))
        if sides is not None:
            j = j[sides[j] != sides[i]]
        j = j[np.minimum(sizes[j], sizes[i]) >= similarity * np.maximum(sizes[j], sizes[i])]
        pooled = (pools[j] == pools[i]) & (pools[i] >= 0)
        j = j[pooled] if band < 0 else j[~pooled & (keys[j, band] == keys[i, band]) & ~(keys[j, :band] == keys[i, :band]).any(axis=1)]
        matches = np.zeros(len(j), int)
        for n, least in needed.items():
            matches += (signatures[j, n - 16:n] == signatures[i, n - 16:n]).sum(axis=1)
            j, matches = j[matches >= least], matches[matches >= least]
        if len(j):
            own = places[ends[i] - sizes[i]:ends[i]]
            held[own] = True
            shared = np.array([np.count_nonzero(held[places[ends[k] - sizes[k]:ends[k]]]) for k in j])
            held[own] = False
            j = j[shared >= similarity * (sizes[i] + sizes[j] - shared) - 1e-9]
            left.append(np.full(len(j), i))
            right.append(j)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.empty(0, int), np.empty(0, int))


def _compare(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "text"])
        ids, copies, sides = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["side"].to_numpy()
        one_block = rows["low"].iloc[0] == rows["high"].iloc[0]
        i, j = linked_pairs([shingles(t) for t in rows["text"]], None if one_block else sides, pd.factorize(rows["pool"])[0], int(rows["band"].iloc[0]), similarity)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root, linked = local_components(len(ids), i, j), links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return compare


def pools_of(members: DataFrame, large: DataFrame) -> DataFrame:
    """Pools of texts that meet in large buckets again and again: (id, pool, n, total).

    A big group of near copies fills a large bucket in most bands.  Its texts are then compared
    once, in one pool, instead of once per band.  Buckets that share a text are pooled if the
    pool has no more pairs than its buckets have together; the others are left as they are.
    """
    meeting = members.join(large, ["band", "key"])
    tied = cut(components(meeting.select("id", "first")).join(meeting.select("id", "grams").distinct(), "id"))
    squared = F.col("n").cast("double") * F.col("n")
    sizes = tied.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"), F.sum("grams").alias("total"))
    pairs = large.join(tied, F.col("first") == F.col("id")).groupBy("component_id").agg(F.sum(squared).alias("pairs"))
    worth = sizes.join(pairs, "component_id").filter(squared <= F.col("pairs"))
    return cut(tied.join(worth, "component_id").select("id", F.col("component_id").alias("pool"), "n", "total"))


def near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents (doc_id, text) whose sets of five-word runs are alike.

    Returns (doc_id, class_id, n_links, kept), one row per row: the smallest doc_id reachable
    by links of at least ``similarity``, the number of other documents linked directly, and
    whether the row is its class's smallest.  Texts without words, null ones too, link with
    nothing.  Texts with equal sets are joined once and counted each.

    Texts meet in buckets of equal MinHash bands, which miss a pair at the threshold once in
    twenty million times.  Buckets with the same members are compared once, and
    so are large ones that overlap (see ``pools_of``); groups of many or long texts are compared in pairs of blocks.  Tasks return counts and a spanning set of links, never all pairs.
    """
    ship_code(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType
    sketches = cut(docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(_sketch, T.StructType([T.StructField("id", id_type), T.StructField("set", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("grams", T.LongType())])))
    single = cut(sketches.filter(F.col("set").isNotNull()).groupBy("set").agg(F.min(F.struct("id", "bands", "grams")).alias("one"), F.count(F.lit(1)).alias("copies"))
                 .select("set", "one.id", "one.bands", "one.grams", "copies"))
    members = single.select("id", "copies", "grams", F.posexplode("bands").alias("band", "key"))
    hashed = F.xxhash64("id").cast("decimal(20,0)")
    buckets = cut(members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("n"), F.sum(hashed).alias("_sum"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("_xor"), F.min("id").alias("first"), F.sum("grams").alias("total"))
                  .filter("n > 1").groupBy("n", "_sum", "_xor").agg(F.min(F.struct("band", "key", "first", "total")).alias("b")).select("b.*", "n"))
    pools = pools_of(members, buckets.filter(F.col("n") > BLOCK_ROWS))
    in_pool = pools.select("id", "pool")
    apart = (buckets.join(in_pool.withColumnRenamed("id", "first"), "first", "left")
             .filter(F.col("pool").isNull() | (F.col("n") <= BLOCK_ROWS)).select("band", "key", "n", "total"))
    groups = (members.drop("grams").join(apart, ["band", "key"]).join(in_pool, "id", "left")
              .unionByName(single.select("id", "copies").join(pools, "id").select("*", F.lit(-1).alias("band"), F.xxhash64("pool").alias("key"))))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("total") / BLOCK_GRAMS)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int")
    placed = (groups.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .select("id", "copies", "pool", "band", "key", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"), F.col("_own").alias("side")))
    linked = cut(placed.join(docs.select(F.col("doc_id").alias("id"), "text"), "id")
                 .groupBy("band", "key", "low", "high").applyInPandas(_compare(similarity), T.StructType([T.StructField("id", id_type), T.StructField("links", T.LongType()), T.StructField("root", id_type)])))
    tied = components(linked.select("id", "root"))
    classes = (single.select("set", "id", "copies").join(linked.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(tied, "id", "left")
               .select("set", F.coalesce("component_id", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (sketches.select("id", "set").join(classes, "set", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_copies(spark.read.parquet(f"{base}/documents.parquet"))
