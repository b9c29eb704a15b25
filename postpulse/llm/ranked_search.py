"""Ranked lexical search: the best documents for each text of a query set, by K2-treaps.

Documents are dealt into ranges.  Within one, terms and documents span a square grid whose
points are a term's impact on a document's score.  The grid is halved in both directions again
and again; every cell that holds points keeps their greatest impact.  An item's terms go down
the cells together, and the document ranges whose impacts sum highest are opened first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code
from postpulse.operators.materialize import cut

#: A term in UTF-8: ASCII letters and digits, and every character beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
TERMS_PER_PASS = 200_000
POINTS_PER_RANGE = 1_000_000
OPEN_AT_ONCE = 256


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a text in UTF-8 with A-Z lower-cased, repeats kept."""
    return TERM.findall((text or b"").lower())


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sorted(set(terms_of(t.as_py()))) for t in batch.column(1).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.binary()))], names=["id", "terms"])


def _points(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = terms_of(text.as_py())
                held = {vocabulary[t]: n for t, n in Counter(found).items() if t in vocabulary}
                sizes.append(len(found))
                terms.append(list(held))
                times.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                                             names=["id", "size", "terms", "times"])
    return points


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's documents per term; term -1 stands for documents with any term, -2 for all their terms."""
    counts: Counter[int] = Counter()
    for batch in batches:
        sizes, terms = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
        counts.update({-1: int(np.count_nonzero(sizes)), -2: int(sizes.sum())})
        held, n = np.unique(terms, return_counts=True)
        counts.update(dict(zip(held.tolist(), n.tolist(), strict=True)))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())], names=["term", "n"])


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero before each of the 32 low bits."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """Cells of a term-document grid that hold points, each with its greatest impact and its quarters.

    Cell 0 is empty and its own quarters; the last cell is the whole grid.  Quarter ``2 r + c``
    lies in half ``r`` of the terms and half ``c`` of the documents.
    """

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray) -> None:
        self.depth = max(1, int(max(terms.max(initial=0), documents.max(initial=0))).bit_length())
        codes = _spread(terms) << np.uint64(1) | _spread(documents)
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        peaks, quarters, first = [np.zeros(1, np.int64), best], [np.zeros((1 + len(codes), 4), np.int32)], 1
        for _ in range(self.depth):
            above = codes >> np.uint64(2)
            starts = np.flatnonzero(np.diff(above, prepend=above[:1] + np.uint64(1)))
            cell = np.cumsum(np.bincount(starts, minlength=len(codes))) - 1
            held = np.zeros((len(starts), 4), np.int32)
            held[cell, (codes & np.uint64(3)).astype(int)] = first + np.arange(len(codes))
            first += len(codes)
            codes, best = above[starts], np.maximum.reduceat(best, starts)
            peaks.append(best)
            quarters.append(held)
        self.peaks, self.quarters = np.concatenate(peaks), np.concatenate(quarters)

    def best(self, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents with the highest sums of impacts over ``terms``: (documents, sums).

        Equal sums go by the lower document.  Ranges are opened from the highest bound down,
        many at once, until no bound can enter the best k.
        """
        level, column = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.full((1, len(terms)), len(self.peaks) - 1, np.int32)
        bound = self.peaks[cells].sum(axis=1)
        documents, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        while len(bound):
            order = np.argpartition(-bound, OPEN_AT_ONCE)[:OPEN_AT_ONCE] if len(bound) > OPEN_AT_ONCE else np.arange(len(bound))
            rest = np.ones(len(bound), bool)
            rest[order] = False
            row = terms >> (self.depth - 1 - level[order])[:, None] & 1
            halves = [self.quarters[cells[order], 2 * row + side] for side in (0, 1)]
            below = np.concatenate(halves)
            new = (np.tile(level[order] + 1, 2), np.concatenate([2 * column[order], 2 * column[order] + 1]), below, self.peaks[below].sum(axis=1))
            done = new[0] == self.depth
            documents, sums = np.append(documents, new[1][done]), np.append(sums, new[3][done])
            top = np.lexsort((documents, -sums))[:k]
            documents, sums = documents[top], sums[top]
            level, column, cells, bound = (np.concatenate([old[rest], x[~done]]) for old, x in zip((level, column, cells, bound), new, strict=True))
            least, last = (sums[-1], documents[-1]) if len(sums) == k else (0, -1)
            open_ = (bound > max(least, 0)) | (bound == least) & (column << (self.depth - level) < last)
            level, column, cells, bound = level[open_], column[open_], cells[open_], bound[open_]
        return documents[sums > 0], sums[sums > 0]


def _impacts(terms: np.ndarray, times: np.ndarray, sizes: np.ndarray, weights: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """Whole-number impact of each point: its term's weight times a frequency that saturates with repeats and length."""
    length = 10 + 90 * sizes * documents // max(all_terms, 1)
    return weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length))


def _search(items: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, all_terms: int, k: int) -> Callable[[pa.Table], pa.Table]:
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        held = rows.column("terms").combine_chunks()
        place = np.repeat(np.arange(len(rows)), np.diff(held.offsets.to_numpy()))
        terms, times = held.flatten().to_numpy().astype(np.int64), rows.column("times").combine_chunks().flatten().to_numpy()
        impacts = _impacts(terms, times, rows.column("size").to_numpy()[place], weights, documents, all_terms)
        some = impacts > 0
        treap = Treap(terms[some], place[some], impacts[some])
        found = [(number, *treap.best(own, k)) for number, own in items] if some.any() else []
        join = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table({"item": join(np.full(len(d), number) for number, d, _ in found), "id": rows.column("id").take(pa.array(join(d for _, d, _ in found))),
                         "score": join(s for _, _, s in found)})
    return search


def _passes(items: DataFrame) -> tuple[DataFrame, int]:
    """Deal items into passes whose terms fit one task together, unless one item alone has more."""
    passes = 1
    while True:
        dealt = items.withColumn("pass", F.pmod(F.xxhash64("item"), F.lit(passes)))
        held = dealt.groupBy("pass").agg(F.sum(F.size("terms")).alias("terms"), F.count(F.lit(1)).alias("items"))
        if held.filter((F.col("terms") > TERMS_PER_PASS) & (F.col("items") > 1)).isEmpty():
            return dealt, passes
        passes *= 2


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each item (item_id, text).

    A score sums, over an item's distinct terms, the term's rarity times its saturated
    frequency in the document, in whole numbers.  Returns (item_id, rank, doc_id, score), ranks
    from 1; equal scores go by the lower doc_id, and documents that share no telling term with
    an item are not ranked.  Null and empty texts have no terms.  Rows with one item_id are
    one item; each row of documents is one document.

    Every pass over the documents serves as many items as have 200,000 terms together; only
    these terms travel to the tasks.  Each range of documents returns its own best k.
    """
    ship_code(docs.sparkSession)
    field = lambda name, kind: T.StructField(name, kind)
    longs = T.ArrayType(T.LongType())
    listed = items.select("item_id", "text").mapInArrow(_item_terms, T.StructType([field("id", items.schema["item_id"].dataType), field("terms", T.ArrayType(T.BinaryType()))]))
    stored = cut(listed.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).withColumn("item", F.monotonically_increasing_id()))
    dealt, passes = _passes(stored)
    id_field = field("id", docs.schema["doc_id"].dataType)
    best = []
    for number in range(passes):
        asked = [(r["item"], [bytes(t) for t in r["terms"]]) for r in dealt.filter(F.col("pass") == number).select("item", "terms").collect()]
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in asked for t in terms}))}
        points = cut(docs.select("doc_id", "text").mapInArrow(_points(vocabulary), T.StructType([id_field, field("size", T.LongType()), field("terms", T.ArrayType(T.IntegerType())), field("times", longs)])))
        counts = dict(points.select("size", "terms").mapInArrow(_counts, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents, all_terms = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
        ranges = max(1, -(-sum(n for t, n in counts.items() if t >= 0) // POINTS_PER_RANGE))
        own = [(item, np.array([vocabulary[t] for t in terms], np.int64)) for item, terms in asked if terms]
        best.append(points.filter(F.size("terms") > 0).groupBy(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(ranges)).alias("range"))
                    .applyInArrow(_search(own, weights, documents, all_terms, k), T.StructType([field("item", T.LongType()), id_field, field("score", T.LongType())])))
    found = best[0]
    for more in best[1:]:
        found = found.union(more)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(stored.select("item", F.col("id").alias("item_id")), "item").select("item_id", "rank", F.col("id").alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
