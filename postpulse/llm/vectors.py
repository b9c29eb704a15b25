"""Near-duplicate vectors: an exact threshold join by dual traversal of cover trees."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.components import components, local_components
from postpulse.llm.shipping import ship_code
from postpulse.operators.materialize import cut

BLOCK_ROWS = 1_000
CHILDREN = 32
LEAF_ROWS = 48
SLACK = 1e-7


@dataclass
class Cover:
    """A node of a cover tree: its members lie within ``radius`` of ``center``."""

    center: np.ndarray
    members: np.ndarray
    radius: float
    children: list[Cover] = field(default_factory=list)


def cover_tree(points: np.ndarray, members: np.ndarray | None = None) -> Cover:
    """Nested covers: each level's centres cover their node's members within half its radius."""
    members = np.arange(len(points)) if members is None else members
    away = np.linalg.norm(points[members] - points[members[0]], axis=1)
    node = Cover(points[members[0]], members, float(away.max()))
    if len(members) > LEAF_ROWS and node.radius > SLACK:
        rest = members
        while len(rest):
            near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= node.radius / 2
            node.children.append(cover_tree(points, rest[near]))
            rest = rest[~near]
    return node


def dual_traversal(points: np.ndarray, one: Cover, other: Cover, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs with a cosine of at least ``similarity`` between two trees over the same unit vectors.

    Two nodes are dropped when their centres lie farther apart than both radii and the
    threshold distance together.  Within one tree each pair is found once.
    """
    reach, found, open_pairs = np.sqrt(2 - 2 * similarity) + SLACK, [], [(one, other)]
    while open_pairs:
        a, b = open_pairs.pop()
        if not a.children and not b.children:
            i, j = np.nonzero(points[a.members] @ points[b.members].T >= similarity)
            i, j = a.members[i], b.members[j]
            if a is b:
                i, j = i[i < j], j[i < j]
            found.append((i, j))
            continue
        left, right = a.children or [a], b.children or [b]
        apart = 2 - 2 * np.stack([x.center for x in left]) @ np.stack([x.center for x in right]).T
        bound = np.array([x.radius for x in left])[:, None] + np.array([x.radius for x in right]) + reach
        near = np.sqrt(np.maximum(apart, 0)) <= bound
        open_pairs += [(left[i], right[j]) for i, j in zip(*np.nonzero(np.triu(near) if a is b else near), strict=True)]
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))




def _squared(x: str, y: str) -> Column:
    return F.aggregate(F.zip_with(x, y, lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda s, v: s + v)


def _nodes(rows: DataFrame) -> DataFrame:
    """Size, centre and covering radius of each node, and up to 32 of its vectors by hash."""
    part = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(CHILDREN))
    sample = cut(rows.groupBy("node", part.alias("part")).agg(F.min(F.struct(F.xxhash64("id"), "vector"))["vector"].alias("one"), F.count(F.lit(1)).alias("n"))
                 .groupBy("node").agg(F.sum("n").alias("size"), F.collect_list("one").alias("sample"))
                 .withColumn("center", F.col("sample")[0]))  # stored, as another evaluation may list the vectors in another order
    near = rows.join(sample.select("node", "center"), "node").groupBy("node").agg(F.sqrt(F.max(_squared("vector", "center"))).alias("radius"))
    return cut(sample.join(near, "node"))


def _deal(rows: DataFrame, nodes: DataFrame, by_center: bool, reach: float) -> DataFrame:
    """Split large nodes: by the nearest of their sampled vectors, or evenly where these no longer part them."""
    parts = F.ceil(F.col("size") / BLOCK_ROWS).cast("int")
    centers = F.when((F.col("radius") > reach) & F.lit(by_center), F.slice("sample", F.lit(1), F.least(parts, F.lit(CHILDREN))))
    large = nodes.filter(F.col("size") > BLOCK_ROWS).select("node", parts.alias("parts"), centers.alias("centers"))
    nearest = F.array_min(F.transform("centers", lambda c, i: F.struct(_squared("vector", c).alias("d"), i.alias("i"))))["i"]
    child = F.coalesce(nearest, F.pmod(F.xxhash64("id", F.lit(5)), "parts"), F.lit(0)).cast("string")
    return rows.join(large, "node", "left").select("id", "copies", "vector", F.col("node").alias("parent"), F.concat_ws(".", "node", child).alias("node"))


def _near_pairs(pairs: DataFrame, nodes: DataFrame, reach: float) -> DataFrame:
    """The pairs of nodes (a, b) whose covering radii let them hold a link."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.struct("center", "radius").alias(f"_{name}"))
    apart = F.sqrt(_squared("_a.center", "_b.center"))
    return cut(pairs.join(side("a"), "a").join(side("b"), "b").filter(apart <= F.col("_a.radius") + F.col("_b.radius") + reach).select("a", "b"))


def _compare(similarity: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        points, ids, copies = np.stack(rows["vector"]), rows["id"].to_numpy(), rows["copies"].to_numpy()
        trees = [cover_tree(points, at) for at in rows.groupby("side").indices.values()]
        i, j = dual_traversal(points, trees[0], trees[-1], similarity)
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = local_components(len(ids), i, j)
        linked = links > 0
        return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[root[linked]]})
    return compare


def close_vectors(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """Exact near duplicates among vectors (vec_id, embedding, label) with equal labels.

    Returns (vec_id, n_links, component_id, kept): the number of other vectors whose cosine
    is at least ``similarity`` in double precision, the smallest vec_id reachable by such
    links, and whether that is the row's own.  A null label, and a vector that is null,
    empty, zero or holds null or non-finite numbers, link with nothing; nor do vectors
    of different lengths.  Repeated vectors are joined once and counted each.

    Vectors are dealt to nested nodes until these are small.  Pairs of nodes are followed
    from the top, and only while their covering radii let them hold a link.  What remains is
    compared by cover trees inside tasks, which return counts and a spanning set of links,
    never all pairs.
    """
    ship_code(vectors.sparkSession)
    reach = float(np.sqrt(2 - 2 * similarity) + SLACK)
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    scaled = F.transform("v", lambda x: x / F.array_max(F.transform("v", F.abs)))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    valid = cut(vectors.filter(F.col("label").isNotNull()).select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
                .filter((F.size("v") > 0) & F.forall("v", number) & F.exists("v", lambda x: x != 0))
                .withColumn("v", scaled).withColumn("vector", F.transform("v", lambda x: x / length)).drop("v"))
    node = F.concat_ws("/", F.col("label").cast("string"), F.size("vector").cast("string"))
    single = cut(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("node", node))

    rows, by_center, largest = single.select("id", "copies", "vector", "node"), True, 0
    pairs = rows.select(F.col("node").alias("a"), F.col("node").alias("b")).distinct()
    while True:
        nodes = _nodes(rows)
        pairs = _near_pairs(pairs, nodes, reach)
        before, largest = largest, nodes.agg(F.max("size")).first()[0] or 0
        if largest <= 2 * BLOCK_ROWS:
            break
        by_center = by_center and (not before or largest < 0.8 * before)
        dealt = cut(_deal(rows, nodes, by_center, reach))
        child = dealt.select("parent", "node").distinct()
        below = lambda name: child.select(F.col("parent").alias(name), F.col("node").alias(f"{name}2"))
        pairs = (pairs.join(below("a"), "a").join(below("b"), "b").filter((F.col("a") != F.col("b")) | (F.col("a2") <= F.col("b2")))
                 .select(F.col("a2").alias("a"), F.col("b2").alias("b")))
        rows = dealt.drop("parent")

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("node"))
    found = cut(sides.join(rows, "node").withColumn("side", F.col("node") == F.col("b")).groupBy("a", "b")
                .applyInPandas(_compare(similarity), T.StructType([T.StructField("id", vectors.schema["vec_id"].dataType), T.StructField("links", T.LongType()), T.StructField("root", vectors.schema["vec_id"].dataType)])))
    repeated = valid.join(single.filter("copies > 1"), ["label", "vector"]).select("vec_id", "id", "copies")
    tied = components(found.select("id", "root").union(repeated.select("vec_id", "id")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    own = repeated.select("vec_id", F.col("id").alias("rep"), (F.col("copies") - 1).alias("others"))
    return (vectors.select("vec_id").join(own, "vec_id", "left").withColumn("id", F.coalesce("rep", "vec_id")).join(links, "id", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("others", F.lit(0))).alias("n_links"))
            .join(tied.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all stored embeddings."""
    return close_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
