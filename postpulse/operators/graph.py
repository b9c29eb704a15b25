"""Graph jobs over accounts and hashtags: PageRank and connected components.

Each iteration is one join of an edge table with a node table and one
aggregation, all on Spark.  Lineage is cut with ``checkpoint()`` into the
session's shared checkpoint folder every few steps, so a lost executor
recomputes at most those steps and query plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.components import components
from postpulse.operators.enrich import hashtags_of, mentions_of
from postpulse.operators.materialize import checkpoint_step, cut


def repost_edges(raw: DataFrame) -> DataFrame:
    """Weighted edges from a post's author to the reposted original's author.

    Self-reposts and rows without either name are left out.
    """
    src, dst = F.col("user.screen_name"), F.col("retweeted_status.user.screen_name")
    return (raw.filter(src.isNotNull() & dst.isNotNull() & (src != dst))
            .groupBy(src.alias("src"), dst.alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 1000) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, w)``; returns ``(node, score)``.

    An out-edge passes the share ``w / out-weight`` of its node's score; nodes
    without out-edges spread their score evenly over all nodes.  Steps run
    until one more step changes the scores by less than ``tol`` in total (L1).

    Each step checkpoints its scores to the shared folder, so plans never
    grow with the step count and a lost executor costs at most one step; one
    small aggregate then sums the change and the score held by sink nodes,
    which the next step spreads.
    """
    spark, edges = edges.sparkSession, cut(edges)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    all_nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = checkpoint_step(all_nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("_src")), "node", "left")
                 .select("node", F.col("_src").isNull().alias("is_sink")))
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    shares = checkpoint_step(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))

    ranks = checkpoint_step(nodes.withColumn("score", F.lit(1.0 / n)))
    dangling = ranks.agg(F.sum(F.when(F.col("is_sink"), F.col("score")).otherwise(0.0))).first()[0] or 0.0
    for _ in range(max_iter):
        passed = (shares.join(ranks.select(F.col("node").alias("src"), "score"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("_in")))
        base = (1 - damping) / n + damping * dangling / n
        new = (nodes.join(passed, "node", "left")
               .select("node", "is_sink", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("score")))
        new = checkpoint_step(new)
        stats = (new.join(ranks.select("node", F.col("score").alias("_old")), "node")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("change"),
                      F.sum(F.when(F.col("is_sink"), F.col("score")).otherwise(0.0)).alias("dangling"))
                 .first())
        ranks, dangling = new, stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tol:
            return ranks.select("node", "score")
    raise RuntimeError(f"scores did not settle in {max_iter} steps")


def tag_links(raw: DataFrame) -> DataFrame:
    """Undirected links joining each post's distinct tags to the post's smallest tag.

    A star per post connects the same tags as all pairs would, with one link per
    tag instead of one per pair.
    """
    tags = raw.select(F.array_sort(F.array_distinct(hashtags_of())).alias("t")).filter(F.size("t") >= 2)
    star = tags.select(F.col("t")[0].alias("a"), F.explode(F.slice("t", 2, 1 << 30)).alias("b")).distinct()
    return star.union(star.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component: ``(node, component)``.

    A component that holds nearly all nodes is tied together without joining on its label.
    """
    tied = components(links).withColumnRenamed("id", "node")
    return nodes.select("node").join(tied, "node", "left").select("node", F.coalesce("component_id", "node").alias("component"))


def mention_links(raw: DataFrame) -> DataFrame:
    """Undirected, weighted links between an author and each account they mention."""
    pairs = (raw.filter(F.col("user.screen_name").isNotNull())
             .select(F.col("user.screen_name").alias("a"), F.explode(mentions_of()).alias("b"))
             .filter(F.col("a") != F.col("b")))
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.select(F.inline(both)).groupBy("a", "b").agg(F.count(F.lit(1)).cast("double").alias("w"))
