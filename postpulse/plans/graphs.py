"""Graph analyses of the archive: repost influence, tag components, mention communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import communities, graph
from postpulse.operators.enrich import hashtags_of
from postpulse.plans.archive_reports import archive


def repost_author_rank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of authors over the weighted repost graph, run to a fixed point."""
    ranks = graph.pagerank(graph.repost_edges(archive(spark, base)))
    return ranks.select(F.col("node").alias("username"), "score")


def hashtag_cooccurrence_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of hashtags linked by appearing in the same post."""
    raw = archive(spark, base)
    nodes = raw.select(F.explode(hashtags_of()).alias("node")).distinct()
    labels = graph.connected_components(nodes, graph.tag_links(raw))
    # One component may hold most tags: its size is joined back in 32 parts.
    part = F.pmod(F.xxhash64("node"), F.lit(32)).cast("int")
    sizes = (labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(31)))))
    return labels.withColumn("_part", part).join(sizes, ["component", "_part"]).select(F.col("node").alias("item"), "component", "size")


def mention_communities(spark: SparkSession, base: str) -> DataFrame:
    """Communities of accounts that mention one another, by modularity."""
    labels = communities.communities(graph.mention_links(archive(spark, base)))
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "community").select(F.col("node").alias("username"), "community", "size")
