"""Connected components of link tables, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.materialize import cut


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or not larger) neighbours to the least node of its neighbourhood."""
    sides = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if larger else links
    sides = sides.toDF("node", "other")
    least = sides.groupBy("node").agg(F.min("other").alias("_least")).select("node", F.least("node", "_least").alias("least"))
    tied = sides.join(least, "node")
    if larger:
        tied = tied.filter(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        tied = (tied.select(F.col("other").alias("high"), F.col("least").alias("low"))
                .union(least.select(F.col("node").alias("high"), F.col("least").alias("low"))))
    return tied.filter(F.col("high") != F.col("low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Components of undirected links given as two id columns: (id, component_id).

    The component is its smallest id.  Ids without a link to another id are left out;
    repeated links, loops and links with a null end change nothing.

    Each round writes its links to the shared folder.  A node with very many links is
    aggregated before the shuffle and joined by a key that Spark can split.  Rounds end when
    every link leads straight to its component's smallest id.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = cut(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    while True:
        roots = stars.select(F.col("low").alias("high")).distinct()
        crossed = stars.groupBy("high").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        if stars.join(roots, "high", "left_semi").isEmpty() and crossed.isEmpty():
            return stars.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(roots.select("high", "high"))
        stars = cut(_star(_star(stars, True), False))
