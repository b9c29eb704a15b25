"""Communities of a weighted graph: groups with more links inside than chance would give them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.materialize import checkpoint_step, cut

#: Rounds and levels go on while they raise the modularity, which is at most 1, by this much.
LEAST_GAIN = 1e-3
#: Coin tosses drawn for each node at once, one for every two rounds; a longer level starts over with the first.
TOSSES = 62


def _number(links: DataFrame) -> DataFrame:
    """The nodes with ids that rise with their names, and their coin tosses as bits: ``(name, node, tosses)``."""
    tosses = [F.shiftleft(F.pmod(F.xxhash64("name", F.lit(k)), F.lit(2)), k) for k in range(TOSSES)]
    return cut(links.select(F.col("a").alias("name")).distinct().orderBy("name")
               .select("name", F.monotonically_increasing_id().alias("node"), reduce(Column.bitwiseOR, tosses).alias("tosses")))


def move_nodes(links: DataFrame, tosses: DataFrame, total: float, least_gain: float = LEAST_GAIN) -> tuple[DataFrame, float]:
    """Move nodes between communities while that raises the modularity: (node, label), and what was reached.

    Every node starts alone.  In each round half of the nodes go to the neighbouring
    community that gains most by them, or stay, and in the next the other half; the halves are
    drawn anew each time, by ``tosses`` (node, tosses), as neighbours that always move together may
    swap places for ever.  Three rounds without a gain end it, and the best round's labels count.

    The links carry their node's degree and the neighbours bring their community's, so that a
    round shuffles the links only to meet the neighbours' labels and to be summed.
    """
    loops = links.filter(F.col("a") == F.col("b")).agg(F.sum("w")).first()[0] or 0.0
    degrees = links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("degree"))
    labels = checkpoint_step(degrees.join(tosses, "node").withColumn("label", F.col("node")))
    apart = cut(links.filter(F.col("a") != F.col("b")).join(labels.select(F.col("node").alias("a"), "degree"), "a"))
    best, reached, step, idle = labels, -1.0, 0, 0
    while True:
        placed = labels.join(labels.groupBy("label").agg(F.sum("degree").alias("held")), "label")
        ties = (apart.join(placed.select(F.col("node").alias("b"), "label", "held"), "b")
                .select(F.col("a").alias("node"), "label", "degree", "held", "w", F.lit(None).cast("long").alias("tosses"))
                .union(placed.select("node", "label", "degree", "held", F.lit(0.0), "tosses"))
                .groupBy("node", "label").agg(F.sum("w").alias("tied"), *(F.max(c).alias(c) for c in ("degree", "held", "tosses"))))
        own = F.col("tosses").isNotNull()  # only a node's own community comes with them
        gain = F.col("tied") - F.col("degree") * (F.col("held") - F.when(own, F.col("degree")).otherwise(0.0)) / total
        # Of equal gains the node's own community counts first.
        wish = checkpoint_step(ties.groupBy("node").agg(
            F.max(F.struct(F.round(gain, 9).alias("gain"), own.alias("stays"), "label"))["label"].alias("next"), F.max("degree").alias("degree"),
            F.max("tosses").alias("tosses"), *(F.max(F.when(own, F.col(c))).alias(to) for c, to in (("label", "own"), ("tied", "inside"), ("held", "held")))))
        inside, held = wish.agg(F.sum("inside"), F.sum(F.col("degree") * F.col("held"))).first()
        quality = (inside + loops) / total - held / total ** 2
        idle = 0 if quality > reached + least_gain else idle + 1
        if quality > reached:
            best, reached = labels, quality
        if idle == 3:
            return best.select("node", "label"), reached
        moves = F.shiftright("tosses", step // 2 % TOSSES).bitwiseAND(1) == step % 2
        labels = wish.select("node", "degree", "tosses", F.when(moves, F.col("next")).otherwise(F.col("own")).alias("label"))
        step += 1


def communities(links: DataFrame, least_gain: float = LEAST_GAIN) -> DataFrame:
    """Communities over links ``(a, b, w)`` given in both directions: ``(node, community)``.

    Nodes are moved until the modularity settles.  Each community then becomes one node of a smaller
    graph, which is treated likewise, until a level gains nothing.  A community is named
    after its smallest node.
    """
    links = cut(links)
    total = links.agg(F.sum("w")).first()[0]
    if total is None:
        return links.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct()

    def renamed(links: DataFrame, to: DataFrame) -> DataFrame:
        """The links with both ends replaced by way of ``to`` (old, new)."""
        return links.join(to.toDF("a", "_a"), "a").join(to.toDF("b", "_b"), "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"), "w")

    nodes = _number(links)
    links, members, reached = cut(renamed(links, nodes.select("name", "node"))), nodes.select("node", F.col("node").alias("label")), -1.0
    while True:
        labels, quality = move_nodes(links, nodes.select("node", "tosses"), total, least_gain)
        if quality <= reached + least_gain:
            break
        reached = quality
        members = checkpoint_step(members.join(labels.toDF("label", "to"), "label").select("node", F.col("to").alias("label")))
        links = cut(renamed(links, labels).groupBy("a", "b").agg(F.sum("w").alias("w")))
    first = members.groupBy("label").agg(F.min("node").alias("first")).join(nodes.select(F.col("node").alias("first"), F.col("name").alias("community")), "first")
    return members.join(first, "label").join(nodes, "node").select(F.col("name").alias("node"), "community")
