"""Temperature mixing of sources: flatten their shares to a target entropy and deal blocks to match."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.materialize import cut

PROBES = 16
HASH_BUCKETS = 4096


def _entropies(shares: DataFrame, exponents: list[float]) -> dict[float, float]:
    """Entropy of the weights p^a / sum(p^a) for each exponent a."""
    power = F.pow(F.col("share"), F.col("a"))
    sums = (shares.withColumn("a", F.explode(F.array(*map(F.lit, exponents)))).groupBy("a")
            .agg(F.sum(power).alias("z"), F.sum(power * F.log("share")).alias("zl")))
    return {r["a"]: math.log(r["z"]) - r["a"] * r["zl"] / r["z"] for r in sums.collect()}


def find_exponent(shares: DataFrame, target_entropy: float, max_repeats: float) -> float:
    """The exponent closest to 1 whose weights reach ``target_entropy``, found by bisection.

    Each pass halves the interval several times at once by probing evenly spaced exponents in
    one job.  Repeating documents more than ``max_repeats`` times is worse than missing the
    target: the exponent never falls below what that limit allows.
    """
    least, most = shares.agg(F.min("share"), F.max("share")).first()
    floor = max(0.0, 1 - math.log(max_repeats) / math.log(most / least)) if most and most > least else 0.0
    if not most or _entropies(shares, [1.0])[1.0] >= target_entropy:
        return 1.0
    low, high = 0.0, 1.0  # the target is reached at low (or nowhere) and missed at high
    for _ in range(5):
        probes = [low + (high - low) * i / PROBES for i in range(PROBES + 1)]
        found = _entropies(shares, probes)
        low = max([a for a in probes if found[a] >= target_entropy - 1e-12], default=0.0)
        high = min(high, low + (high - low) / PROBES if low == 0 else probes[min(PROBES, probes.index(low) + 1)])
    return max(low, floor)


def source_plan(units: DataFrame, entropy_share: float, max_repeats: float) -> DataFrame:
    """Weight and number of passes of each source: (source, held, weight, repeats, budget).

    The budget is the smallest number of bytes at which the weights use every document at
    least once, so flattening repeats small sources and drops nothing.
    """
    held = cut(units.groupBy("source").agg(F.sum("n_bytes").alias("held")))
    total, sources = held.agg(F.sum("held"), F.count_if(F.col("held") > 0)).first()
    shares = held.filter(F.col("held") > 0).withColumn("share", F.col("held") / F.lit(float(total or 1)))
    a = find_exponent(shares, entropy_share * math.log(max(sources, 1)), max_repeats)
    norm, budget = shares.agg(F.sum(F.pow("share", F.lit(a))), F.max(F.pow("share", F.lit(1 - a)))).first()
    weight = F.pow(F.col("held") / F.lit(float(total or 1)), F.lit(a)) / F.lit(norm or 1.0)
    budget = (budget or 1.0) * (norm or 1.0) * (total or 0)
    return held.select("source", "held", F.when(F.col("held") > 0, weight).otherwise(0.0).alias("weight"),
                       F.when(F.col("held") > 0, F.greatest(F.lit(1.0), F.round(weight * budget / F.col("held"), 9))).otherwise(1.0).alias("repeats"),
                       F.lit(float(budget)).alias("budget"))


def mix_sources(docs: DataFrame, entropy_share: float = 0.95, max_repeats: float = 4.0,
                block_bytes: int = 4_000_000, seed: int = 17) -> DataFrame:
    """Deal documents (doc_id, text, source) into blocks in which sources have their target weights.

    Shares of the corpus are flattened until their entropy is ``entropy_share`` of the largest
    possible one, within ``max_repeats``.  Every source then goes through its documents in a
    new random order per pass; its last pass stops once its budget is met.  Blocks cut all
    sources at the same rates, so each holds the weights.

    Returns (doc_id, source, pass, block, n_bytes, weight), one row per use of a document;
    pass 0 holds every row.  A null source is a source of its own.  Sizes are in
    bytes of UTF-8, which follow the number of tokens in any script.  Empty texts, null ones too, are used once.
    """
    units = cut(docs.select("doc_id", "source", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    plan = source_plan(units, entropy_share, max_repeats)
    uses = (units.alias("u").join(plan.alias("p"), F.col("u.source").eqNullSafe(F.col("p.source")))
            .select("u.*", "held", "weight", "repeats", "budget")
            .withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("repeats") - 1).cast("int"))))
            .withColumn("_order", F.xxhash64("doc_id", "pass", F.lit(seed)))
            .withColumn("_bucket", F.pmod("_order", F.lit(HASH_BUCKETS))))
    # Bytes before each use: those of earlier hash buckets, then those before it in its own bucket.
    sums = uses.groupBy("source", "pass", "_bucket").agg(F.sum("n_bytes").alias("_sum"))
    earlier = Window.partitionBy("source", "pass").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("source", "pass", "_bucket").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("pass") * F.col("held") + F.col("_start") + F.col("_within")
    blocks = F.greatest(F.lit(1.0), F.ceil(F.col("budget") / block_bytes))
    return (uses.withColumn("_within", F.coalesce(F.sum("n_bytes").over(within), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("pass") == F.col("_p")) & (F.col("_bucket") == F.col("_b")))
            .withColumn("_at", F.coalesce(F.try_divide(before, F.col("repeats") * F.col("held")), F.lit(0.0)))
            .filter((F.col("pass") == 0) | (F.col("_at") < 1))
            .select("doc_id", "source", "pass", F.least(F.floor(F.col("_at") * blocks), blocks - 1).cast("long").alias("block"), "n_bytes", "weight"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents dealt into blocks of flattened source weights."""
    return mix_sources(spark.read.parquet(f"{base}/documents.parquet"))
