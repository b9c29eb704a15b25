"""Archive maintenance: purge deleted posts, upsert posts by id, fold new counts in.

Each step returns new tables rather than changing old ones; callers write the
results to fresh paths, so a failed step leaves the previous version intact
and a repeated step gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.operators.enrich import dedup_by_id

SEQ_BUCKET = 4096
SEQ_RANGES = "bucket bigint, first_seq bigint, last_seq bigint"


def purge_deleted(archive: DataFrame, notices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the archive by delete notices: (kept rows, purged ids with notice seq).

    Kept rows are every archive row whose id no notice names, repeats kept.
    Both sides join on the post id; neither is broadcast, since notices grow
    with the feed.
    """
    named = notices.select("id").distinct()
    kept = archive.join(named, "id", "left_anti")
    purged = (notices.join(archive.select("id").distinct(), "id", "left_semi")
              .select("id", "seq").distinct())
    return kept, purged


def keyed_archive(raw: DataFrame) -> DataFrame:
    """The archive keyed by post id: id, source ``archive``, created_at, username."""
    return (dedup_by_id(raw).select("id", F.lit("archive").alias("source"), "created_at",
                                    "username"))


def upsert_posts(table: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the feed's posts whose id the table lacks; existing rows win.

    A feed id seen on several lines takes the fields of its highest seq.
    Merging the same feed into the result again adds nothing.
    """
    latest = (feed.groupBy("id")
              .agg(F.max_by(F.struct(F.col("created_at").alias("created_at"),
                                     F.col("user.screen_name").alias("username")),
                            F.col("seq")).alias("f"))
              .select("id", F.lit("feed").alias("source"), "f.created_at", "f.username"))
    fresh = latest.join(table.select("id"), "id", "left_anti")
    return table.unionByName(fresh)


def seq_ranges(lines: DataFrame) -> DataFrame:
    """Runs of consecutive seqs, cut at every 4,096th: (bucket, first_seq, last_seq)."""
    seqs = lines.select("seq", F.floor(F.col("seq") / SEQ_BUCKET).alias("bucket")).distinct()
    run = F.col("seq") - F.row_number().over(Window.partitionBy("bucket").orderBy("seq"))
    return (seqs.withColumn("_run", run).groupBy("bucket", "_run")
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")).drop("_run"))


def fold_counts(applied: DataFrame, delta_source: DataFrame, count_fn) -> tuple[DataFrame, DataFrame]:
    """What folding lines into stored counts adds: (partial counts, applied seq ranges).

    ``applied`` holds the ranges of seqs already counted (see ``seq_ranges``).  ``count_fn``
    turns the fresh lines into (window_start, item, n).  Both results are to be appended to
    what is stored, which is never rewritten; sums of the partial counts are the counts.
    Once appended, the same lines add nothing.
    """
    known = F.floor(delta_source["seq"] / SEQ_BUCKET) == applied["bucket"]
    fresh = delta_source.join(applied, known & delta_source["seq"].between(applied["first_seq"], applied["last_seq"]), "left_anti")
    return count_fn(fresh), seq_ranges(fresh)


def majority_labels(labels: DataFrame) -> DataFrame:
    """One label per judged id from its annotators' latest non-null votes.

    Exact repeats count once.  An annotator's latest vote is the one with the
    greatest ``labeled_at`` (a true vote wins a tie at the same instant).  The
    label is true with more true votes, false with more false, null on a tie
    or without votes.
    """
    votes = (labels.filter(F.col("is_report").isNotNull())
             .dropDuplicates(["id", "annotator", "labeled_at", "is_report"]))
    latest = (votes.groupBy("id", "annotator")
              .agg(F.max_by("is_report", F.struct("labeled_at", "is_report")).alias("vote")))
    tally = (latest.groupBy("id")
             .agg(F.count_if("vote").alias("votes_true"), F.count_if(~F.col("vote")).alias("votes_false")))
    ids = labels.select("id").distinct()
    out = ids.join(tally, "id", "left").select(
        "id", F.coalesce("votes_true", F.lit(0)).cast("bigint").alias("votes_true"),
        F.coalesce("votes_false", F.lit(0)).cast("bigint").alias("votes_false"))
    return out.withColumn("label", F.when(F.col("votes_true") > F.col("votes_false"), F.lit(True))
                          .when(F.col("votes_true") < F.col("votes_false"), F.lit(False)))
