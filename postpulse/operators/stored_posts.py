"""The enriched post table, stored once and shared by every report.

One pass over the archive writes every row, enriched, partitioned by posting
date; rows without a readable time land in the null-date partition.  Reports
then read the dated partitions (partition pruning skips the rest) and the
rejects table is read from the null partition alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import resolve_full_text
from postpulse.functions.time import parse_created_at
from postpulse.operators.enrich import hashtags_of

STORED_COLUMNS = ("id", "created_ts", "created_date", "username", "full_text", "hashtags")


def store_posts(raw: DataFrame, path: str) -> None:
    """Enrich every archive row and write it as Parquet partitioned by ``created_date``.

    Rows are gathered by date first, so a day is a few full files; Spark splits large days.
    """
    ts = parse_created_at("created_at")
    enriched = raw.select(
        "id", "created_at", ts.alias("created_ts"), F.to_date(ts).alias("created_date"),
        F.col("user.screen_name").alias("username"), resolve_full_text().alias("full_text"),
        hashtags_of().alias("hashtags"))
    enriched.hint("rebalance", "created_date").write.partitionBy("created_date").parquet(path)


def stored_posts(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with a readable time, in the enriched layout."""
    return (spark.read.parquet(path).filter(F.col("created_date").isNotNull())
            .select(*STORED_COLUMNS))


def stored_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows without a readable time: id, created_at, reason."""
    rows = spark.read.parquet(path).filter(F.col("created_date").isNull())
    reason = (F.when(F.coalesce(F.col("created_at"), F.lit("")) == "", F.lit("missing"))
              .otherwise(F.lit("unreadable")))
    return rows.select("id", "created_at", reason.alias("reason"))


def stored_posts_between(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Stored posts with ``start <= created_ts <= end`` (UTC, both ends included).

    The matching date range is stated on the partition column too, so only
    the folders of those days are listed and read; the time filter itself is
    pushed into the Parquet scan.
    """
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    rows = spark.read.parquet(path).filter(
        F.col("created_date").between(F.to_date(lo), F.to_date(hi)) & F.col("created_ts").between(lo, hi))
    return rows.select(*STORED_COLUMNS)
