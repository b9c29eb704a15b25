"""Learned analyses: health-report scoring, hashtag topics and a volume forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import learn, maintenance, trends, windows
from postpulse.plans.archive_reports import archive, timed
from postpulse.session import use_utc
from postpulse.tables import read_table


def health_report_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Score every archived post as a first-person health report, trained on annotator majorities."""
    labels = maintenance.majority_labels(read_table(use_utc(spark), base, "post_labels"))
    return learn.score_reports(archive(spark, base), labels.select("id", "label"))


def hashtag_topic_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Group hashtags into topics by the words of the posts that carry them."""
    return learn.topic_clusters(learn.tag_word_counts(archive(spark, base)))


def hourly_series(posts: DataFrame) -> DataFrame:
    """(metric, window_start, n): posts per hour and each watched word per hour."""
    volume = windows.posts_per_hour(posts).select(F.lit("posts").alias("metric"), "window_start", "n")
    words = trends.watchlist_counts(posts).select(F.col("item").alias("metric"), "window_start", "n")
    return volume.unionByName(words)


def hourly_volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Forecast next-day hourly post and watchlist volumes from the recent days."""
    return learn.seasonal_forecast(hourly_series(timed(spark, base)))
