"""Learned jobs judged on held-out data from the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postpulse.operators import learn, maintenance
from postpulse.plans import archive_reports, learned
from postpulse.tables import read_table


def test_classifier_beats_the_bar_on_held_out_posts(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    scores = learned.health_report_classifier(spark, base)
    assert scores.count() == archive_reports.archive(spark, base).select("id").distinct().count()
    labels = maintenance.majority_labels(read_table(spark, base, "post_labels"))
    held = labels.filter(F.col("label").isNotNull() & (F.col("id") % 5 == 0))
    joined = held.join(scores.withColumnRenamed("label", "pred"), "id")
    accuracy = joined.agg(F.avg((F.col("label") == F.col("pred")).cast("double"))).first()[0]
    assert accuracy >= 0.8
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_forecast_beats_yesterday_on_the_last_day(spark, data_dir):
    posts = archive_reports.timed(spark, f"{data_dir}/sf0.01")
    series = learned.hourly_series(posts)
    last_day = series.agg(F.max(F.to_date("window_start"))).first()[0]
    history = series.filter(F.to_date("window_start") < last_day)
    forecast = learn.seasonal_forecast(history)
    actual = series.filter(F.to_date("window_start") == last_day).filter(F.col("metric") == "posts")
    pred = forecast.filter(F.col("metric") == "posts")
    joined = pred.join(actual, pred.forecast_hour == actual.window_start, "left").select(
        "forecast", F.coalesce("n", F.lit(0)).alias("n"))
    mae = joined.agg(F.avg(F.abs(F.col("forecast") - F.col("n")))).first()[0]
    mean = joined.agg(F.avg("n")).first()[0]
    assert pred.count() == 24
    assert mae < mean


def test_topics_cover_every_tag(spark, data_dir):
    raw = archive_reports.archive(spark, f"{data_dir}/sf0.001")
    counts = learn.tag_word_counts(raw)
    topics = learn.topic_clusters(counts, k=4)
    tags = counts.select("tag").distinct().count()
    assert topics.count() == tags
    assert topics.select("topic").distinct().count() <= 4


def test_a_flat_series_forecasts_its_level(spark):
    start = dt.datetime(2024, 3, 4)
    for hours in (24, 240, 10 * 24 + 11):
        rows = [("posts", start + dt.timedelta(hours=h), 100) for h in range(hours)]
        series = spark.createDataFrame(rows, "metric string, window_start timestamp, n bigint")
        got = [r["forecast"] for r in learn.seasonal_forecast(series).collect()]
        assert len(got) == 24 and all(abs(x - 100) < 1e-6 for x in got)
