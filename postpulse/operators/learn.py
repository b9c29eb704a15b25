"""Learned jobs with Spark ML: a health-report classifier, hashtag topics, a volume forecast.

Features are built with Spark's own transformers and aggregates; models are
Spark ML estimators, so training and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.text import keyword_form, resolve_full_text, tokenize
from postpulse.operators.enrich import hashtags_of
from postpulse.operators.materialize import cut
from postpulse.vocab import STOP_WORDS


def post_texts(raw: DataFrame) -> DataFrame:
    """Each row's id with its own and resolved text joined."""
    return raw.select("id", F.concat_ws(" \n ", F.col("text"), resolve_full_text()).alias("doc"))


def report_classifier(num_features: int = 1 << 18, reg: float = 0.01) -> Pipeline:
    """Word and word-pair TF-IDF features into a logistic regression."""
    words = RegexTokenizer(inputCol="doc", outputCol="words", pattern=r"[^\p{L}\p{N}_']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="target", regParam=reg, maxIter=100)
    return Pipeline(stages=[words, pairs, merged, tf, idf, lr])


def score_reports(raw: DataFrame, labels: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on labelled posts whose id is not held out; score every distinct post.

    ``labels`` holds ``(id, label)`` with a non-null boolean label.  Ids with
    ``id % holdout_mod == 0`` are never trained on.  Returns id, score (the
    probability of a first-person report) and label (score >= 0.5).

    Labelled posts are staged once for training.  Every row is scored where it is read;
    copies of a post share their content, so any copy's score stands for it.
    """
    docs = post_texts(raw)
    taught = labels.filter(F.col("label").isNotNull() & (F.col("id") % holdout_mod != 0))
    train = cut(docs.join(taught, "id").groupBy("id")
                .agg(F.max("doc").alias("doc"), F.first("label").cast("double").alias("target")))
    model = report_classifier().fit(train)
    scored = model.transform(docs).select("id", vector_to_array("probability")[1].alias("score"))
    return scored.groupBy("id").agg(F.max("score").alias("score")).withColumn("label", F.col("score") >= 0.5)


def tag_word_counts(raw: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """(tag, word, n): keyword forms of the posts carrying each tag, tags excluded."""
    per_post = raw.select(F.array_distinct(hashtags_of()).alias("tags"),
                          F.transform(tokenize(resolve_full_text()), keyword_form).alias("words"))
    clean = F.filter("words", lambda w: (F.length(w) > 0) & ~w.isin(list(stop_words)) & ~w.startswith("#")
                     & ~w.startswith("@") & ~w.startswith("http"))
    pairs = (per_post.filter(F.size("tags") > 0)
             .select(F.explode("tags").alias("tag"), clean.alias("words"))
             .select("tag", F.explode("words").alias("word")))
    return pairs.groupBy("tag", "word").agg(F.count(F.lit(1)).alias("n"))


def topic_clusters(word_counts: DataFrame, k: int = 8, buckets: int = 512, top_words: int = 5,
                   seed: int = 7) -> DataFrame:
    """Cluster tags by the words around them (k-means on hashed, log-scaled word vectors).

    Each tag's words are hashed into ``buckets`` slots, so a tag's vector is
    gathered from at most ``buckets`` rows however often the tag is used.
    The word counts, the tag vectors and the assignments are each staged
    once, so k-means' passes and the later joins never recompute them from
    the posts.  Returns item, topic, topic_size and the topic's most frequent
    words.
    """
    word_counts = cut(word_counts)
    hashed = (word_counts.withColumn("b", F.pmod(F.xxhash64("word"), F.lit(buckets)).cast("int"))
              .groupBy("tag", "b").agg(F.log1p(F.sum("n")).alias("v")))
    slots = hashed.groupBy("tag").agg(F.map_from_entries(F.collect_list(F.struct("b", "v"))).alias("m"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)),
                        lambda i: F.coalesce(F.element_at("m", i), F.lit(0.0)))
    vectors = slots.select("tag", array_to_vector(dense).alias("raw"))
    unit = cut(Normalizer(inputCol="raw", outputCol="features").transform(vectors).select("tag", "features"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic").fit(unit)
    topics = cut(model.transform(unit).select(F.col("tag").alias("item"),
                                              F.col("topic").cast("bigint").alias("topic")))
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_size"))
    words = (word_counts.join(topics.withColumnRenamed("item", "tag"), "tag")
             .groupBy("topic", "word").agg(F.sum("n").alias("n")))
    w = Window.partitionBy("topic").orderBy(F.col("n").desc(), "word")
    best = (words.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= top_words)
            .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("r", "word"))).alias("_w"))
            .select("topic", F.transform("_w", lambda x: x["word"]).alias("topic_words")))
    return topics.join(sizes, "topic").join(best, "topic", "left").select("item", "topic", "topic_size", "topic_words")


def seasonal_forecast(series: DataFrame, half_life_days: float = 2.0) -> DataFrame:
    """Forecast each metric for every hour of the day after the series ends.

    ``series`` holds (metric, window_start, n) for hours with data.  The
    forecast for hour-of-day h is a weighted mean of the same hour over all
    days, newer days weighing more (weight halves every ``half_life_days``).
    Hours between the series' first and last one count 0 where data is missing;
    hours outside do not count.
    """
    series = cut(series)
    first, last = series.agg(F.min("window_start"), F.max("window_start")).first()
    last_day = F.to_date(F.lit(last))
    weight = F.pow(F.lit(0.5), F.date_diff(last_day, F.to_date("window_start")) / half_life_days)
    hour = F.hour("window_start").alias("hour_of_day")
    covered = (series.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
               .groupBy(hour).agg(F.sum(weight).alias("_weight")))
    per_hour = series.groupBy("metric", hour).agg(F.sum(F.col("n") * weight).alias("_sum"))
    grid = (series.select("metric").distinct()
            .select("metric", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")))
    start = F.to_timestamp(F.date_add(last_day, 1))
    return (grid.join(per_hour, ["metric", "hour_of_day"], "left").join(covered, "hour_of_day", "left")
            .select((start + F.make_dt_interval(hours=F.col("hour_of_day"))).alias("forecast_hour"),
                    "metric", F.coalesce(F.col("_sum") / F.col("_weight"), F.lit(0.0)).alias("forecast")))
