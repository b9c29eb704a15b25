"""Approximate and sampled views of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import sketches
from postpulse.plans.archive_reports import timed
from postpulse.plans.sql_fragments import POSTS


def approx_participants_12h(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct authors per sliding 12-hour window."""
    return sketches.approx_participants(timed(spark, base), 12)


def author_turnover_12h(spark: SparkSession, base: str) -> DataFrame:
    """Estimated authors gained and lost between each 12-hour window and the 12 hours before it."""
    return sketches.author_turnover(timed(spark, base), 12)


def approx_distinct_hashtags_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct hashtags per hour."""
    return sketches.approx_distinct_tags(timed(spark, base))


def approx_top_hashtags_daily(spark: SparkSession, base: str) -> DataFrame:
    """Hashtags holding at least 1 % of a day's tag occurrences, with their counts."""
    return sketches.heavy_hitters(timed(spark, base), 0.01)


APPROX_TOP_HASHTAGS_DAILY_SQL = f"""WITH {POSTS},
c AS (SELECT CAST(created_ts AS DATE) AS day, item, count(*) AS n
      FROM (SELECT created_ts, unnest(hashtags) AS item FROM posts) GROUP BY 1, 2),
t AS (SELECT day, sum(n) AS total FROM c GROUP BY 1)
SELECT day, item, CAST(n AS BIGINT) AS n_est FROM c JOIN t USING (day) WHERE n >= total * 0.01"""


def approx_author_post_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of posts per author per day."""
    return sketches.author_post_quantiles(timed(spark, base))


def sample_posts_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """A uniform random sample of up to 20 posts per hour."""
    return sketches.sample_per_hour(timed(spark, base), 20)
