"""The post archive: stored Parquet, or JSON lines as the collector writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schema import POST
from postpulse.tables import read_table


def read_archive(spark: SparkSession, base: str, name: str = "tweets") -> DataFrame:
    """The stored archive table; later selects prune it to the fields they use."""
    return read_table(spark, base, name)


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines posts read with the declared post schema, never by inference.

    Fields outside the schema are ignored; a line that is not a post gives a
    row of nulls, which enrichment sets aside as having no readable time.
    """
    return spark.read.schema(POST).option("mode", "PERMISSIVE").json(path)
