"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import SparkSession

from postpulse.sources.archive import read_posts_json


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]").appName("postpulse-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1; it must be named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def posts_from(spark, tmp_path):
    """Build raw posts from dicts by writing them as JSON lines and reading them back."""
    def make(records, name="posts.jsonl"):
        path = tmp_path / name
        path.write_text("\n".join(r if isinstance(r, str) else json.dumps(r) for r in records) + "\n",
                        encoding="utf-8")
        return read_posts_json(spark, str(path))
    return make
