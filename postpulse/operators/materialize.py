"""Cutting lineage: materialise an intermediate table in the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from postpulse.session import fresh_path, work_dir


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it from there.

    Used where one intermediate result feeds several branches of a plan, so
    the input is scanned once, and where iterations would otherwise grow the
    lineage.  The table is computed in a single job (an RDD checkpoint would
    compute it twice unless cached first) and, being columnar, later reads
    prune it.  The folder comes from ``spark.checkpoint.dir``.
    """
    path = fresh_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint one iteration's small result into the shared checkpoint folder.

    The rows are cached first, so computing and saving them is one pass; the
    cache is dropped once the checkpoint holds them.  Iterative jobs use it on
    every step, which keeps plans short and bounds recomputation after a lost
    executor to one step.
    """
    work_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved
