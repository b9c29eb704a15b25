"""Send this package's code to the executors, so that Arrow functions import it there."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import postpulse

ARCHIVE = "postpulse_code"


def ship_code(spark: SparkSession) -> None:
    """Register the package's source as a Python file of the application, once per application.

    The driver serves the archive to every executor, later ones included, so the cluster
    needs no installed copy.
    """
    context = spark.sparkContext
    if f"{ARCHIVE}.zip" not in context._python_includes:
        package = Path(postpulse.__file__).parent
        context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{ARCHIVE}", "zip", package.parent, package.name))
