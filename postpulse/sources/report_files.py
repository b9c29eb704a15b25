"""Report files: CSV and text sinks, and the CSV reader used by the chart job.

Each report becomes one UTF-8 file in its own folder, ``<out>/report=<name>/``.
A report holds at most k rows per window, so writing it from one task is
bounded by the number of windows, not by the number of posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.operators.report_views import REPORTS

_NULL_SENTINEL = "\u0000"
CSV_READ_SCHEMA = T.StructType([
    T.StructField("csv_date", T.StringType()),
    T.StructField("csv_time", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("count", T.StringType()),
    T.StructField("_malformed", T.StringType()),
])


def _write_ordered_text(rows: DataFrame, order: str, path: str) -> None:
    (rows.repartition("report").sortWithinPartitions("report", order)
     .select("report", F.col(rows.columns[-1]).alias("value"))
     .write.partitionBy("report").text(path))


def write_csv_reports(records: DataFrame, path: str) -> None:
    """Write ``(report, record_no, record)`` rows as one CSV file per report."""
    _write_ordered_text(records.select("report", "record_no", "record"), "record_no", path)


def write_text_reports(lines: DataFrame, path: str) -> None:
    """Write ``(report, line_no, line)`` rows as one text file per report."""
    _write_ordered_text(lines.select("report", "line_no", "line"), "line_no", path)


def read_result_csv(spark: SparkSession, path: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Load written report CSVs: report, csv_date, csv_time, item, n, malformed.

    The header line is skipped whichever date name it uses.  Fields are read
    with quote handling (quoted commas, doubled quotes, quoted line breaks);
    an empty field stays an empty string.  A record that does not hold exactly
    four fields, or whose count is not an integer, is flagged ``malformed``
    and its other fields are null, instead of failing the read.
    """
    frames = []
    for report in reports:
        df = (spark.read.schema(CSV_READ_SCHEMA)
              .option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"')
              .option("nullValue", _NULL_SENTINEL).option("emptyValue", "")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed").option("enforceSchema", True)
              .csv(f"{path}/report={report}"))
        frames.append(df.withColumn("report", F.lit(report)))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    n = F.col("count").try_cast("bigint")
    four_fields = F.col("_malformed").isNull()
    malformed = ~(four_fields & n.isNotNull())
    # In a well-formed record an empty field is an empty string, quoted or not.
    keep = [F.when(~malformed, F.coalesce(F.col(c), F.lit(""))).alias(c) for c in ("csv_date", "csv_time", "item")]
    return out.select("report", *keep, F.when(~malformed, n).alias("n"), malformed.alias("malformed"))
