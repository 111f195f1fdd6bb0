"""From a folder of raw log files to the clean table and to every figure of every report.

The files, gzip or plain and in any sub-folders, are read and parsed once.  Lines
without a status are set aside with their file and line number.  A line's number
is its place in its part of the file plus the lines of earlier parts, which are
counted from the written table rather than by reading the files again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.bundle import BUNDLE_REPORTS
from weblens.plans.ingest import CLEAN, QUARANTINED, classify_lines
from weblens.sources.text import read_logs, spread_lines

STAGED_SCHEMA = (
    "line_id BIGINT, log_file STRING, line_no BIGINT, value STRING, host STRING, timestamp STRING, method STRING, endpoint STRING, "
    "protocol STRING, status INT, content_size BIGINT, time TIMESTAMP_NTZ, outcome STRING"
)
REJECTED_SCHEMA = "log_file STRING, line_no BIGINT, value STRING"
#: Columns that say what a report's row is about; all others are figures.
KEYS = ("status", "host", "endpoint", "day", "hour")


def _below(spark: SparkSession, folder: str) -> Column:
    """The path of the file that a line comes from, below ``folder``; Spark gives it in full and with escapes."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.instr(path, root) + len(root))


def write_folder(spark: SparkSession, folder: str, months: DataFrame | Mapping[str, int], output: str) -> None:
    """Parse all files of ``folder`` into ``output/lines`` and their rejected lines into ``output/rejected``, replacing both."""
    raw = read_logs(spark, folder).select(
        # Ids rise by one from line to line within a part of a file; its start stands in for the line number until it is known.
        F.monotonically_increasing_id().alias("line_id"), _below(spark, folder).alias("log_file"), F.col("_metadata.file_block_start").alias("line_no"), "value"
    )
    classify_lines(spread_lines(raw), months).write.mode("overwrite").partitionBy("outcome").parquet(f"{output}/lines")

    staged = spark.read.schema(STAGED_SCHEMA).parquet(f"{output}/lines").withColumnRenamed("line_no", "part")
    parts = staged.groupBy("log_file", "part").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("log_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select("log_file", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    rejected = staged.where(F.col("outcome") == QUARANTINED).join(shifts, ["log_file", "part"])
    rejected.select("log_file", (F.col("line_id") + F.col("shift")).alias("line_no"), "value").write.mode("overwrite").parquet(f"{output}/rejected")


def read_requests(spark: SparkSession, output: str) -> DataFrame:
    """The clean requests with the path of their file below the folder."""
    return spark.read.schema(STAGED_SCHEMA).parquet(f"{output}/lines").where(F.col("outcome") == CLEAN).select("log_file", *P.CLEAN_COLUMNS)


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(REJECTED_SCHEMA).parquet(f"{output}/rejected")


def figures(report: DataFrame, name: str | Column) -> DataFrame:
    """``report, label, measure, value``: each figure of a report as a row of its own."""
    label = next((F.col(c).cast("string") for c in report.columns if c in KEYS), F.lit(None).cast("string"))
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in report.columns if c not in KEYS]
    return report.select(F.lit(name).alias("report"), label.alias("label"), F.explode(F.array(*measures)).alias("m")).select("report", "label", "m.*")


def all_figures(spark: SparkSession, reports_dir: str) -> DataFrame:
    """The figures of all reports that ``write_reports`` has written to a folder."""
    long = [figures(spark.read.parquet(f"{reports_dir}/{name}"), name) for name in BUNDLE_REPORTS]
    out = long[0]
    for more in long[1:]:
        out = out.union(more)
    return out
