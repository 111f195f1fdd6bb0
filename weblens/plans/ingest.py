"""Batch ingestion: raw lines in, the clean request table and a quarantine out.

Both outputs come from a single pass over the input.  Every line is parsed
once and written to one Parquet table partitioned by ``outcome``: lines with
a status land in ``outcome=clean`` and lines without one in
``outcome=quarantined``, each carrying its file and line number so it can be
traced and replayed.  Readers select a partition, so the two logical tables
cost nothing to separate.  The write overwrites the whole folder, so a rerun
replaces its output and never duplicates it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.clean import add_time, parse_logs

CLEAN = "clean"
QUARANTINED = "quarantined"
ORIGIN_COLUMNS = ("line_id", "log_file", "line_no")
# The written table; ``outcome`` is its partition column.
INGEST_SCHEMA = (
    "line_id BIGINT, log_file STRING, line_no BIGINT, value STRING, host STRING, timestamp STRING, "
    "method STRING, endpoint STRING, protocol STRING, status INT, content_size BIGINT, "
    "time TIMESTAMP_NTZ, outcome STRING"
)
QUARANTINE_COLUMNS = (
    "line_id", "log_file", "line_no", "value",
    "host", "timestamp", "method", "endpoint", "protocol", "content_size",
)


def classify_lines(lines: DataFrame, months: DataFrame | Mapping[str, int]) -> DataFrame:
    """Every line parsed once, with ``outcome`` saying whether cleaning keeps it.

    Clean rows get their size filled and their time read; quarantined rows
    keep their raw ``value`` and the fields that still parse.
    """
    parsed = parse_logs(lines, keep=[*ORIGIN_COLUMNS, "value"])
    kept = F.col("status").isNotNull()
    parsed = parsed.withColumn("outcome", F.when(kept, F.lit(CLEAN)).otherwise(F.lit(QUARANTINED)))
    filled = parsed.withColumn(
        "content_size",
        F.when(kept, F.coalesce(F.col("content_size"), F.lit(0).cast("bigint"))).otherwise(F.col("content_size")),
    )
    timed = add_time(filled, months, keep_timestamp=True)
    return timed.select(
        *ORIGIN_COLUMNS,
        F.when(~kept, F.col("value")).alias("value"),
        *P.PARSED_COLUMNS,
        F.when(kept, F.col("time")).alias("time"),
        "outcome",
    )


def write_ingest(lines: DataFrame, months: DataFrame | Mapping[str, int], output: str) -> None:
    """Parse all lines once and write clean and quarantined rows under ``output``."""
    classify_lines(lines, months).write.mode("overwrite").partitionBy("outcome").parquet(output)


def read_clean(spark: SparkSession, output: str) -> DataFrame:
    """The clean request table written by ``write_ingest``."""
    table = spark.read.schema(INGEST_SCHEMA).parquet(output)
    return table.filter(F.col("outcome") == CLEAN).select(*P.CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The lines set aside by ``write_ingest``, with their origin."""
    table = spark.read.schema(INGEST_SCHEMA).parquet(output)
    return table.filter(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def write_deduplicated(lines: DataFrame, output: str) -> DataFrame:
    """Write each delivered line once (see ``dedupe_redelivered_lines``) and read the table back."""
    from weblens.operators.files import dedupe_redelivered_lines

    dedupe_redelivered_lines(lines).write.mode("overwrite").parquet(output)
    return lines.sparkSession.read.parquet(output)
