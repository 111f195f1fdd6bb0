"""Raw log files and quick looks at line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P


def read_logs(spark: SparkSession, paths: str | Sequence[str], *, recursive: bool = True) -> DataFrame:
    """All lines of the given log files, folders or globs, as one ``value`` column.

    Gzip files are decompressed by their ``.gz`` name, other files are read
    as plain text, and one call may mix both.  Folders are searched
    recursively, because collectors usually keep one sub-folder per server.
    Line terminators are removed and an empty line gives ''.  A gzip file is
    not splittable, so each one is read by a single task; follow with
    ``spread_lines`` when a few large files would leave cores idle.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(list(paths))


def read_log_lines(spark: SparkSession, paths: str | Sequence[str], *, numbered: bool = True) -> DataFrame:
    """``line_id, log_file, line_no, received_at, value`` of every line of raw log files.

    ``received_at`` is the file's modification time.  ``line_id`` is unique
    within one read.  Line numbers count the lines of a file's earlier splits
    first, which reads the files twice; without ``numbered`` they are NULL and
    one read is enough.
    """
    raw = read_logs(spark, paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("log_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
    if not numbered:
        return raw.select("line_id", "log_file", F.lit(None).cast("bigint").alias("line_no"), "received_at", "value")
    # Ids rise by one from line to line within a split, so one shift per split turns them into line numbers.
    splits = raw.groupBy("log_file", "_start").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("log_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select(
        "log_file", "_start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")
    )
    return raw.join(shifts, ["log_file", "_start"], "left").select(
        "line_id", "log_file", (F.col("line_id") + F.col("_shift")).alias("line_no"), "received_at", "value"
    )


def spread_lines(lines: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread lines over more tasks when the input gives too few splits.

    Parsing is regular-expression work on every line, so it should use every
    core.  Input stored as a few unsplittable pieces (one gzip file, one
    Parquet row group) would be parsed by a few tasks; in that case the lines
    are dealt round-robin to ``min_partitions`` tasks (the session's default
    parallelism).  Input that already has enough splits is left alone, so on
    a large table this adds no shuffle.

    Spark moves filters below a repartition, which would run the parsing
    behind a filter (``status IS NOT NULL``, ``time IS NOT NULL``) in the
    few input tasks after all.  A filter that reads the partition id is not
    deterministic, so Spark keeps later filters above it, after the spread.
    """
    spark = lines.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if lines.isStreaming or target <= 1:
        return lines
    if lines.rdd.getNumPartitions() >= target:
        return lines
    return lines.repartition(target).filter(F.spark_partition_id() >= 0)


def sample_lines(lines: DataFrame, n: int = 15, *, order_by: Sequence[str] = ("log_file", "line_no", "line_id")) -> DataFrame:
    """The first ``n`` lines in file order; a per-partition top-n, then a merge of those."""
    return lines.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n).select(*order_by[:2], "value")


def table_shape(parsed: DataFrame) -> DataFrame:
    """Row count and column count of a table."""
    return parsed.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(parsed.columns)).cast("int"))


def parsed_shape(lines: DataFrame, column: str = "value") -> DataFrame:
    """Shape of the parsed table without parsing: one parsed row per line, seven columns."""
    return lines.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(P.PARSED_COLUMNS)).cast("int")
    )
