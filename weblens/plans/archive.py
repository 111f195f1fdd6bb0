"""One archive of all servers' lines in true time order, numbered per UTC date.

The lines are dealt to tasks by ranges of time, so a date with very many lines is
sorted by several tasks.  Copies of a line have the same time and id, so they meet
in one task and are dropped there without another shuffle.  Each task notes
its lines' places.  A small table of first places and counts per task and date
then turns places into numbers without gaps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.clean import add_time
from weblens.session import stored

ARCHIVE_SCHEMA = "line_no BIGINT, event_at TIMESTAMP, line_id BIGINT, value STRING, archive_date DATE"


def utc_date(seconds: Column) -> Column:
    """The UTC date of a number of seconds since 1970, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def with_instant(lines: DataFrame, months: DataFrame | Mapping[str, int]) -> DataFrame:
    """``lines`` with ``event_second``, the true instant of each in seconds since 1970; NULL without a usable time."""
    timed = add_time(lines.withColumn("timestamp", P.extract_timestamp()), months, keep_timestamp=True)
    return timed.select(*lines.columns, P.event_epoch_seconds("time", "timestamp").alias("event_second"))


def write_archive(lines: DataFrame, months: DataFrame | Mapping[str, int], output: str) -> None:
    """Write the archive to ``output/lines``, by date and in order, and lines without a usable time to ``output/without_time``.

    Lines that were sent again count once.
    """
    timed = with_instant(lines.select("line_id", "value"), months)
    ranges = timed.repartitionByRange("event_second", "line_id").dropDuplicates(["event_second", "line_id"])
    placed = stored(
        ranges.sortWithinPartitions("event_second", "line_id")
        .select("*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("task"), utc_date(F.col("event_second")).alias("archive_date")),
        "lines-in-order",
    )
    placed.where("event_second is null").select("line_id", "value").write.mode("overwrite").parquet(f"{output}/without_time")

    counts = placed.where("event_second is not null").groupBy("archive_date", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("archive_date").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("archive_date", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = placed.join(starts, ["archive_date", "task"]).select(
        (F.col("place") + F.col("shift")).alias("line_no"), F.timestamp_seconds("event_second").alias("event_at"), "line_id", "value", "archive_date"
    )
    numbered.sortWithinPartitions("archive_date", "line_no").write.mode("overwrite").partitionBy("archive_date").parquet(f"{output}/lines")


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{output}/lines").select("archive_date", "line_no", "event_at", "line_id", "value")


def read_without_time(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("line_id BIGINT, value STRING").parquet(f"{output}/without_time")
