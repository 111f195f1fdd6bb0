"""Raw lines stored by the date they were received.

The table is partitioned by ``received_date``, so a reader that asks for some dates
opens only their files.  Landing lines replaces the dates that they cover and no
others.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.plans.archive import utc_date
from weblens.session import path_exists

LANDED_SCHEMA = "line_id BIGINT, log_file STRING, line_no BIGINT, received_at TIMESTAMP, value STRING, received_date DATE"


def land_lines(lines: DataFrame, target: str) -> None:
    """Store ``lines``, which hold all lines of their dates, below ``target``.

    Lines usually come in the order of their arrival, so each task writes to few
    dates and nothing is shuffled.
    """
    landed = lines.select("line_id", "log_file", "line_no", "received_at", "value", utc_date(F.unix_seconds("received_at")).alias("received_date"))
    landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("received_date").parquet(target)


def landed_lines(spark: SparkSession, target: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The stored lines, or those received from ``first`` to ``last``, both included."""
    lines = spark.read.schema(LANDED_SCHEMA).parquet(target)
    if first is not None:
        lines = lines.where(F.col("received_date") >= F.lit(first))
    return lines if last is None else lines.where(F.col("received_date") <= F.lit(last))


def on_dates(lines: DataFrame, first: Column | date, last: Column | date | None = None) -> DataFrame:
    """Of a landed table, the lines received from ``first`` to ``last``, or since, and those without a date.

    Other tables stay as they are.
    """
    if "received_date" not in lines.columns:
        return lines
    undated = F.col("received_date").isNull()
    lines = lines.where(undated | (F.col("received_date") >= F.lit(first)))
    return lines if last is None else lines.where(undated | (F.col("received_date") <= F.lit(last)))


def batch_lines(lines: DataFrame, start: datetime, end: datetime | None = None) -> DataFrame:
    """Lines received from ``start`` up to ``end``, or since; of a landed table, only the dates that can hold them are read."""
    day = lambda moment: utc_date(F.unix_seconds(F.lit(moment)))
    lines = on_dates(lines, day(start), None if end is None else day(end)).where(F.col("received_at") >= F.lit(start))
    return lines if end is None else lines.where(F.col("received_at") < F.lit(end))


def land_new_lines(lines: DataFrame, target: str) -> DataFrame:
    """Bring a landed table up to date with the lines received from its newest date on, and return it."""
    spark = lines.sparkSession
    newest = landed_lines(spark, target).agg(F.max("received_date")).first()[0] if path_exists(spark, target) else None
    if newest is not None:
        midnight = F.timestamp_seconds(F.unix_date(F.lit(newest)).cast("long") * 86400)
        lines = lines.where(F.col("received_at").isNull() | (F.col("received_at") >= midnight))
    land_lines(lines, target)
    return landed_lines(spark, target)
