"""From raw lines to the clean request table.

``parse_logs`` splits each line into seven fields, ``clean_logs`` drops lines
without a status, fills missing sizes with 0 and turns the time text into a
wall-clock ``time``.  The whole chain is one narrow projection and filter: no
shuffle, no Python, and it parallelises with the input splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import parse as P


def parse_logs(
    raw: DataFrame,
    *,
    column: str = "value",
    keep: Iterable[str] = (),
    require_dot: bool = False,
) -> DataFrame:
    """``host, timestamp, method, endpoint, protocol, status, content_size``.

    One row per input row; repeated lines stay repeated.  Text fields are ''
    when their pattern does not match, numbers are NULL.  ``keep`` carries
    extra input columns (such as the file and line number) in front.  With
    ``require_dot`` a host without a dotted form becomes ''.
    """
    fields = P.parsed_fields(column)
    if require_dot:
        fields[0] = P.dotted_host(fields[0]).alias("host")
    return raw.select(*[F.col(c) for c in keep], *fields)


def drop_missing_status(parsed: DataFrame) -> DataFrame:
    """Rows that have a status; the only cleaning rule that removes rows."""
    return parsed.filter(F.col("status").isNotNull())


def fill_content_size(parsed: DataFrame, value: int = 0) -> DataFrame:
    """A missing size becomes ``value`` (0 by default)."""
    return parsed.withColumn("content_size", F.coalesce(F.col("content_size"), F.lit(value).cast("bigint")))


def add_time(parsed: DataFrame, months: DataFrame | Mapping[str, int], *, keep_timestamp: bool = False) -> DataFrame:
    """Append the wall-clock ``time`` read from ``timestamp`` and drop the text.

    A month table is joined on the month text, one row per name (the least
    number of a repeated one), so every line stays one row.  A plain mapping
    becomes part of the expression.
    """
    if isinstance(months, Mapping):
        out = parsed.withColumn("time", P.parse_time("timestamp", months))
    else:
        # In one partition, the few names are grouped without a shuffle.
        names = months.coalesce(1).groupBy(F.col("abbr").alias("_month_text")).agg(F.min("month").alias("_month_no"))
        out = (
            parsed.withColumn("_month_text", P.month_text(F.col("timestamp")))
            .join(names, "_month_text", "left")
            .withColumn("time", P.wall_clock_time(F.col("timestamp"), F.col("_month_no")))
            .drop("_month_text", "_month_no")
        )
    return out if keep_timestamp else out.drop("timestamp")


def clean_logs(
    raw: DataFrame,
    months: DataFrame | Mapping[str, int],
    *,
    column: str = "value",
    keep: Iterable[str] = (),
    keep_timestamp: bool = False,
    require_dot: bool = False,
) -> DataFrame:
    """``host, method, endpoint, protocol, status, content_size, time``.

    Parse, drop rows without status, fill missing sizes with 0 and read the
    time.  Repeated lines stay; nothing is deduplicated.
    """
    keep = list(keep)
    parsed = parse_logs(raw, column=column, keep=keep, require_dot=require_dot)
    out = add_time(fill_content_size(drop_missing_status(parsed)), months, keep_timestamp=keep_timestamp)
    tail = ["timestamp"] if keep_timestamp else []
    return out.select(*keep, *P.CLEAN_COLUMNS, *tail)
