"""The busiest minute of each web server."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P


def peak_load_by_server(clean_with_line: DataFrame, *, seconds: int = 60, chunk_hours: int = 1) -> DataFrame:
    """``server, date, n_requests, peak_requests, peak_start, peak_bytes``: each server's fullest ``seconds`` per date.

    ``clean_with_line`` keeps ``line_id`` and ``log_file``; a line sent again counts
    once.  The server is the first folder of ``log_file``.  A window starts at
    a second with a request and may reach past midnight.

    Requests are summed per second.  Time is then cut into chunks, each with the
    first seconds of the next one added, so that a busy server is shared by
    many tasks and windows at a border are still whole.
    """
    chunk = chunk_hours * 3600
    lines = clean_with_line.select(
        "line_id", F.substring_index("log_file", "/", 1).alias("server"), "time", "content_size"
    ).dropDuplicates(["line_id"])
    per_second = lines.groupBy("server", "time").agg(F.count("*").alias("n"), F.sum("content_size").alias("bytes")).where("time is not null")
    per_second = per_second.withColumn("t", P.wall_clock_epoch_seconds("time"))
    own, earlier = F.floor(F.col("t") / chunk), F.floor((F.col("t") - seconds + 1) / chunk)
    chunked = per_second.withColumn("own", own).withColumn("chunk", F.explode(F.array_distinct(F.array(own, earlier))))

    ahead = Window.partitionBy("server", "chunk").orderBy("t").rangeBetween(0, seconds - 1)
    windows = chunked.select(
        "server", "time", "t", "n", (F.col("own") == F.col("chunk")).alias("starts"), F.sum("n").over(ahead).alias("requests"), F.sum("bytes").over(ahead).alias("bytes")
    ).where("starts")
    fullest = F.max(F.struct("requests", (-F.col("t")).alias("earliest"), "time", "bytes"))
    peaks = windows.groupBy("server", P.calendar_date().alias("date")).agg(F.sum("n").alias("n_requests"), fullest.alias("peak"))
    return peaks.select(
        "server", "date", "n_requests", F.col("peak.requests").alias("peak_requests"), F.col("peak.time").alias("peak_start"), F.col("peak.bytes").alias("peak_bytes")
    )
