"""Visits: a host's requests split wherever it was idle for longer than a gap.

A window over all of one host's requests would put a busy host (a proxy can
send a third of all lines) into a single task.  Instead the timeline is cut
into fixed chunks, and requests are counted per second and then shuffled by (host, chunk), so a
busy host is spread over as many tasks as it has chunks.  Inside each chunk
the visits are found with a window and collapsed to one row each.  Those
pieces are then stitched per host: a piece continues the previous one when
the gap between them is within the limit.  A host has at most one piece per
visit plus one per chunk, and a host's visits are bounded by the time span
divided by the gap, however many requests it sends, so the stitching window
stays small.  The result is exact for any chunk length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P


def host_sessions(clean: DataFrame, *, gap_minutes: int = 30, chunk_hours: int = 6) -> DataFrame:
    """``host, session_start, session_end, n_requests``: one row per visit.

    A new visit starts at a host's first request and whenever the time since
    its previous request exceeds ``gap_minutes``; a gap of exactly the limit
    stays in the visit.  Requests without a time are not part of any visit.
    """
    gap = gap_minutes * 60
    chunk = chunk_hours * 3600
    timed = (
        clean.filter(F.col("time").isNotNull())
        .select("host", "time", P.wall_clock_epoch_seconds("time").alias("t"))
        .withColumn("chunk", F.floor(F.col("t") / chunk))
    )
    # Counted per second before the shuffle, so a busy host sends one row per second and task.
    per_second = timed.groupBy("host", "chunk", "time", "t").agg(
        F.count(F.lit(1)).alias("n")
    )
    in_chunk = Window.partitionBy("host", "chunk").orderBy("t")
    previous = F.lag("t").over(in_chunk)
    local = per_second.withColumn(
        "starts", (previous.isNull() | ((F.col("t") - previous) > gap)).cast("int")
    ).withColumn("piece", F.sum("starts").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("host", "chunk", "piece").agg(
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
        F.min("time").alias("session_start"),
        F.max("time").alias("session_end"),
        F.sum("n").alias("n_requests"),
    )
    # Stitch pieces of a host in time order: a piece opens a new visit unless
    # it starts within the gap after the previous piece ended.
    by_host = Window.partitionBy("host").orderBy("first_t")
    before = F.lag("last_t").over(by_host)
    stitched = pieces.withColumn(
        "opens", (before.isNull() | ((F.col("first_t") - before) > gap)).cast("int")
    ).withColumn("visit", F.sum("opens").over(by_host.rowsBetween(Window.unboundedPreceding, 0)))
    return stitched.groupBy("host", "visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_requests").cast("bigint").alias("n_requests"),
    ).select("host", "session_start", "session_end", "n_requests")


def with_visits(requests: DataFrame, *, gap_minutes: int, chunk_hours: int = 6) -> DataFrame:
    """``requests`` (``host, time`` and other columns) with ``visit_start``, the first time of the visit they belong to.

    Visits are those of ``host_sessions``, found piece by piece in the same way.
    ``requests`` is read twice and should be a stored table; all rows need a time.
    """
    gap, chunk = gap_minutes * 60, chunk_hours * 3600
    t = P.wall_clock_epoch_seconds("time")
    timed = requests.withColumn("_t", t).withColumn("_chunk", F.floor(F.col("_t") / chunk))
    in_chunk = Window.partitionBy("host", "_chunk").orderBy("_t")
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(in_chunk) > gap).cast("int"), F.lit(1))
    local = timed.withColumn("_starts", starts).withColumn("_piece", F.sum("_starts").over(in_chunk))
    pieces = local.groupBy("host", "_chunk", "_piece").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.min("time").alias("_time")
    )
    by_host = Window.partitionBy("host").orderBy("_first")
    goes_on = F.coalesce(F.col("_first") - F.lag("_last").over(by_host) <= gap, F.lit(False))
    opening = pieces.withColumn("_opening", F.when(~goes_on, F.col("_time")))
    visits = opening.select("host", "_chunk", "_piece", F.last("_opening", ignorenulls=True).over(by_host).alias("visit_start"))
    return local.join(visits, ["host", "_chunk", "_piece"]).select(*requests.columns, "visit_start")
