"""Reports that use the collector's view: files, servers and arrival times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import parse as P

DAY_SECONDS = 86400


def dedupe_redelivered_lines(lines: DataFrame) -> DataFrame:
    """Each delivered line once.

    The collector re-sends chunks of files; a re-sent line keeps its
    ``line_id`` and is equal in every column, so one copy per id is kept.
    Identical text under different ids are different requests and all stay.
    Copies of one id are collapsed on each input split before the shuffle on
    ``line_id``, so a line sent many times costs one row per split.
    """
    return lines.dropDuplicates(["line_id"])


def validate_file_manifest(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile the file listing with the lines received.

    One row per file name seen in either table: whether it is listed,
    whether it has lines, its rows, distinct line numbers, the largest line
    number, how many numbers below it are missing and how many rows repeat.
    The lines are reduced to one row per file before the join.
    """
    per_file = lines.groupBy(F.col("log_file")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    listed = files.select(F.col("file_name").alias("log_file"), F.lit(True).alias("listed")).distinct()
    joined = listed.join(per_file, "log_file", "full_outer")
    has_lines = F.col("n_rows").isNotNull()
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    n_lines = F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint"))
    return joined.select(
        "log_file",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        has_lines.alias("has_lines"),
        n_rows.alias("n_rows"),
        n_lines.alias("n_lines"),
        F.col("max_line_no"),
        F.when(has_lines, F.col("max_line_no") - n_lines).otherwise(F.lit(0).cast("bigint")).alias("n_missing_line_no"),
        (n_rows - n_lines).alias("n_repeated_rows"),
    )


def traffic_by_server(clean_with_file: DataFrame, files: DataFrame) -> DataFrame:
    """Requests, bytes and non-200 responses per web server and calendar date.

    ``clean_with_file`` is the clean table with its ``log_file`` column kept.
    Requests are first summed per (file, date), which leaves a few rows per
    file; only those rows are joined to the listing to name the server.  An
    unlisted file gives server NULL.
    """
    per_file = clean_with_file.groupBy("log_file", P.calendar_date().alias("date")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum("content_size").alias("n_bytes"),
        F.count_if(F.col("status") != 200).alias("n_non_ok"),
    )
    servers = files.select(F.col("file_name").alias("log_file"), "server").dropDuplicates(["log_file"])
    return (
        per_file.join(servers, "log_file", "left")
        .groupBy("server", "date")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("n_non_ok").alias("n_non_ok"),
        )
    )


def with_lateness(clean_with_arrival: DataFrame) -> DataFrame:
    """Add ``lateness``: seconds from the request's instant to its arrival at the collector.

    Needs ``time``, ``timestamp`` (for the UTC offset) and ``received_at``.
    The instant is the wall clock read as UTC minus the offset.  Rows without
    a time or an offset get NULL.
    """
    # Whole microseconds first, one division last, so no precision is lost
    # subtracting two instants near 1.8e9 seconds.
    event_micros = P.event_epoch_seconds("time", "timestamp").cast("long") * 1_000_000
    lateness = (F.unix_micros(F.col("received_at")) - event_micros) / F.lit(1_000_000.0)
    return clean_with_arrival.withColumn("lateness", lateness)


def late_arrival_by_date(clean_with_arrival: DataFrame, *, late_after_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per log date: requests, lines that arrived more than a day late, and the largest delay in hours."""
    timed = with_lateness(clean_with_arrival).filter(F.col("lateness").isNotNull())
    return (
        timed.groupBy(P.calendar_date().alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("lateness") > late_after_seconds).alias("n_late"),
            (F.max("lateness") / F.lit(3600.0)).alias("max_lateness_hours"),
        )
        .orderBy("date")
    )


def server_clock_skew(clean_with_arrival_and_file: DataFrame, files: DataFrame) -> DataFrame:
    """Per web server and log date: how its request instants compare with arrival times.

    ``n_clock_ahead`` counts lines that reached the collector before the
    instant they claim (the server's clock runs ahead, or its offset is
    wrong); ``n_late_day`` those more than a day late.  Lateness is in
    seconds.  Lines are first summed per (file, date), and only those rows
    are joined to the listing to name the server; unlisted files give NULL.
    """
    timed = with_lateness(clean_with_arrival_and_file).filter(F.col("lateness").isNotNull())
    per_file = timed.groupBy("log_file", P.calendar_date().alias("date")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("lateness") < 0).alias("n_clock_ahead"),
        F.count_if(F.col("lateness") > DAY_SECONDS).alias("n_late_day"),
        F.min("lateness").alias("min_lateness"),
        F.max("lateness").alias("max_lateness"),
        F.sum("lateness").alias("sum_lateness"),
    )
    servers = files.select(F.col("file_name").alias("log_file"), "server").dropDuplicates(["log_file"])
    return (
        per_file.join(servers, "log_file", "left")
        .groupBy("server", "date")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_clock_ahead").alias("n_clock_ahead"),
            F.sum("n_late_day").alias("n_late_day"),
            F.min("min_lateness").alias("min_lateness_seconds"),
            F.max("max_lateness").alias("max_lateness_seconds"),
            (F.sum("sum_lateness") / F.sum("n_requests")).alias("mean_lateness_seconds"),
        )
    )


def late_lines(lines: DataFrame, months, *, allowed_seconds: int = DAY_SECONDS) -> DataFrame:
    """Lines that reached the collector more than ``allowed_seconds`` after their request.

    Works on batch and streaming input alike: it is a per-line test.  Lines
    without a usable time or offset are not returned.
    """
    from weblens.plans.clean import add_time, parse_logs

    parsed = parse_logs(lines, keep=["line_id", "log_file", "line_no", "received_at", "value"])
    timed = add_time(parsed.select("line_id", "log_file", "line_no", "received_at", "value", "timestamp"),
                     months, keep_timestamp=True)
    event = P.event_epoch_seconds("time", "timestamp")
    lateness = (F.floor(P.instant_epoch_seconds("received_at")) - event).cast("bigint")
    return (
        timed.withColumn("lateness_seconds", lateness)
        .filter(F.col("lateness_seconds") > allowed_seconds)
        .select("line_id", "log_file", "line_no", "value", "lateness_seconds")
    )
