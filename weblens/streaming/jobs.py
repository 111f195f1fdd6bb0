"""Structured Streaming jobs over log lines as they arrive.

The source is a landing folder into which the collector drops files of
lines: Parquet with the ``access_lines`` columns (``line_stream``) or raw
gzip and plain log files (``text_line_stream``), read a few files per
micro-batch, in arrival order.  Every job keeps its
progress and state in a checkpoint folder, so it can be stopped and
restarted at any point without losing or double counting lines.

Sinks:

* append-only results (clean rows, late lines) use Spark's file sink, which
  commits each micro-batch exactly once;
* running aggregates run in update mode, and each micro-batch's changed
  rows are written to ``<output>/batch_id=N`` by ``UpdateLog``.  A replayed
  batch overwrites its own folder, so replays are harmless, and the current
  table is the latest row per key (``UpdateLog.current``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.functions import parse as P
from weblens.operators import files as FI
from weblens.operators import reports as R
from weblens.plans.clean import clean_logs
from weblens.plans.ingest import classify_lines
from weblens.session import finished_parts

LINE_SCHEMA = "line_id BIGINT, log_file STRING, line_no BIGINT, received_at TIMESTAMP, value STRING"


# Enough files for a batch to keep a cluster busy, as one gzip file is one task.
FILES_PER_BATCH = 1000


def line_stream(spark: SparkSession, folder: str, *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Lines dropped into ``folder``, oldest files first, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def text_line_stream(spark: SparkSession, folder: str, *, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw log files (gzip or plain) dropped into ``folder`` or below it, as lines in the same layout.

    The file's path stands in for ``log_file`` and its modification time for
    ``received_at``; text files carry no line ids or numbers, so those are
    NULL.
    """
    raw = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return raw.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("log_file"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value"),
    )


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


class UpdateLog:
    """Changed rows of a running aggregate, one folder per micro-batch.

    Every ``snapshot_every`` batches the current table is also written as a
    snapshot (``<path>/_snapshots/through=N``); reading the current table then
    takes the newest snapshot and only the batch folders after it, so reads
    stay bounded however long the stream runs.
    """

    def __init__(self, path: str, keys: Sequence[str], *, snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.snapshots = f"{self.path}/_snapshots"

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(changes.sparkSession, batch_id)

    def snapshot(self, spark: SparkSession, through: int) -> None:
        """Write the current table as of batch ``through``."""
        self.current(spark, through=through).write.mode("overwrite").parquet(
            f"{self.snapshots}/through={through}"
        )

    def _latest_snapshot(self, spark: SparkSession, through: int | None) -> tuple[int, DataFrame] | None:
        parts = finished_parts(spark, self.snapshots, "through")
        usable = [n for n in parts if through is None or n <= through]
        return (max(usable), spark.read.parquet(parts[max(usable)])) if usable else None

    def current(self, spark: SparkSession, *, through: int | None = None) -> DataFrame:
        """The latest row of every key over all committed micro-batches (up to ``through``)."""
        log = spark.read.parquet(self.path)
        if through is not None:
            log = log.filter(F.col("batch_id") <= through)
        base = self._latest_snapshot(spark, through)
        if base is not None:
            last, rows = base
            log = log.filter(F.col("batch_id") > last).unionByName(rows.withColumn("batch_id", F.lit(last)))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
        return latest.select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- clean rows

def start_clean_stream(
    lines: DataFrame,
    months: DataFrame | Mapping[str, int],
    output: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse and clean every line as it arrives; clean rows and set-aside lines land under ``output``.

    Rows are partitioned by ``outcome`` as in the batch ingest, so
    ``weblens.plans.ingest.read_clean`` and ``read_quarantine`` read them.
    """
    rows = classify_lines(lines, months)
    writer = rows.writeStream.format("parquet").partitionBy("outcome").option("path", output)
    return _start(writer, checkpoint, trigger)


def start_late_lines_stream(
    lines: DataFrame,
    months: DataFrame | Mapping[str, int],
    output: str,
    checkpoint: str,
    *,
    allowed_seconds: int = FI.DAY_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write lines that reached the collector more than ``allowed_seconds`` late to ``output``."""
    late = FI.late_lines(lines, months, allowed_seconds=allowed_seconds)
    writer = late.writeStream.format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- running aggregates

def _start_update_log(agg: DataFrame, log: UpdateLog, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(log.write)
    return _start(writer, checkpoint, trigger)


def status_frequency_log(output: str) -> UpdateLog:
    return UpdateLog(output, ["status"])


def start_status_frequency_stream(
    lines: DataFrame, months, output: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Requests per status, updated as lines arrive."""
    agg = R.count_by(clean_logs(lines, months), "status")
    return _start_update_log(agg, status_frequency_log(output), checkpoint, trigger)


def daily_unique_hosts_log(output: str) -> UpdateLog:
    return UpdateLog(output, ["date"])


def start_daily_unique_hosts_stream(
    lines: DataFrame, months, output: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Exact distinct hosts per calendar date, late lines included.

    The state keeps each (date, host) pair once; its size is the number of
    distinct pairs, not of lines.  No line is dropped for lateness, so no
    watermark bounds it.
    """
    pairs = clean_logs(lines, months).select(P.calendar_date().alias("date"), "host")
    agg = pairs.dropDuplicates(["date", "host"]).groupBy("date").agg(F.count(F.lit(1)).alias("total_hosts"))
    return _start_update_log(agg, daily_unique_hosts_log(output), checkpoint, trigger)


def not_found_by_hour_window_log(output: str) -> UpdateLog:
    return UpdateLog(output, ["window_start"])


def start_not_found_by_hour_window_stream(
    lines: DataFrame, months, output: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """404s per tumbling wall-clock hour; a late line still updates its window."""
    rows = R.not_found_requests(clean_logs(lines, months)).filter(F.col("time").isNotNull())
    agg = rows.groupBy(F.window("time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_requests"))
    agg = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests"
    )
    return _start_update_log(agg, not_found_by_hour_window_log(output), checkpoint, trigger)


class TopKMerge:
    """Keep the current top ``k`` of a running count, changing only with the keys each batch updates.

    Counts only grow, so a key outside the old top ``k`` that a batch did
    not update cannot enter it: the new top ``k`` is the best ``k`` of the
    old top ``k`` (with updated counts) and the batch's updated keys.  Each
    batch writes a new version ``<path>/version=N`` from the previous one.
    """

    def __init__(self, path: str, key: str, measure: str = "n_requests", k: int = 20):
        self.path = path.rstrip("/")
        self.key, self.measure, self.k = key, measure, k

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        earlier = {n: folder for n, folder in finished_parts(spark, self.path, "version").items() if n < batch_id}
        return spark.read.parquet(earlier[max(earlier)]).select(self.key, self.measure) if earlier else None

    def write(self, updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        updated = updated.select(self.key, self.measure).persist()
        try:
            previous = self._previous(spark, batch_id)
            candidates = updated
            if previous is not None:
                kept = previous.join(updated.select(self.key), self.key, "left_anti")
                candidates = kept.unionByName(updated)
            top = R.top_k(candidates, [self.key], self.k, measure=self.measure)
            top.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")
        finally:
            updated.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        versions = finished_parts(spark, self.path, "version")
        return spark.read.parquet(versions[max(versions)]).select(self.key, self.measure)


def start_top_not_found_endpoints_stream(
    lines: DataFrame, months, output: str, checkpoint: str, *, k: int = 20, trigger: dict | None = None
) -> StreamingQuery:
    """The ``k`` endpoints with the most 404s, refreshed after every micro-batch.

    The state keeps the count of every endpoint, not only the current top.
    """
    counts = R.count_by(R.not_found_requests(clean_logs(lines, months)), "endpoint")
    merger = TopKMerge(output, "endpoint", k=k)
    writer = counts.writeStream.outputMode("update").foreachBatch(merger.write)
    return _start(writer, checkpoint, trigger)


# ---------------------------------------------------------------- watermarked

CLOCK_AHEAD_SECONDS = 600


def _with_instant(lines: DataFrame, months) -> DataFrame:
    """Clean requests with their ``instant`` and the ``latest`` one that an honest clock can give."""
    rows = clean_logs(lines, months, keep=["value", "received_at"], keep_timestamp=True)
    instant = F.timestamp_seconds(P.event_epoch_seconds("time", "timestamp"))
    latest = F.col("received_at") + F.make_dt_interval(secs=F.lit(CLOCK_AHEAD_SECONDS))
    return rows.select("value", "received_at", instant.alias("instant"), latest.alias("latest"))


def start_fast_clock_lines_stream(
    lines: DataFrame, months, output: str, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Lines that the watermarked counts leave out because their clock is fast: ``value, received_at, instant``."""
    ahead = _with_instant(lines, months).filter("instant > latest").drop("latest")
    return _start(ahead.writeStream.outputMode("append").format("parquet").option("path", output), checkpoint, trigger)


def start_hourly_requests_watermarked_stream(
    lines: DataFrame,
    months,
    output: str,
    checkpoint: str,
    *,
    allowed_lateness: str = "6 hours",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Requests per UTC hour of their true instant, with state bounded by a watermark.

    The event time is the request's instant (wall clock minus its offset),
    so servers in different zones share one clock.  A window is emitted once
    the watermark, the latest instant seen minus ``allowed_lateness``,
    passes its end; lines that arrive after that are dropped, which is what
    keeps the state small.  Lines without a usable time are left out, and so
    are lines from clocks more than ``CLOCK_AHEAD_SECONDS`` fast: one of them
    would push the watermark past all honest lines.
    ``start_fast_clock_lines_stream`` keeps those.
    """
    timed = _with_instant(lines, months).filter("instant <= latest").select("instant")
    agg = (
        timed.withWatermark("instant", allowed_lateness)
        .groupBy(F.window("instant", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("n_requests"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_requests")
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, trigger)
