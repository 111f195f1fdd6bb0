"""A daily per-host traffic table, kept current by merging batches of new lines.

The target is a Parquet table partitioned by ``date`` with one row per
(date, host): requests, bytes and 404s.  Each batch is merged by date and
host: rows of dates the batch touches are re-summed with the batch's rows
and those date partitions are overwritten (dynamic partition overwrite);
every other partition is left as it is, so late lines for old dates cost
only their own dates.

Each row also records ``merged_through``, the sequence number of the last
batch merged into its partition.  A batch skips every partition that
already carries its number or a later one, so merging a batch twice (after
a crash, or by mistake) leaves the table unchanged, even when the first
attempt stopped halfway through replacing partitions.  Batches must be
merged in sequence order.

``merge_arrivals`` records the arrival times that each batch covers in
``_batches`` before it merges the batch.  The next call repeats the last one, in
case it stopped halfway, and goes on from its end.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.clean import clean_logs
from weblens.plans.landing import batch_lines
from weblens.session import finished_parts, path_exists, shared_dir
from weblens.sources.text import spread_lines

MEASURES = ("n_requests", "n_bytes", "n_not_found")
TABLE_COLUMNS = ("date", "host", *MEASURES)


def daily_host_traffic(clean: DataFrame) -> DataFrame:
    """``date, host, n_requests, n_bytes, n_not_found`` over clean rows that have a time."""
    return (
        clean.groupBy(P.calendar_date().alias("date"), "host")
        .agg(
            F.count("time").alias("n_requests"),
            F.sum("content_size").alias("n_bytes"),
            F.count_if(F.col("status") == 404).alias("n_not_found"),
        )
        .filter("n_requests > 0")  # no filter on the time itself, which would be parsed again for it
    )


class DailyHostTraffic:
    """The merged table at ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")

    def exists(self) -> bool:
        return path_exists(self.spark, self.target)

    def _stored(self) -> DataFrame:
        # With its schema, a folder left by a stopped first merge reads as empty.
        schema = "host STRING, n_requests BIGINT, n_bytes BIGINT, n_not_found BIGINT, merged_through INT, date DATE"
        return self.spark.read.schema(schema).parquet(self.target)

    def merge(self, batch_lines: DataFrame, months: DataFrame | Mapping[str, int], seq: int) -> bool:
        """Merge one batch of raw lines as batch number ``seq``; False when nothing was left to merge."""
        # The batch's per-(date, host) sums, computed once for every use below.
        shared_dir(self.spark)
        batch = daily_host_traffic(clean_logs(batch_lines, months)).checkpoint()
        if self.exists():
            stored = self._stored()
            touched = batch.select("date").distinct()
            current = stored.join(touched, "date", "left_semi")
            marks = current.groupBy("date").agg(F.max("merged_through").alias("mark"))
            batch = (
                batch.join(marks, "date", "left")
                .filter(F.col("mark").isNull() | (F.col("mark") < seq))
                .drop("mark")
            )
            current = current.join(batch.select("date").distinct(), "date", "left_semi").select(*TABLE_COLUMNS)
            combined = current.unionByName(batch)
        else:
            combined = batch
        merged = combined.groupBy("date", "host").agg(*[F.sum(m).alias(m) for m in MEASURES])
        merged = merged.select(*TABLE_COLUMNS, F.lit(seq).alias("merged_through"))
        # Cut the lineage to the stored table before overwriting its partitions.
        shared_dir(self.spark)
        merged = merged.checkpoint(eager=True)
        if merged.isEmpty():
            return False
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(self.target)
        )
        return True

    def merge_arrivals(self, lines: DataFrame, months: DataFrame | Mapping[str, int], period_days: int) -> None:
        """Merge all lines received since the last call, one batch per ``period_days`` of arrivals."""
        period, folder, last = "start TIMESTAMP, end TIMESTAMP", f"{self.target}/_batches", 0
        if known := finished_parts(self.spark, folder, "batch"):
            last = max(known)
            start, end = self.spark.read.schema(period).parquet(known[last]).first()
            self.merge(spread_lines(batch_lines(lines, start, end)), months, last)
            lines = batch_lines(lines, end)
        for seq, start, end in arrival_batches(lines, period_days):
            batch = self.spark.createDataFrame([(start, end)], period).coalesce(1)
            batch.write.mode("overwrite").parquet(f"{folder}/batch={last + seq}")
            self.merge(spread_lines(batch_lines(lines, start, end)), months, last + seq)

    def table(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame(
                [], "date DATE, host STRING, n_requests BIGINT, n_bytes BIGINT, n_not_found BIGINT"
            )
        stored = self._stored()
        return stored.select(
            F.col("date").cast("date"), "host",
            *[F.col(m).cast("bigint").alias(m) for m in MEASURES],
        )


def arrival_batches(lines: DataFrame, period_days: int) -> list[tuple[int, object, object]]:
    """``(seq, start, end)`` of successive ``period_days`` periods of ``received_at`` (bounds read back).

    The last one ends right after the last line, so that later lines fall into new batches.
    """
    from datetime import timedelta

    bounds = lines.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    out, seq, start = [], 1, lo
    while start <= hi:
        end = min(start + timedelta(days=period_days), hi + timedelta(microseconds=1))
        out.append((seq, start, end))
        seq, start = seq + 1, end
    return out
