"""Incremental ingestion: each line of the delivered log files cleaned exactly once across runs.

A file becomes available when the collector lists it as delivered, or, for a
file missing from the listing, when its last line arrived.  Each run takes
the available files that have lines not yet taken, and appends the clean rows
of those lines to the target table.  Lines may still arrive for a file taken
earlier, in order of ``received_at``: the ledger says how far each file was
taken, and a later run takes the rest.  Lines without ``received_at`` count as
the first of their file.

Exactly-once across stops and restarts comes from two folders under the
target, both written by Spark jobs:

* ``_ledger/run=N`` lists the files of run ``N``, each with the arrival times
  after and through which its lines are taken; it is written first and never
  changes.
* ``data/run=N`` holds run ``N``'s clean rows, written with Spark's commit
  protocol, so it is either complete (has ``_SUCCESS``) or shows no rows.

A run whose ledger exists but whose data did not commit is redone from its
own ledger, overwriting its data folder, before any new run starts.  So a
line is never taken twice (the ledger says who took it) and never lost (its
run is redone until its data commits).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.archive import utc_date
from weblens.plans.clean import clean_logs
from weblens.plans.landing import on_dates
from weblens.session import finished_parts, path_exists
from weblens.sources.text import spread_lines

LEDGER_SCHEMA = "log_file STRING, available_at TIMESTAMP, since TIMESTAMP, after TIMESTAMP, through TIMESTAMP"
CLEAN_SCHEMA = (
    "host STRING, method STRING, endpoint STRING, protocol STRING, status INT, content_size BIGINT, time TIMESTAMP_NTZ"
)


def arrived_at() -> Column:
    """When a line arrived; the earliest time there is for lines that don't say."""
    return F.coalesce(F.col("received_at"), F.lit("0001-01-02 00:00:00").cast("timestamp"))


@dataclass
class RunResult:
    run: int | None
    redone: list[int]


def file_availability(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``log_file, available_at, since, through``: when each file could first be ingested, and when its first and last line arrived."""
    last_line = lines.groupBy("log_file").agg(
        F.max("received_at").alias("last_received"), F.max(arrived_at()).alias("through"), F.min(arrived_at()).alias("since")
    )
    listed = files.select(F.col("file_name").alias("log_file"), "delivered_at").dropDuplicates(["log_file"])
    return last_line.join(listed, "log_file", "left").select(
        "log_file", F.coalesce(F.col("delivered_at"), F.col("last_received")).alias("available_at"), "since", "through"
    )


class IncrementalIngest:
    """Ingest files into ``target`` run by run; see the module notes for the guarantees."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.ledger = f"{self.target}/_ledger"
        self.data = f"{self.target}/data"

    # -------------------------------------------------------------- state
    def _taken(self) -> DataFrame:
        """``_file, after``: how far each file was taken by all runs so far."""
        runs = finished_parts(self.spark, self.ledger, "run")
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(*runs.values()) if runs else \
            self.spark.createDataFrame([], LEDGER_SCHEMA)
        return ledger.groupBy(F.col("log_file").alias("_file")).agg(F.max("through").alias("after"))

    def runs(self) -> list[int]:
        return sorted(finished_parts(self.spark, self.ledger, "run"))

    def committed(self, run: int) -> bool:
        return path_exists(self.spark, f"{self.data}/run={run}/_SUCCESS")

    # -------------------------------------------------------------- steps
    def plan_run(self, availability: DataFrame, as_of: datetime | None) -> int | None:
        """Record the next run's files in the ledger; returns its number, or None when nothing is new."""
        ready = availability if as_of is None else availability.filter(F.col("available_at") <= F.lit(as_of))
        ready = ready.join(self._taken(), F.col("log_file").eqNullSafe(F.col("_file")), "left")
        ready = ready.filter("after IS NULL OR through > after").select("log_file", "available_at", "since", "after", "through")
        if ready.isEmpty():
            return None
        run = max(self.runs(), default=0) + 1
        ready.write.mode("overwrite").parquet(f"{self.ledger}/run={run}")
        return run

    def write_run(self, run: int, lines: DataFrame, months: DataFrame | Mapping[str, int]) -> None:
        """Clean the run's lines and write them as the run's data (replacing any partial attempt).

        Of a table of lines by received date, only the dates that the run's lines came on are read.
        """
        files = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.ledger}/run={run}")
        day = lambda moment: utc_date(F.unix_seconds(moment))
        earliest = F.coalesce("after", "since", F.lit("0001-01-02 00:00:00").cast("timestamp"))
        dates = files.agg(F.min(day(earliest)), F.max(day(F.col("through")))).first()
        lines = on_dates(lines, *dates)
        files = files.withColumnRenamed("log_file", "_file")
        new = (arrived_at() <= F.col("through")) & (F.col("after").isNull() | (arrived_at() > F.col("after")))
        taken = lines.join(files, F.col("log_file").eqNullSafe(F.col("_file")) & new, "left_semi")
        clean_logs(spread_lines(taken), months).write.mode("overwrite").parquet(f"{self.data}/run={run}")

    def run_once(
        self,
        lines: DataFrame,
        files: DataFrame,
        months: DataFrame | Mapping[str, int],
        *,
        as_of: datetime | None = None,
    ) -> RunResult:
        """Finish any interrupted run, then ingest the files available at ``as_of`` (all when None)."""
        redone = [r for r in self.runs() if not self.committed(r)]
        for run in redone:
            self.write_run(run, lines, months)
        run = self.plan_run(file_availability(lines, files), as_of)
        if run is not None:
            self.write_run(run, lines, months)
        return RunResult(run, redone)

    def table(self) -> DataFrame:
        """The clean table: the rows of every committed run."""
        runs = finished_parts(self.spark, self.data, "run")
        if not runs:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        return self.spark.read.schema(CLEAN_SCHEMA).parquet(*runs.values()).select(*P.CLEAN_COLUMNS)


def delivery_cutoffs(availability: DataFrame, step_days: int) -> list[datetime]:
    """Run times every ``step_days`` from the first to the last availability (two numbers read back)."""
    bounds = availability.agg(F.min("available_at").alias("lo"), F.max("available_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    from datetime import timedelta

    cutoffs, t = [], lo
    while t < hi:
        cutoffs.append(t)
        t = t + timedelta(days=step_days)
    return cutoffs
