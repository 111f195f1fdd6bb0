"""The full analysis at once: every report from one parse, and the chart data.

``write_report_bundle`` parses the raw lines a single time by writing the
clean table (see ``weblens.plans.ingest``), then computes each report from
that columnar table, where each report reads only the columns it needs.  The
404 reports, six of the thirteen, read a small table of the 404 responses
written once after the clean table, instead of scanning the clean table six
times.  The reports are independent jobs, so they are submitted together
from a few threads and Spark runs them side by side on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from weblens.operators import reports as R
from weblens.plans.ingest import read_clean, write_ingest

# The reports of the original analysis, by name; the 404 reports read only the 404 rows.
NOT_FOUND_REPORTS = (
    "not_found_count", "top_not_found_endpoints", "top_not_found_hosts",
    "not_found_by_day", "top_not_found_days", "not_found_by_hour",
)
BUNDLE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "content_size_stats": R.content_size_stats,
    "status_frequency": R.status_frequency,
    "status_log_frequency": R.status_log_frequency,
    "top_hosts": R.top_hosts,
    "top_endpoints": R.top_endpoints,
    "top_error_endpoints": R.top_error_endpoints,
    "avg_daily_requests_per_host": R.avg_daily_requests_per_host,
    "not_found_count": R.not_found_count,
    "top_not_found_endpoints": R.top_not_found_endpoints,
    "top_not_found_hosts": R.top_not_found_hosts,
    "not_found_by_day": R.not_found_by_day,
    "top_not_found_days": R.top_not_found_days,
    "not_found_by_hour": R.not_found_by_hour,
}


def write_reports(
    clean: DataFrame,
    output: str,
    reports: Mapping[str, Callable[[DataFrame], DataFrame]] = BUNDLE_REPORTS,
    *,
    not_found: DataFrame | None = None,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Write each report as its own table under ``output`` and list them with their row counts.

    When ``not_found`` (the clean rows with status 404) is given, the 404
    reports read it instead of ``clean``.
    """
    spark = clean.sparkSession

    def run(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, int]:
        name, build = item
        source = not_found if (not_found is not None and name in NOT_FOUND_REPORTS) else clean
        path = f"{output.rstrip('/')}/{name}"
        # The row count is gathered while the report is written, not by a second job.
        rows = Observation(f"rows_{name}")
        build(source).observe(rows, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(path)
        return name, int(rows.get["n"])

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        counts = list(pool.map(run, reports.items()))
    return spark.createDataFrame(counts, "report STRING, n_rows BIGINT")


def write_report_bundle(
    lines: DataFrame,
    months: DataFrame | Mapping[str, int],
    output: str,
    *,
    parallel_jobs: int = 8,
) -> DataFrame:
    """Parse once into ``output/ingest``, keep the 404s in ``output/not_found``, write every report under ``output/reports``."""
    spark: SparkSession = lines.sparkSession
    base = output.rstrip("/")
    write_ingest(lines, months, f"{base}/ingest")
    clean = read_clean(spark, f"{base}/ingest")
    R.not_found_requests(clean).write.mode("overwrite").parquet(f"{base}/not_found")
    not_found = spark.read.schema(clean.schema).parquet(f"{base}/not_found")
    return write_reports(clean, f"{base}/reports", not_found=not_found, parallel_jobs=parallel_jobs)


def read_report(spark: SparkSession, output: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{output.rstrip('/')}/reports/{name}")


def chart_series(clean: DataFrame) -> DataFrame:
    """``chart, position, x, y``: the points of the five analysis charts.

    status_count and status_log_count follow the status ranking (most
    frequent first, ties by status); avg_daily_requests, not_found_by_day
    and not_found_by_hour follow their key.  All five are derived from one
    aggregate of the clean rows by (status, day, hour, host), so the input is
    read and parsed once and every chart shares that shuffle.  Each chart has
    at most a few dozen points (status codes, days of month, hours), so
    numbering them needs no partitioning.
    """
    base = clean.groupBy(
        "status",
        F.dayofmonth("time").alias("day"),
        F.hour("time").alias("hour"),
        "host",
    ).agg(F.count(F.lit(1)).alias("n"))

    statuses = base.groupBy("status").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("status").asc())).cast("int")
    ranked = statuses.select(rank.alias("position"), "status", "n")
    status_count = ranked.select(
        F.lit("status_count").alias("chart"), "position",
        F.col("status").cast("string").alias("x"), F.col("n").cast("double").alias("y"),
    )
    status_log = ranked.select(
        F.lit("status_log_count").alias("chart"), "position",
        F.col("status").cast("string").alias("x"), F.ln(F.col("n").cast("double")).alias("y"),
    )

    def numbered(df: DataFrame, chart: str, key: str, value: Column) -> DataFrame:
        # Rows without a key or a value are dropped after numbering (they sort
        # last), so the filter stays above the shared aggregate.
        pos = F.row_number().over(Window.orderBy(F.col(key).asc_nulls_last())).cast("int")
        return df.select(
            F.lit(chart).alias("chart"), pos.alias("position"),
            F.col(key).cast("string").alias("x"), value.cast("double").alias("y"),
        ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())

    not_found = F.sum(F.when(F.col("status") == R.NOT_FOUND, F.col("n")))
    per_day = base.groupBy("day").agg(
        F.sum("n").alias("reqs"), F.count_distinct("host").alias("hosts"), not_found.alias("nf")
    )
    per_hour = base.groupBy("hour").agg(not_found.alias("nf"))
    avg_daily = numbered(per_day, "avg_daily_requests", "day", F.col("reqs") / F.col("hosts"))
    by_day = numbered(per_day.filter(F.col("nf").isNotNull()), "not_found_by_day", "day", F.col("nf"))
    by_hour = numbered(per_hour.filter(F.col("nf").isNotNull()), "not_found_by_hour", "hour", F.col("nf"))
    return status_count.unionByName(status_log).unionByName(avg_daily).unionByName(by_day).unionByName(by_hour)
