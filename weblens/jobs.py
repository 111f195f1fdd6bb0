"""Ready-to-run reports over a folder of log tables.

Each function takes a ``SparkSession`` and a folder, and returns the report as
a DataFrame (nothing runs until the caller acts on it, except where noted).
The folder holds the ``access_lines``, ``log_files`` and ``month_names`` Parquet
tables, or raw log files, gzip or plain.  These are thin compositions of the operators in
``weblens.operators`` and ``weblens.plans``; use those directly to run the
same logic over other inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import files as FI
from weblens.operators import quality as Q
from weblens.operators import reports as R
from weblens.operators import sessions as S
from weblens.operators import visits as V
from weblens.plans.clean import clean_logs as _clean_logs
from weblens.plans.clean import parse_logs as _parse_logs
from weblens.sources import tables as T
from weblens.sources import text as X


def lines(spark: SparkSession, tables_dir: str, *, numbered: bool = True) -> DataFrame:
    """The delivered lines, spread over the session's cores for parsing."""
    return X.spread_lines(T.access_lines(spark, tables_dir, numbered=numbered))


def clean(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The clean request table of every delivered line."""
    numbered = "line_no" in options.get("keep", ())
    return _clean_logs(lines(spark, tables_dir, numbered=numbered), T.month_names(spark, tables_dir), **options)


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parse_logs(lines(spark, tables_dir, numbered=False))


# ---------------------------------------------------------------- parse and audit

def parse_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed(spark, tables_dir)


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean(spark, tables_dir)


def sample_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.sample_lines(T.access_lines(spark, tables_dir), 15)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.parsed_shape(T.access_lines(spark, tables_dir))


def null_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_line_count(T.access_lines(spark, tables_dir))


def bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A line with a size has all other fields too, so only lines without one need to be parsed.
    return Q.bad_rows(_parse_logs(Q.lines_missing_size(lines(spark, tables_dir, numbered=False))))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_counts(parsed(spark, tables_dir))


def lines_missing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lines_missing_status(lines(spark, tables_dir))


def lines_missing_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.lines_missing_size(lines(spark, tables_dir))


def pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.pattern_coverage(lines(spark, tables_dir))


def audit_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.audit_logs(lines(spark, tables_dir), T.month_names(spark, tables_dir))


def blank_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.blank_counts(clean(spark, tables_dir))


# ---------------------------------------------------------------- filters and sizes

def non_ok_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.non_ok_requests(clean(spark, tables_dir))


def not_found_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_requests(clean(spark, tables_dir))


def content_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.content_size_summary(clean(spark, tables_dir))


def content_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.content_size_stats(clean(spark, tables_dir))


def content_size_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.content_size_by_status(clean(spark, tables_dir))


# ---------------------------------------------------------------- status codes

def status_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_frequency(clean(spark, tables_dir))


def distinct_status_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_status_count(clean(spark, tables_dir))


def status_log_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_log_frequency(clean(spark, tables_dir))


def status_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_ranking(clean(spark, tables_dir))


def status_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_by_date(clean(spark, tables_dir))


# ---------------------------------------------------------------- hosts and days

def unique_host_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unique_host_count(clean(spark, tables_dir))


def host_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.host_days(clean(spark, tables_dir))


def daily_unique_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_unique_hosts(clean(spark, tables_dir))


def daily_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_requests(clean(spark, tables_dir))


def avg_daily_requests_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_daily_requests_per_host(clean(spark, tables_dir))


def daily_requests_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_requests(clean(spark, tables_dir), grain="date")


def daily_unique_hosts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_unique_hosts(clean(spark, tables_dir), grain="date")


def avg_daily_requests_per_host_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.avg_daily_requests_per_host(clean(spark, tables_dir), grain="date")


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_requests(clean(spark, tables_dir))


def bytes_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bytes_by_date(clean(spark, tables_dir))


def host_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.host_sessions(clean(spark, tables_dir))


def host_retention_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.host_retention_by_week(clean(spark, tables_dir))


def related_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the page views of all visits and counts the visits when called."""
    return V.related_pages(clean(spark, tables_dir))


# ---------------------------------------------------------------- 404 analysis

def not_found_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_count(clean(spark, tables_dir))


def not_found_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_by_day(clean(spark, tables_dir))


def not_found_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_by_hour(clean(spark, tables_dir))


def not_found_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_by_date(clean(spark, tables_dir))


def not_found_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_by_date_hour(clean(spark, tables_dir))


def not_found_share_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.not_found_share_by_date(clean(spark, tables_dir))


def not_found_spike_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints the 404s per date-hour and reads back their mean and deviation when called."""
    return R.not_found_spike_hours(clean(spark, tables_dir))


def not_found_storms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints the 404s per hour and endpoint and reads back the spike threshold when called."""
    from weblens.operators.storms import not_found_storms as _f

    return _f(clean(spark, tables_dir))


def broken_link_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.broken_link_report(clean(spark, tables_dir))


def broken_link_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the paths and how often each worked or was missing when called."""
    from weblens.operators.redirects import broken_link_suggestions as _f

    return _f(clean(spark, tables_dir))


def missing_page_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the 404s per host, endpoint and second when called."""
    return V.missing_page_scans(clean(spark, tables_dir))


def endpoint_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.endpoint_error_rates(clean(spark, tables_dir))


# ---------------------------------------------------------------- top-k

def top_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_hosts(clean(spark, tables_dir))


def top_hosts_dotted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_hosts_dotted(clean(spark, tables_dir))


def top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_endpoints(clean(spark, tables_dir))


def top_error_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_error_endpoints(clean(spark, tables_dir))


def top_not_found_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_not_found_endpoints(clean(spark, tables_dir))


def top_not_found_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_not_found_hosts(clean(spark, tables_dir))


def top_not_found_host_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_not_found_host_endpoints(clean(spark, tables_dir))


def top_not_found_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_not_found_days(clean(spark, tables_dir))


def top_endpoints_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_endpoints_by_bytes(clean(spark, tables_dir))


def top_hosts_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_hosts_per_date(clean(spark, tables_dir))


def endpoint_normalised_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.endpoint_normalised_counts(clean(spark, tables_dir))


def top_user_agents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_user_agents(clean(spark, tables_dir, keep=["value"]))


def bot_traffic_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.bot_traffic_by_date(clean(spark, tables_dir, keep=["value"]))


def top_referrers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_referrers(clean(spark, tables_dir, keep=["value"]))


# ---------------------------------------------------------------- files, servers, arrival

def validate_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.validate_file_manifest(T.access_lines(spark, tables_dir), T.log_files(spark, tables_dir))


def traffic_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.traffic_by_server(clean(spark, tables_dir, keep=["log_file"]), T.log_files(spark, tables_dir))


def server_clock_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.server_clock_skew(
        clean(spark, tables_dir, keep=["log_file", "received_at"], keep_timestamp=True),
        T.log_files(spark, tables_dir),
    )


def peak_load_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.operators.load import peak_load_by_server as _f

    return _f(clean(spark, tables_dir, keep=["line_id", "log_file"]))


def late_arrival_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FI.late_arrival_by_date(clean(spark, tables_dir, keep=["received_at"], keep_timestamp=True))


# ---------------------------------------------------------------- written tables

def _output_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A folder per job and input that later sessions find again."""
    import hashlib

    from weblens.session import lasting_dir

    return lasting_dir(spark, job, hashlib.sha1(tables_dir.encode()).hexdigest()[:12])


def _ingested(spark: SparkSession, tables_dir: str, output: str | None) -> str:
    """Parse all lines into a new version of the ingest table and return its folder."""
    from weblens.plans.ingest import write_ingest
    from weblens.session import new_version

    version = new_version(output or _output_dir(spark, "ingest_clean_logs", tables_dir))
    write_ingest(lines(spark, tables_dir), T.month_names(spark, tables_dir), version)
    return version


def ingest_clean_logs(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Write the clean table and the quarantine in one pass, and return the clean table.

    Runs the write when called.  Each run writes a new version below
    ``output``; ``weblens.session.newest_version`` names the one that counts,
    and tables returned earlier stay readable.
    """
    from weblens.plans.ingest import read_clean

    return read_clean(spark, _ingested(spark, tables_dir, output))


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Like ``ingest_clean_logs``, but returns the quarantine."""
    from weblens.plans.ingest import read_quarantine

    return read_quarantine(spark, _ingested(spark, tables_dir, output))


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Write each delivered line once, as a new version below ``output``, and return that table.

    Runs the write when called.
    """
    from weblens.plans.ingest import write_deduplicated
    from weblens.session import new_version

    out = new_version(output or _output_dir(spark, "dedupe_redelivered_lines", tables_dir))
    return write_deduplicated(T.access_lines(spark, tables_dir), out)


def report_bundle(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Parse once, write every report of the analysis as a table, list them with row counts.

    Runs the writes when called.  Each run writes a new version below
    ``output``, so reports of two runs never mix.
    """
    from weblens.plans.bundle import write_report_bundle
    from weblens.session import finish_version, new_version

    version = new_version(output or _output_dir(spark, "report_bundle", tables_dir))
    listed = write_report_bundle(lines(spark, tables_dir), T.month_names(spark, tables_dir), version)
    finish_version(spark, version)
    return listed


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.plans.bundle import chart_series as _chart_series

    return _chart_series(clean(spark, tables_dir))


def _received_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines by the date they were received; brings that table up to date, reading only lines of its newest date or later."""
    from weblens.plans.landing import land_new_lines

    return land_new_lines(T.access_lines(spark, tables_dir, numbered=False), _output_dir(spark, "received_lines", tables_dir))


def incremental_ingest_files(
    spark: SparkSession, tables_dir: str, *, step_days: int = 7, target: str | None = None
) -> DataFrame:
    """Ingest the log files as they were delivered, one run per ``step_days`` of deliveries.

    Runs every cutoff in order, then a final run that takes everything left,
    and returns the resulting clean table.  A later call, in this session or
    another, resumes the table at ``target`` and adds only new lines.  Runs
    the jobs when called.
    """
    from weblens.plans.incremental import IncrementalIngest, delivery_cutoffs, file_availability

    all_lines = _received_lines(spark, tables_dir)
    files = T.log_files(spark, tables_dir)
    months = T.month_names(spark, tables_dir)
    ingest = IncrementalIngest(spark, target or _output_dir(spark, "incremental_ingest_files", tables_dir))
    if not ingest.runs():
        for cutoff in delivery_cutoffs(file_availability(all_lines, files), step_days):
            ingest.run_once(all_lines, files, months, as_of=cutoff)
    ingest.run_once(all_lines, files, months, as_of=None)
    return ingest.table()


def upsert_daily_host_traffic(
    spark: SparkSession, tables_dir: str, *, period_days: int = 7, target: str | None = None
) -> DataFrame:
    """Merge the lines received in each ``period_days`` period, in order, into the daily host table at ``target``.

    A later call merges only lines received since.  Runs the merges when
    called and returns the final table.
    """
    from weblens.plans.upsert import DailyHostTraffic

    table = DailyHostTraffic(spark, target or _output_dir(spark, "upsert_daily_host_traffic", tables_dir))
    table.merge_arrivals(_received_lines(spark, tables_dir), T.month_names(spark, tables_dir), period_days)
    return table.table()


def merge_server_logs(spark: SparkSession, tables_dir: str, *, output: str | None = None) -> DataFrame:
    """Write all lines in true time order, numbered per UTC date, as a new version below ``output``, and return them.

    Runs the writes when called.
    """
    from weblens.plans.archive import read_archive, write_archive
    from weblens.session import finish_version, new_version

    version = new_version(output or _output_dir(spark, "merge_server_logs", tables_dir))
    write_archive(lines(spark, tables_dir, numbered=False), T.month_names(spark, tables_dir), version)
    finish_version(spark, version)
    return read_archive(spark, version)


def land_lines_by_received_date(spark: SparkSession, tables_dir: str, *, target: str | None = None) -> DataFrame:
    """Store the raw lines by the date they were received and return the stored table.  Runs the write when called."""
    from weblens.plans.landing import land_lines, landed_lines

    target = target or _output_dir(spark, "land_lines_by_received_date", tables_dir)
    land_lines(T.access_lines(spark, tables_dir), target)
    return landed_lines(spark, target)


def publish_anonymised_logs(
    spark: SparkSession, tables_dir: str, *, secret: str = "example-secret", output: str | None = None
) -> DataFrame:
    """Write the clean requests without hosts and query strings, as a new version below ``output``, and return them.

    Use a ``secret`` of your own.  Runs the write when called.
    """
    from weblens.plans.release import anonymised
    from weblens.session import new_version

    version = new_version(output or _output_dir(spark, "publish_anonymised_logs", tables_dir))
    released = anonymised(clean(spark, tables_dir), secret)
    released.write.parquet(version)
    return spark.read.schema(released.schema).parquet(version)


def ingest_log_folder(spark: SparkSession, folder: str, months=T.MONTH_NUMBERS, *, output: str | None = None) -> DataFrame:
    """Clean all raw log files of a folder into a new version below ``output`` and return the clean requests.

    ``weblens.plans.folder.read_rejected`` reads the lines set aside.  Runs the
    writes when called.
    """
    from weblens.plans.folder import read_requests, write_folder
    from weblens.session import finish_version, new_version

    version = new_version(output or _output_dir(spark, "ingest_log_folder", folder))
    write_folder(spark, folder, months, version)
    finish_version(spark, version)
    return read_requests(spark, version)


def report_log_folder(spark: SparkSession, folder: str, months=T.MONTH_NUMBERS, *, output: str | None = None) -> DataFrame:
    """Write every report over the raw log files of a folder, and return every figure as a row of its own.

    Runs the writes when called.
    """
    from weblens.plans.bundle import write_reports
    from weblens.plans.folder import all_figures
    from weblens.session import finish_version, new_version

    version = new_version(output or _output_dir(spark, "report_log_folder", folder))
    write_reports(ingest_log_folder(spark, folder, months, output=f"{version}/ingest").drop("log_file"), f"{version}/reports")
    finish_version(spark, version)
    return all_figures(spark, f"{version}/reports")


# ---------------------------------------------------------------- estimates and models

def approx_unique_host_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.operators.approx import approx_unique_host_count as _f

    return _f(clean(spark, tables_dir))


def approx_daily_unique_hosts_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.operators.approx import approx_daily_unique_hosts_by_date as _f

    return _f(clean(spark, tables_dir))


def approx_content_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.operators.approx import approx_content_size_quantiles as _f

    return _f(clean(spark, tables_dir))


def approx_top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    from weblens.operators.approx import approx_top_endpoints as _f

    return _f(clean(spark, tables_dir))


def host_behaviour_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints the host profiles and fits the clustering when called; the table assigns every host."""
    from weblens.operators.behaviour import host_behaviour_clusters as _f

    return _f(clean(spark, tables_dir))


def hourly_request_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkpoints the hourly counts and finds where the data ends when called; returns the next week's forecast."""
    from weblens.operators.forecast import hourly_request_forecast as _f

    return _f(clean(spark, tables_dir))
