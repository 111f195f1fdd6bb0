"""Every report against its reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from weblens import jobs
from weblens.operators import reference_sql as S

PAIRS = [
    ("parse_logs", S.PARSE_LOGS_SQL, False),
    ("clean_requests", S.CLEAN_REQUESTS_SQL, False),
    ("sample_lines", S.SAMPLE_LINES_SQL, True),
    ("table_shape", S.TABLE_SHAPE_SQL, False),
    ("null_line_count", S.NULL_LINE_COUNT_SQL, False),
    ("bad_rows", S.BAD_ROWS_SQL, False),
    ("null_counts", S.NULL_COUNTS_SQL, False),
    ("lines_missing_status", S.LINES_MISSING_STATUS_SQL, False),
    ("lines_missing_size", S.LINES_MISSING_SIZE_SQL, False),
    ("pattern_coverage", S.PATTERN_COVERAGE_SQL, False),
    ("audit_logs", S.AUDIT_LOGS_SQL, False),
    ("blank_counts", S.BLANK_COUNTS_SQL, False),
    ("non_ok_requests", S.NON_OK_REQUESTS_SQL, False),
    ("not_found_requests", S.NOT_FOUND_REQUESTS_SQL, False),
    ("content_size_summary", S.CONTENT_SIZE_SUMMARY_SQL, False),
    ("content_size_stats", S.CONTENT_SIZE_STATS_SQL, False),
    ("content_size_by_status", S.CONTENT_SIZE_BY_STATUS_SQL, False),
    ("status_frequency", S.STATUS_FREQUENCY_SQL, True),
    ("distinct_status_count", S.DISTINCT_STATUS_COUNT_SQL, False),
    ("status_log_frequency", S.STATUS_LOG_FREQUENCY_SQL, True),
    ("status_ranking", S.STATUS_RANKING_SQL, True),
    ("status_by_date", S.STATUS_BY_DATE_SQL, False),
    ("unique_host_count", S.UNIQUE_HOST_COUNT_SQL, False),
    ("host_days", S.HOST_DAYS_SQL, False),
    ("daily_unique_hosts", S.DAILY_UNIQUE_HOSTS_SQL, True),
    ("daily_requests", S.DAILY_REQUESTS_SQL, True),
    ("avg_daily_requests_per_host", S.AVG_DAILY_REQUESTS_PER_HOST_SQL, True),
    ("daily_requests_by_date", S.DAILY_REQUESTS_BY_DATE_SQL, True),
    ("daily_unique_hosts_by_date", S.DAILY_UNIQUE_HOSTS_BY_DATE_SQL, True),
    ("avg_daily_requests_per_host_by_date", S.AVG_DAILY_REQUESTS_PER_HOST_BY_DATE_SQL, True),
    ("hourly_requests", S.HOURLY_REQUESTS_SQL, True),
    ("bytes_by_date", S.BYTES_BY_DATE_SQL, True),
    ("not_found_count", S.NOT_FOUND_COUNT_SQL, False),
    ("not_found_by_day", S.NOT_FOUND_BY_DAY_SQL, True),
    ("not_found_by_hour", S.NOT_FOUND_BY_HOUR_SQL, True),
    ("not_found_by_date", S.NOT_FOUND_BY_DATE_SQL, True),
    ("not_found_by_date_hour", S.NOT_FOUND_BY_DATE_HOUR_SQL, True),
    ("not_found_share_by_date", S.NOT_FOUND_SHARE_BY_DATE_SQL, True),
    ("not_found_spike_hours", S.NOT_FOUND_SPIKE_HOURS_SQL, True),
    ("broken_link_report", S.BROKEN_LINK_REPORT_SQL, False),
    ("endpoint_error_rates", S.ENDPOINT_ERROR_RATES_SQL, False),
    ("top_hosts", S.TOP_HOSTS_SQL, True),
    ("top_hosts_dotted", S.TOP_HOSTS_DOTTED_SQL, True),
    ("top_endpoints", S.TOP_ENDPOINTS_SQL, True),
    ("top_error_endpoints", S.TOP_ERROR_ENDPOINTS_SQL, True),
    ("top_not_found_endpoints", S.TOP_NOT_FOUND_ENDPOINTS_SQL, True),
    ("top_not_found_hosts", S.TOP_NOT_FOUND_HOSTS_SQL, True),
    ("top_not_found_host_endpoints", S.TOP_NOT_FOUND_HOST_ENDPOINTS_SQL, True),
    ("top_not_found_days", S.TOP_NOT_FOUND_DAYS_SQL, True),
    ("top_endpoints_by_bytes", S.TOP_ENDPOINTS_BY_BYTES_SQL, True),
    ("top_hosts_per_date", S.TOP_HOSTS_PER_DATE_SQL, False),
    ("host_sessions", S.HOST_SESSIONS_SQL, False),
    ("validate_file_manifest", S.VALIDATE_FILE_MANIFEST_SQL, False),
    ("traffic_by_server", S.TRAFFIC_BY_SERVER_SQL, False),
    ("late_arrival_by_date", S.LATE_ARRIVAL_BY_DATE_SQL, True),
    ("top_user_agents", S.TOP_USER_AGENTS_SQL, True),
    ("top_referrers", S.TOP_REFERRERS_SQL, True),
    ("not_found_storms", S.NOT_FOUND_STORMS_SQL, True),
    ("endpoint_normalised_counts", S.ENDPOINT_NORMALISED_COUNTS_SQL, False),
    ("bot_traffic_by_date", S.BOT_TRAFFIC_BY_DATE_SQL, False),
    ("server_clock_skew", S.SERVER_CLOCK_SKEW_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_reference_sql(spark, scale, name, sql, ordered):
    tables_dir = data_dir(scale)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), sql, ordered=ordered)


def test_sessions_across_chunk_borders(spark):
    """Made-up requests placed around chunk borders, with gaps of exactly and just over the limit."""
    from datetime import datetime, timedelta

    from weblens.operators.sessions import host_sessions

    t0 = datetime(2026, 3, 1, 5, 40, 0)
    offsets = [0, 30 * 60, 60 * 60, 60 * 60, 90 * 60 + 1, 300 * 60, 330 * 60, 361 * 60, 362 * 60]
    rows = [("h1", t0 + timedelta(seconds=s)) for s in offsets]
    rows += [("h2", t0 + timedelta(hours=h)) for h in range(0, 30, 5)]
    rows += [("", t0), ("", None)]
    clean = spark.createDataFrame(rows, "host STRING, time TIMESTAMP_NTZ")
    for chunk_hours in (1, 6, 24):
        got = sorted((r[0], r[1], r[2], r[3]) for r in host_sessions(clean, chunk_hours=chunk_hours).collect())
        expected = []
        for host in sorted({h for h, t in rows if t is not None}):
            times = sorted(t for h, t in rows if h == host and t is not None)
            start = prev = times[0]
            n = 1
            for t in times[1:]:
                if (t - prev).total_seconds() > 30 * 60:
                    expected.append((host, start, prev, n))
                    start, n = t, 0
                prev, n = t, n + 1
            expected.append((host, start, prev, n))
        assert got == sorted(expected), chunk_hours


def test_parse_rejected_lines_match_the_quarantine_sql(spark, odd_dir):
    from weblens.operators.quality import parse_rejected_lines
    from weblens.sources import tables as T

    rejected = parse_rejected_lines(T.access_lines(spark, odd_dir)).select(
        "line_id", "log_file", "line_no", "value", "host", "timestamp", "method", "endpoint", "protocol", "content_size"
    )
    assert_same_rows(rejected, duck(odd_dir), S.QUARANTINE_REJECTED_LINES_SQL)


def test_normalised_path_rules(spark):
    from weblens.operators.reports import normalised_path

    # Invented endpoints.
    cases = [("/A/B/?x=1", "/a/b"), ("/", "/"), ("//", "/"), ("", ""), ("/Ü/x#top", "/Ü/x"), ("/p?q=/a/", "/p"),
             ("?only=query", ""), ("/x//", "/x")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "endpoint STRING")
    assert [r[0] for r in df.select(normalised_path()).collect()] == [want for _, want in cases]
