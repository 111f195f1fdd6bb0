"""Parsing and cleaning of single lines, raw files, and the shape of the plans."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from weblens.functions import parse as P
from weblens.operators import reference_sql as S
from weblens.operators import reports as R
from weblens.plans.clean import clean_logs, parse_logs
from weblens.sources.text import read_logs, spread_lines

MONTHS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
          "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}

BASE = 'a.example.net - - [01/Jul/1995:00:00:01 -0400] "GET /a HTTP/1.0" 200 10'

# Invented log lines, each changing one part of BASE; the expected fields are
# (host, timestamp, method, endpoint, protocol, status, content_size).
CASES = [
    (BASE, ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, 10)),
    (BASE.replace(" 10", " -"), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, None)),
    (BASE.replace("a.example.net", "localhost"), ("localhost", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"'), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b.html HTTP/1.0"'),
     ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a b.html", "HTTP/1.0", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b.html"'),
     ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a b.html", "", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a 404 HTTP/1.0"'),
     ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a 404", "HTTP/1.0", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0" 200 10', '"-" 408 -'), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "", "", "", 408, None)),
    ("truncated-record", ("", "", "", "", "", None, None)),
    ("", ("", "", "", "", "", None, None)),
    (BASE.replace("-0400", "+0200"), ("a.example.net", "01/Jul/1995:00:00:01 +0200", "GET", "/a", "HTTP/1.0", 200, 10)),
    (BASE.replace(" 10", " 3000000000"), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, 3000000000)),
    (BASE + " ", ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, 10)),
    (BASE.replace(" 10", ""), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, None)),
    (BASE + ' "-" "Agent/1.0 (say "hi")"', ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, 10)),
    (BASE.replace(" 10", " 99999999999999999999999"), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/a", "HTTP/1.0", 200, None)),
    ("a.example.net\t-\t- [01/Jul/1995:00:00:01 -0400] \"GET /ü?q=%20 HTTP/1.0\" 200 10",
     ("a.example.net", "01/Jul/1995:00:00:01 -0400", "GET", "/ü?q=%20", "HTTP/1.0", 200, 10)),
    (BASE.replace('"GET /a HTTP/1.0"', '" GET /a HTTP/1.0"'), ("a.example.net", "01/Jul/1995:00:00:01 -0400", "", "", "", 200, 10)),
    (BASE.replace(" -0400", ""), ("a.example.net", "", "GET", "/a", "HTTP/1.0", 200, 10)),
]

# Invented time texts and the wall-clock time each should give (None: no time).
TIMES = [
    ("01/Jul/1995:00:00:01 -0400", dt.datetime(1995, 7, 1, 0, 0, 1)),
    ("02/Apr/1995:02:30:00 -0500", dt.datetime(1995, 4, 2, 2, 30, 0)),
    ("31/Apr/2026:10:00:00 -0400", None),
    ("35/Mar/2026:10:00:00 -0400", None),
    ("29/Feb/2024:23:59:59 +0100", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("29/Feb/2026:12:00:00 +0100", None),
    ("01/mar/2026:10:00:00 -0400", None),
    ("01/Xyz/2026:10:00:00 -0400", None),
    ("01/Mar/2026:24:00:00 -0400", None),
    ("01/Mar/2026:10:60:00 -0400", None),
    ("01/Mar/2026:10:00:60 -0400", None),
    ("1/Mar/2026:10:00:00 -0400", None),
    ("01/Mar/2026:10:00:00.5 -0400", None),
    ("", None),
]


@pytest.fixture(scope="module")
def case_lines(spark):
    return spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "line_id BIGINT, value STRING")


def test_each_edge_line_parses_as_expected(case_lines):
    got = {r["line_id"]: tuple(r)[1:] for r in parse_logs(case_lines, keep=["line_id"]).collect()}
    for i, (line, want) in enumerate(CASES):
        assert got[i] == want, line


def test_time_text_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "timestamp STRING")
    got = [r[0] for r in df.select(P.parse_time("timestamp", MONTHS)).collect()]
    assert got == [want for _, want in TIMES]


def test_time_is_the_same_from_a_month_table_and_a_mapping(spark):
    """A month table of any size gives one row per line, even with repeated names."""
    from weblens.plans.clean import add_time

    many = [(f"x{k}", k % 12 + 1) for k in range(5000)]
    months = spark.createDataFrame([*MONTHS.items(), *MONTHS.items(), *many], "abbr STRING, month INT")
    parsed = spark.createDataFrame([(t,) for t, _ in TIMES], "timestamp STRING")
    inline = add_time(parsed, MONTHS, keep_timestamp=True)
    joined = add_time(parsed, months, keep_timestamp=True)
    assert sorted(map(tuple, inline.collect()), key=str) == sorted(map(tuple, joined.collect()), key=str)


def test_results_do_not_depend_on_session_zone_or_ansi(spark, small_dir):
    from weblens import jobs

    def snapshot():
        df = jobs.clean(spark, small_dir)
        return df.select(F.sum(F.hash(*df.columns)), F.count("time")).collect()

    base = snapshot()
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for zone, ansi in [("America/New_York", "true"), ("Asia/Kolkata", "false"), ("UTC", "false")]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)


def test_edge_lines_match_reference_sql(spark, case_lines, tmp_path):
    """Spark and the reference SQL agree on every edge line, time included."""
    folder = tmp_path / "tables"
    rows = case_lines.select(
        "line_id",
        F.lit("srv/access_log-1.gz").alias("log_file"),
        F.col("line_id").alias("line_no"),
        F.lit(dt.datetime(2026, 3, 1)).cast("timestamp").alias("received_at"),
        "value",
    )
    rows.write.parquet(str(folder / "access_lines.parquet"))
    spark.createDataFrame(list(MONTHS.items()), "abbr STRING, month INT").write.parquet(str(folder / "month_names.parquet"))
    spark.createDataFrame([], "file_name STRING, server STRING, codec STRING, n_bytes BIGINT, delivered_at TIMESTAMP") \
        .write.parquet(str(folder / "log_files.parquet"))
    from weblens import jobs

    con = duck(str(folder))
    assert_same_rows(jobs.parse_logs(spark, str(folder)), con, S.PARSE_LOGS_SQL)
    assert_same_rows(jobs.clean_requests(spark, str(folder)), con, S.CLEAN_REQUESTS_SQL)
    assert_same_rows(jobs.audit_logs(spark, str(folder)), con, S.AUDIT_LOGS_SQL)
    assert_same_rows(jobs.pattern_coverage(spark, str(folder)), con, S.PATTERN_COVERAGE_SQL)


def test_dotted_host_rule(spark):
    # Invented host names.
    hosts = ["a.example.net", "localhost", "::1", "backup", "a.b", "a.bc", ".abc", "x.y.z", "", "10.0.0.1"]
    df = spark.createDataFrame([(h,) for h in hosts], "host STRING")
    got = [r[0] for r in df.select(P.dotted_host("host")).collect()]
    assert got == ["a.example.net", "", "", "", "", "a.bc", "", "x.y.z", "", "10.0.0.1"]


def test_read_logs_mixed_codecs(spark, tmp_path):
    # Made-up file contents: CRLF, a blank line and invalid UTF-8 bytes.
    root = tmp_path / "logs"
    (root / "web1").mkdir(parents=True)
    with gzip.open(root / "web1" / "access_log-1.gz", "wb") as f:
        f.write(b"line one\r\nline two\n\n")
    with open(root / "web1" / "access_log-2", "wb") as f:
        f.write(b"plain\n\xff\xfebad bytes\n")
    values = sorted(r["value"] for r in read_logs(spark, str(root)).collect())
    assert values == sorted(["line one", "line two", "", "plain", "��bad bytes"])
    assert read_logs(spark, []).count() == 0


def test_spread_keeps_filters_after_the_repartition(spark, small_dir):
    from weblens import jobs

    plan = jobs.clean(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The parse filter sits above the repartition, not next to the scan.
    lines = plan.splitlines()
    repart = next(i for i, line in enumerate(lines) if "Repartition" in line)
    status_filter = next(i for i, line in enumerate(lines) if "Filter" in line and "regexp_extract" in line)
    assert status_filter < repart


def test_plans_have_no_python_and_use_per_partition_topk(spark, small_dir):
    from weblens import jobs

    clean = jobs.clean(spark, small_dir)
    for df in [clean, R.top_hosts(clean), R.daily_unique_hosts(clean, grain="date")]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = R.top_hosts(clean)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_parse_scan_reads_only_the_line(spark, small_dir):
    from weblens import jobs

    plan = jobs.top_hosts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:string>" in plan


def test_bad_rows_tests_every_line_with_one_pattern(spark, tmp_path):
    from weblens import jobs

    # Made-up lines: one whole, the others without a size, a status, a request or any text.
    start = 'h.example - - [01/Mar/2026:10:00:00 +0000] '
    lines = [start + '"GET /a HTTP/1.0" 200 5', start + '"GET /b HTTP/1.0" 304 -', start + '"GET /c HTTP/1.0"', start, "", None]
    raw = spark.createDataFrame([(line,) for line in lines], "value STRING")
    raw.write.parquet(f"{tmp_path}/access_lines.parquet")
    found = jobs.bad_rows(spark, str(tmp_path))
    parsed = parse_logs(raw).collect()
    assert sorted(map(repr, found.collect())) == sorted(repr(row) for row in parsed if None in tuple(row))
    assert found.count() == 5
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    tests = [line for line in plan.splitlines() if "Filter" in line and "isnull" in line]
    assert len(tests) == 1 and tests[0].count("regexp_extract") == 1


def test_clean_drops_only_missing_status(spark, odd_dir):
    from weblens import jobs

    raw = jobs.lines(spark, odd_dir).count()
    missing = jobs.lines_missing_status(spark, odd_dir).count()
    clean = jobs.clean(spark, odd_dir)
    assert clean.count() == raw - missing
    assert clean.filter(F.col("content_size").isNull()).count() == 0


def test_input_folder_is_left_alone(spark, small_dir):
    before = sorted(os.listdir(small_dir))
    from weblens import jobs

    jobs.top_hosts(spark, small_dir).collect()
    assert sorted(os.listdir(small_dir)) == before


def test_clean_on_split_input_shuffles_nothing(spark, small_dir, tmp_path):
    """With enough input splits the parse and clean run where the data is read; only the month names travel."""
    from weblens.sources import tables as T

    many = tmp_path / "many"
    T.access_lines(spark, small_dir).repartition(16).write.parquet(str(many))
    lines = spread_lines(spark.read.parquet(str(many)), min_partitions=4)
    months = T.month_names(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = clean_logs(lines, months)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_every_top_k_is_a_per_partition_top_k(spark, small_dir):
    from weblens import jobs

    clean = jobs.clean(spark, small_dir)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for report in (R.top_hosts, R.top_endpoints, R.top_error_endpoints, R.top_not_found_endpoints,
                       R.top_not_found_hosts, R.top_not_found_days, R.top_hosts_dotted,
                       R.top_endpoints_by_bytes, R.top_not_found_host_endpoints):
            plan = report(clean)._jdf.queryExecution().executedPlan().toString()
            assert "TakeOrderedAndProject" in plan, report.__name__
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_scale_settings_size_partitions_from_input():
    from weblens.session import scale_settings

    small = scale_settings(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    large = scale_settings(100 * 1024 ** 4, 8000)
    assert large["spark.sql.shuffle.partitions"] == "20000"
    assert scale_settings(100 * 1024 ** 4, 20_000)["spark.sql.shuffle.partitions"] == "40000"
    assert scale_settings(1024 ** 4, 100)["spark.sql.shuffle.partitions"] == "4096"
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_time_derived_reports_do_not_depend_on_session_zone(spark, small_dir):
    """Wall-clock times inside a zone's daylight-saving gap keep their epoch seconds and hours."""
    from weblens import jobs

    names = ["host_sessions", "late_arrival_by_date", "server_clock_skew", "not_found_storms",
             "not_found_by_date_hour", "hourly_request_forecast"]

    def snapshot():
        return {n: sorted(map(tuple, getattr(jobs, n)(spark, small_dir).collect()), key=str) for n in names}

    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = snapshot()
        for zone in ("America/New_York", "Europe/Berlin", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = snapshot()
            for n in names:
                assert got[n] == base[n], (zone, n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
