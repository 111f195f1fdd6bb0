"""Reports over a dozen log lines with answers worked out by hand, read as tables and as raw files."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from weblens import jobs
from weblens.plans.incremental import IncrementalIngest
from weblens.session import newest_version
from weblens.sources import tables as T

# Made up for this test.
LINES = [
    'a.example - - [01/Mar/2026:10:00:00 +0000] "GET /x HTTP/1.1" 200 100',
    'a.example - - [01/Mar/2026:10:10:00 +0000] "GET /y HTTP/1.1" 404 -',
    'a.example - - [01/Mar/2026:11:00:00 +0000] "GET /x HTTP/1.1" 200 300',
    'b.example - - [01/Mar/2026:10:05:00 +0000] "GET /y HTTP/1.1" 404 0',
    'b.example - - [02/Mar/2026:23:59:59 +0000] "POST /z HTTP/1.1" 500 50',
    'localhost - - [01/Apr/2026:10:00:00 +0000] "GET /x HTTP/1.0" 200 10',
    'localhost - - [31/Apr/2026:10:00:00 +0000] "GET /w HTTP/1.0" 404 7',
    "truncated-record",
    "",
    'c.example - - [02/Mar/2026:00:00:00 +0000] "GET /x HTTP/1.1" 304',
]
DATE = dt.date
EXPECTED = {
    "status_frequency": {(200, 3), (404, 3), (500, 1), (304, 1)},
    "distinct_status_count": {(4,)},
    "unique_host_count": {(4,)},
    "not_found_count": {(3,)},
    "non_ok_requests": 5,
    "daily_requests": {(1, 5), (2, 2), (None, 1)},
    "daily_unique_hosts": {(1, 3), (2, 2), (None, 1)},
    "avg_daily_requests_per_host": {(1, 5, 3, 5 / 3), (2, 2, 2, 1.0)},
    "not_found_by_day": {(1, 2), (None, 1)},
    "not_found_by_hour": {(10, 2), (None, 1)},
    "not_found_by_date_hour": {(DATE(2026, 3, 1), 10, 2)},
    "not_found_share_by_date": {(DATE(2026, 3, 1), 4, 2, 0.5), (DATE(2026, 3, 2), 2, 0, 0.0), (DATE(2026, 4, 1), 1, 0, 0.0)},
    "top_not_found_endpoints": {("/y", 2), ("/w", 1)},
    "top_endpoints": {("/x", 4), ("/y", 2), ("/z", 1), ("/w", 1)},
    "lines_missing_status": {("truncated-record",), ("",)},
    "host_sessions": {
        ("a.example", dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 10), 2),
        ("a.example", dt.datetime(2026, 3, 1, 11), dt.datetime(2026, 3, 1, 11), 1),
        ("b.example", dt.datetime(2026, 3, 1, 10, 5), dt.datetime(2026, 3, 1, 10, 5), 1),
        ("b.example", dt.datetime(2026, 3, 2, 23, 59, 59), dt.datetime(2026, 3, 2, 23, 59, 59), 1),
        ("c.example", dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 2), 1),
        ("localhost", dt.datetime(2026, 4, 1, 10), dt.datetime(2026, 4, 1, 10), 1),
    },
    "upsert_daily_host_traffic": {
        (DATE(2026, 3, 1), "a.example", 3, 400, 1), (DATE(2026, 3, 1), "b.example", 1, 0, 1),
        (DATE(2026, 3, 2), "b.example", 1, 50, 0), (DATE(2026, 3, 2), "c.example", 1, 0, 0),
        (DATE(2026, 4, 1), "localhost", 1, 10, 0),
    },
}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    tables, raw = tmp_path_factory.mktemp("tables"), tmp_path_factory.mktemp("raw")
    start = dt.datetime(2026, 4, 2)
    rows = [(k, f"web/{k // 6}", k % 6 + 1, start + dt.timedelta(minutes=k), line) for k, line in enumerate(LINES)]
    spark.createDataFrame(rows, "line_id BIGINT, log_file STRING, line_no BIGINT, received_at TIMESTAMP, value STRING") \
        .write.parquet(str(tables / "access_lines.parquet"))
    spark.createDataFrame([("web/0", "web", "none", 1, start)],
                          "file_name STRING, server STRING, codec STRING, n_bytes BIGINT, delivered_at TIMESTAMP") \
        .write.parquet(str(tables / "log_files.parquet"))
    spark.createDataFrame([("Mar", 3), ("Apr", 4)], "abbr STRING, month INT").write.parquet(str(tables / "month_names.parquet"))
    (raw / "web-1").mkdir()
    (raw / "web-2").mkdir()
    (raw / "web-1" / "access_log").write_text("\n".join(LINES[:6]) + "\n")
    with gzip.open(raw / "web-2" / "access_log.gz", "wt") as file:
        file.write("\n".join(LINES[6:]) + "\n")
    return {"tables": str(tables), "raw": str(raw)}


@pytest.mark.parametrize("source", ["tables", "raw"])
def test_reports_give_the_known_answers(spark, folders, source):
    for name, expected in EXPECTED.items():
        rows = [tuple(r) for r in getattr(jobs, name)(spark, folders[source]).collect()]
        if isinstance(expected, int):
            assert len(rows) == expected, name
        else:
            assert len(rows) == len(expected) and set(rows) == expected, name


def test_raw_files_ingest_like_the_table(spark, folders):
    clean = lambda source: sorted(map(str, jobs.ingest_clean_logs(spark, folders[source]).collect()))
    assert len(clean("raw")) == 8 and clean("raw") == clean("tables")
    rejected = jobs.quarantine_rejected_lines(spark, folders["raw"]).select("log_file", "line_no", "value").collect()
    assert {(r["log_file"].rsplit("/", 2)[1], r["line_no"], r["value"]) for r in rejected} == \
        {("web-2", 2, "truncated-record"), ("web-2", 3, "")}


def test_line_numbers_go_on_across_splits(spark, tmp_path):
    (tmp_path / "access_log").write_text("".join(f"line {k}\n" for k in range(1, 5001)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        lines = T.access_lines(spark, str(tmp_path))
        assert lines.count() == 5000
        assert lines.where("value <> concat('line ', line_no) or line_no is null").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_written_tables_last_and_resume(spark, folders, tmp_path):
    out = str(tmp_path / "ingest")
    first = jobs.ingest_clean_logs(spark, folders["tables"], output=out)
    version = newest_version(spark, out)
    jobs.quarantine_rejected_lines(spark, folders["tables"], output=out)
    assert newest_version(spark, out) != version and first.count() == 8
    # Lines and listing grow between the runs; the second run also finds the first one's data missing.
    lines, files, months = (read(spark, folders["tables"]) for read in (T.access_lines, T.log_files, T.month_names))
    ingest = IncrementalIngest(spark, str(tmp_path / "clean"))
    for end in (3, 5, 8, 10):
        seen = lines.where(f"line_id < {end}")
        if end == 5:
            from weblens.plans.incremental import file_availability
            assert ingest.plan_run(file_availability(seen, files.limit(0)), None) == 2
        else:
            ingest.run_once(seen, files if end > 5 else files.limit(0), months)
    assert sorted(map(str, ingest.table().collect())) == sorted(map(str, first.collect()))
    # The daily table goes on from the last line that it merged.
    from weblens.plans.upsert import DailyHostTraffic
    daily = DailyHostTraffic(spark, str(tmp_path / "daily"))
    for end in (3, 3, 10):
        daily.merge_arrivals(lines.where(f"line_id < {end}"), months, 7)
    assert {tuple(r) for r in daily.table().collect()} == EXPECTED["upsert_daily_host_traffic"]
