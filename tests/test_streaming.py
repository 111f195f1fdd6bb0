"""Streams stopped halfway and restarted from their checkpoint end with the batch answer."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from weblens.operators import reference_sql as S
from weblens.plans.ingest import read_clean, read_quarantine
from weblens.session import job_dir
from weblens.sources import tables as T
from weblens.streaming import jobs as SJ


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _halves(spark, tables_dir):
    """The odd table's lines split at the median arrival time, repeats and late lines included."""
    lines = T.access_lines(spark, tables_dir)
    cut = lines.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    return lines.filter(F.col("received_at") < F.lit(cut)), lines.filter(F.col("received_at") >= F.lit(cut))


def _run_in_two_parts(spark, tables_dir, start):
    base = job_dir(spark, "tests", "stream", uuid.uuid4().hex)
    landing, out, ckpt = base + "/landing", base + "/out", base + "/checkpoint"
    first, second = _halves(spark, tables_dir)
    months = T.month_names(spark, tables_dir)
    first.coalesce(2).write.mode("append").parquet(landing)
    start(SJ.line_stream(spark, landing), months, out, ckpt).awaitTermination()
    # Restart on the same checkpoint: a rerun with nothing new changes nothing.
    start(SJ.line_stream(spark, landing), months, out, ckpt).awaitTermination()
    second.coalesce(2).write.mode("append").parquet(landing)
    start(SJ.line_stream(spark, landing), months, out, ckpt).awaitTermination()
    return out


def test_clean_stream_restarts_exactly_once(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_clean_stream)
    con = duck(odd)
    assert_same_rows(read_clean(spark, out), con, S.CLEAN_REQUESTS_SQL)
    assert_same_rows(read_quarantine(spark, out), con, S.QUARANTINE_REJECTED_LINES_SQL)


def test_status_frequency_stream(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_status_frequency_stream)
    assert_same_rows(SJ.status_frequency_log(out).current(spark), duck(odd), S.STATUS_FREQUENCY_SQL)


def test_daily_unique_hosts_stream(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_daily_unique_hosts_stream)
    assert_same_rows(SJ.daily_unique_hosts_log(out).current(spark), duck(odd), S.DAILY_UNIQUE_HOSTS_BY_DATE_SQL)


def test_not_found_window_stream(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_not_found_by_hour_window_stream)
    assert_same_rows(SJ.not_found_by_hour_window_log(out).current(spark), duck(odd),
                     S.STREAM_NOT_FOUND_BY_HOUR_WINDOW_SQL)


def test_top_not_found_endpoints_stream(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_top_not_found_endpoints_stream)
    assert_same_rows(SJ.TopKMerge(out, "endpoint").current(spark), duck(odd), S.TOP_NOT_FOUND_ENDPOINTS_SQL)


def test_late_lines_stream(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_late_lines_stream)
    assert_same_rows(spark.read.parquet(out), duck(odd), S.LATE_LINES_SQL)


def test_watermarked_hourly_counts_never_exceed_the_exact_counts(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_hourly_requests_watermarked_stream)
    # Instants are compared as epoch seconds, so no time zone is involved.
    got = {r[0]: r[1] for r in spark.read.parquet(out).select(F.unix_seconds("window_start"), "n_requests").collect()}
    exact = dict(duck(odd).execute(
        "WITH " + S.CLEAN_CTE + """
        SELECT CAST(epoch(date_trunc('hour', time - to_seconds(offset_seconds))) AS BIGINT) AS h, count(*) FROM clean
        WHERE time IS NOT NULL AND offset_seconds IS NOT NULL GROUP BY 1""").fetchall())
    assert got
    for window_start, n in got.items():
        assert window_start in exact and n <= exact[window_start]
    # The last hours stay open until later lines close them.
    closed = {h: n for h, n in exact.items() if h <= max(got)}
    assert sum(got.values()) >= 0.95 * sum(closed.values())


def test_fast_clock_lines_are_kept(spark, odd):
    out = _run_in_two_parts(spark, odd, SJ.start_fast_clock_lines_stream)
    expected = duck(odd).execute(
        "WITH " + S.CLEAN_CTE + """
        SELECT value FROM clean WHERE epoch(time) - offset_seconds > epoch(received_at) + 600 ORDER BY value""").fetchall()
    assert [tuple(r) for r in spark.read.parquet(out).select("value").orderBy("value").collect()] == expected


def test_stopped_first_writes_are_passed_over(spark, tmp_path):
    """Folders as a stopped write leaves them: without a finished file."""
    from weblens.plans.incremental import IncrementalIngest
    from weblens.plans.upsert import DailyHostTraffic

    for part in ("top/version=0", "log/_snapshots/through=0", "ingest/_ledger/run=1", "daily"):
        (tmp_path / part / "_temporary" / "0").mkdir(parents=True)
    counts = spark.createDataFrame([("/a", 3)], "endpoint STRING, n_requests BIGINT")
    top = SJ.TopKMerge(str(tmp_path / "top"), "endpoint")
    top.write(counts, 1)
    assert [tuple(r) for r in top.current(spark).collect()] == [("/a", 3)]
    log = SJ.UpdateLog(str(tmp_path / "log"), ["endpoint"], snapshot_every=1)
    log.write(counts, 1)
    assert [tuple(r) for r in log.current(spark).collect()] == [("/a", 3)]
    assert IncrementalIngest(spark, str(tmp_path / "ingest")).runs() == []
    assert DailyHostTraffic(spark, str(tmp_path / "daily")).table().collect() == []


def test_update_log_snapshots_give_the_same_table(spark, odd):
    """Snapshots after every batch: reads start from the newest snapshot."""
    base = job_dir(spark, "tests", "stream", uuid.uuid4().hex)
    landing, out, ckpt = base + "/landing", base + "/out", base + "/checkpoint"
    first, second = _halves(spark, odd)
    first.coalesce(2).write.mode("append").parquet(landing)
    second.coalesce(2).write.mode("append").parquet(landing)
    log = SJ.UpdateLog(out, ["status"], snapshot_every=1)
    counts = SJ.R.count_by(SJ.clean_logs(SJ.line_stream(spark, landing, files_per_batch=1), T.month_names(spark, odd)), "status")
    SJ._start_update_log(counts, log, ckpt, None).awaitTermination()
    assert spark.read.parquet(log.snapshots).select("through").distinct().count() >= 2
    assert_same_rows(log.current(spark), duck(odd), S.STATUS_FREQUENCY_SQL)


def test_streams_read_raw_log_files(spark, tmp_path):
    """Made-up log lines in gzip and plain files feed the same streaming jobs."""
    import gzip

    lines = [
        'a.example - - [01/Mar/2026:10:00:00 -0500] "GET /a HTTP/1.0" 200 10',
        'b.example - - [01/Mar/2026:10:05:00 -0500] "GET /missing HTTP/1.0" 404 -',
        "truncated-record",
        "",
        'a.example - - [31/Apr/2026:10:00:00 -0500] "GET /a HTTP/1.0" 200 7',
    ]
    drop = tmp_path / "drop"
    drop.mkdir()
    with gzip.open(drop / "access_log-1.gz", "wt") as f:
        f.write("\n".join(lines[:3]) + "\n")
    (drop / "access_log-2").write_text("\n".join(lines[3:]) + "\n")
    base = job_dir(spark, "tests", "stream", uuid.uuid4().hex)
    months = {"Feb": 2, "Mar": 3, "Apr": 4}
    SJ.start_status_frequency_stream(SJ.text_line_stream(spark, str(drop)), months, base + "/out",
                                     base + "/ckpt").awaitTermination()
    got = {r["status"]: r["n_requests"] for r in SJ.status_frequency_log(base + "/out").current(spark).collect()}
    assert got == {200: 2, 404: 1}
    SJ.start_clean_stream(SJ.text_line_stream(spark, str(drop)), months, base + "/clean",
                          base + "/ckpt2").awaitTermination()
    clean = read_clean(spark, base + "/clean")
    assert clean.count() == 3 and clean.filter(F.col("time").isNull()).count() == 1
    quarantined = read_quarantine(spark, base + "/clean").collect()
    assert sorted(r["value"] for r in quarantined) == ["", "truncated-record"]
    assert all(r["log_file"].endswith(("access_log-1.gz", "access_log-2")) for r in quarantined)
