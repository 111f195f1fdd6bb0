"""Jobs that write tables: ingest, dedupe, bundle, incremental runs, merges, estimates and models."""

from __future__ import annotations

import math
import uuid
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck, rows_of_duck
from weblens import jobs
from weblens.operators import reference_sql as S
from weblens.session import job_dir, newest_version
from weblens.sources import tables as T


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def fresh(spark, name):
    return job_dir(spark, "tests", name, uuid.uuid4().hex)


def test_ingest_rerun_replaces_and_accounts_for_every_line(spark, small_dir, con):
    first = jobs.ingest_clean_logs(spark, small_dir).count()
    clean = jobs.ingest_clean_logs(spark, small_dir)
    assert clean.count() == first
    assert_same_rows(clean, con, S.CLEAN_REQUESTS_SQL)
    quarantine = jobs.quarantine_rejected_lines(spark, small_dir)
    assert_same_rows(quarantine, con, S.QUARANTINE_REJECTED_LINES_SQL)
    assert first + quarantine.count() == T.access_lines(spark, small_dir).count()


def test_dedupe_keeps_one_row_per_line_id(spark, odd_dir):
    deduped = jobs.dedupe_redelivered_lines(spark, odd_dir)
    lines = T.access_lines(spark, odd_dir)
    assert deduped.count() == lines.select("line_id").distinct().count()
    assert_same_rows(deduped, duck(odd_dir), S.DEDUPE_REDELIVERED_LINES_SQL)


def test_report_bundle_writes_every_report(spark, small_dir, con):
    from weblens.plans.bundle import read_report

    target = fresh(spark, "reports")
    jobs.report_bundle(spark, small_dir, output=target)
    first = newest_version(spark, target)
    listing = jobs.report_bundle(spark, small_dir, output=target)
    assert_same_rows(listing, con, S.REPORT_BUNDLE_SQL)
    out = newest_version(spark, target)
    assert out != first
    assert_same_rows(read_report(spark, out, "top_not_found_endpoints"), con, S.TOP_NOT_FOUND_ENDPOINTS_SQL)
    assert_same_rows(read_report(spark, out, "avg_daily_requests_per_host"), con, S.AVG_DAILY_REQUESTS_PER_HOST_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_series(spark, scale):
    tables_dir = data_dir(scale)
    assert_same_rows(jobs.chart_series(spark, tables_dir), duck(tables_dir), S.CHART_SERIES_SQL)


def test_incremental_ingest_survives_an_interrupted_run(spark, small_dir, con):
    from weblens.plans.incremental import IncrementalIngest, delivery_cutoffs, file_availability

    lines = jobs.lines(spark, small_dir)
    files = T.log_files(spark, small_dir)
    months = T.month_names(spark, small_dir)
    ingest = IncrementalIngest(spark, fresh(spark, "incremental"))
    availability = file_availability(lines, files)
    cutoffs = delivery_cutoffs(availability, 14)
    assert len(cutoffs) >= 2
    ingest.run_once(lines, files, months, as_of=cutoffs[0])
    # A run that recorded its files and then stopped before its data committed.
    stopped = ingest.plan_run(availability, cutoffs[1])
    assert stopped is not None and not ingest.committed(stopped)
    result = ingest.run_once(lines, files, months, as_of=cutoffs[1])
    assert result.redone == [stopped]
    ingest.run_once(lines, files, months, as_of=None)
    again = ingest.run_once(lines, files, months, as_of=None)
    assert again.run is None and again.redone == []
    assert_same_rows(ingest.table(), con, S.CLEAN_REQUESTS_SQL)


def test_incremental_ingest_job(spark, odd_dir):
    assert_same_rows(jobs.incremental_ingest_files(spark, odd_dir), duck(odd_dir), S.CLEAN_REQUESTS_SQL)


def test_upsert_replay_changes_nothing(spark, odd_dir):
    from weblens.plans.upsert import DailyHostTraffic, arrival_batches, batch_lines

    lines = T.access_lines(spark, odd_dir)
    months = T.month_names(spark, odd_dir)
    table = DailyHostTraffic(spark, fresh(spark, "upsert"))
    batches = arrival_batches(lines, 10)
    assert len(batches) >= 3
    for seq, start, end in batches[:2]:
        assert table.merge(batch_lines(lines, start, end), months, seq)
    before = sorted(map(tuple, table.table().collect()), key=str)
    seq, start, end = batches[1]
    assert not table.merge(batch_lines(lines, start, end), months, seq)
    assert sorted(map(tuple, table.table().collect()), key=str) == before
    for seq, start, end in batches[2:]:
        table.merge(batch_lines(lines, start, end), months, seq)
    assert_same_rows(table.table(), duck(odd_dir), S.UPSERT_DAILY_HOST_TRAFFIC_SQL)


def test_upsert_job(spark, small_dir, con):
    assert_same_rows(jobs.upsert_daily_host_traffic(spark, small_dir), con, S.UPSERT_DAILY_HOST_TRAFFIC_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_reports_stay_within_their_bounds(spark, scale):
    tables_dir = data_dir(scale)
    con = duck(tables_dir)
    exact_hosts = rows_of_duck(con, S.UNIQUE_HOST_COUNT_SQL)[0][0]
    estimate = jobs.approx_unique_host_count(spark, tables_dir).first()[0]
    assert abs(estimate - exact_hosts) <= 0.05 * exact_hosts

    exact_daily = {r[0]: r[1] for r in rows_of_duck(con, S.DAILY_UNIQUE_HOSTS_BY_DATE_SQL)}
    approx_daily = {r[0]: r[1] for r in jobs.approx_daily_unique_hosts_by_date(spark, tables_dir).collect()}
    assert set(approx_daily) == set(exact_daily)
    for day, exact in exact_daily.items():
        assert abs(approx_daily[day] - exact) <= 0.05 * exact

    sizes = sorted(r[0] for r in con.execute(
        "WITH " + S.CLEAN_CTE + " SELECT content_size FROM clean").fetchall())
    n = len(sizes)
    for q, value in jobs.approx_content_size_quantiles(spark, tables_dir).collect():
        positions = [i + 1 for i, v in enumerate(sizes) if v == value]
        assert positions and any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)

    exact = dict(con.execute("WITH " + S.CLEAN_CTE + " SELECT endpoint, count(*) FROM clean GROUP BY 1").fetchall())
    ranked = sorted(exact.values(), reverse=True)
    c20 = ranked[min(19, len(ranked) - 1)]
    slack = 0.001 * n
    got = {r[0]: r[1] for r in jobs.approx_top_endpoints(spark, tables_dir).collect()}
    assert len(got) == min(20, len(exact))
    for endpoint, estimate in got.items():
        assert exact[endpoint] >= c20 - slack
        assert abs(estimate - exact[endpoint]) <= slack
    for endpoint, count in exact.items():
        if count > c20 + slack:
            assert endpoint in got


def test_heavy_hitters_error_bound_on_skewed_input(spark):
    """Made-up keys: one key holds a third of the rows, the rest are spread thin."""
    from weblens.operators.approx import heavy_hitters

    df = spark.range(0, 60000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 5000).cast("string")).alias("k")
    )
    exact = {r[0]: r[1] for r in df.groupBy("k").count().collect()}
    got = {r[0]: r[1] for r in heavy_hitters(df, "k", k=10).collect()}
    assert abs(got["hot"] - exact["hot"]) <= 0.01 * 60000
    for key, estimate in got.items():
        assert abs(exact[key] - estimate) <= 0.01 * 60000


def test_forecast_beats_a_flat_forecast_on_held_out_week(spark, small_dir):
    from weblens.operators.forecast import data_span, hourly_counts, hourly_request_forecast

    clean = jobs.clean(spark, small_dir)
    hourly = hourly_counts(clean)
    end = data_span(hourly)[1]
    cut = end - timedelta(days=14)
    forecast = {r["hour_start"]: r["forecast"] for r in hourly_request_forecast(clean, train_until=cut).collect()}
    actual = {r["hour_start"]: r["n"] for r in hourly.collect()}
    assert len(forecast) == 168
    history = [actual.get(cut - timedelta(hours=h), 0) for h in range(28 * 24)]
    flat = sum(history) / len(history)
    held_out = [actual.get(h, 0) for h in sorted(forecast)]
    mae_model = sum(abs(forecast[h] - a) for h, a in zip(sorted(forecast), held_out)) / len(held_out)
    mae_flat = sum(abs(flat - a) for a in held_out) / len(held_out)
    assert mae_model < mae_flat


def test_steady_traffic_is_forecast_as_it_is(spark):
    """Made-up requests: seven days at ten an hour, the last day cut short."""
    from weblens.operators.forecast import hourly_request_forecast

    clean = spark.range(10 * (7 * 24 - 15)).select(
        F.expr("timestampadd(MINUTE, cast(id * 6 as int), TIMESTAMP_NTZ'2026-03-01 00:00:00')").alias("time")
    )
    rows = hourly_request_forecast(clean, horizon_hours=24).collect()
    assert all(math.isclose(r["forecast"], 10) for r in rows)
    assert str(rows[0]["hour_start"]) == "2026-03-07 09:00:00"


def test_clusters_assign_every_host_once_with_exact_profiles(spark, small_dir, con):
    clusters = jobs.host_behaviour_clusters(spark, small_dir)
    rows = clusters.collect()
    hosts = [r["host"] for r in rows]
    assert len(hosts) == len(set(hosts)) == rows_of_duck(con, S.UNIQUE_HOST_COUNT_SQL)[0][0]
    assert {r["cluster"] for r in rows} <= set(range(4))
    exact = {r[0]: r[1:] for r in con.execute(
        "WITH " + S.CLEAN_CTE + " SELECT host, count(*), count(DISTINCT endpoint), avg(content_size) FROM clean GROUP BY host"
    ).fetchall()}
    for r in rows:
        n, endpoints, mean_bytes = exact[r["host"]]
        assert r["n_requests"] == n and r["n_endpoints"] == endpoints
        assert math.isclose(r["mean_bytes"], mean_bytes, rel_tol=1e-9)


def test_distinct_estimates_count_the_blank_host(spark):
    """Made-up hosts: one date has only the blank host, another a mix."""
    from datetime import datetime

    from weblens.operators.approx import approx_daily_unique_hosts_by_date, approx_unique_host_count

    rows = [("", datetime(2026, 3, 1, 1)), ("", datetime(2026, 3, 1, 2)),
            ("a.example", datetime(2026, 3, 2, 1)), ("", datetime(2026, 3, 2, 1)), ("A.EXAMPLE", None)]
    clean = spark.createDataFrame(rows, "host STRING, time TIMESTAMP_NTZ")
    assert approx_unique_host_count(clean).first()[0] == 3.0
    got = {r[0]: r[1] for r in approx_daily_unique_hosts_by_date(clean).collect()}
    assert got == {datetime(2026, 3, 1).date(): 1.0, datetime(2026, 3, 2).date(): 2.0, None: 1.0}
