"""Archives, landed and released tables, visits, peaks and redirects, against SQL or plain Python."""

from __future__ import annotations

import glob
import gzip
import os
import uuid
from datetime import date, datetime, timezone

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck
from weblens import jobs
from weblens.operators import reference_sql as S
from weblens.operators import visits
from weblens.operators.redirects import broken_link_suggestions
from weblens.plans.archive import read_without_time, write_archive
from weblens.plans.folder import read_rejected
from weblens.plans.landing import batch_lines, land_lines, land_new_lines, landed_lines
from weblens.session import job_dir, newest_version
from weblens.sources import tables as T

PAIRS = [
    ("merge_server_logs", S.MERGE_SERVER_LOGS_SQL),
    ("land_lines_by_received_date", S.LANDED_LINES_SQL),
    ("publish_anonymised_logs", S.ANONYMISED_LOGS_SQL),
    ("peak_load_by_server", S.PEAK_LOAD_BY_SERVER_SQL),
    ("missing_page_scans", S.MISSING_PAGE_SCANS_SQL),
    ("host_retention_by_week", S.HOST_RETENTION_BY_WEEK_SQL),
    ("related_pages", S.RELATED_PAGES_SQL),
]
MONTHS = {"Mar": 3, "Apr": 4}


def fresh(spark, name):
    return job_dir(spark, "tests", name, uuid.uuid4().hex)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_equals_its_sql(spark, folder, name, sql):
    tables = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, tables), duck(tables), sql)


def requests(spark, rows):
    return spark.createDataFrame(rows, "host string, endpoint string, status int, content_size long, time string, line_id long, log_file string").selectExpr(
        "host", "endpoint", "status", "content_size", "cast(time as timestamp_ntz) as time", "line_id", "log_file"
    )


def test_archive_keeps_every_line_once(spark, odd_dir):
    out = fresh(spark, "archive")
    lines = T.access_lines(spark, odd_dir)
    write_archive(lines, MONTHS, out)
    aside = [r["line_id"] for r in read_without_time(spark, out).collect()]
    archived = [r["line_id"] for r in spark.read.parquet(f"{out}/lines").collect()]
    assert aside and sorted(aside + archived) == sorted(r["line_id"] for r in lines.select("line_id").distinct().collect())


def test_numbers_have_no_gaps_when_a_date_spans_many_tasks(spark):
    # Made-up lines, some of them in the same second, some sent twice.
    rows = [(k, f"h - - [05/Mar/2026:10:{k % 50:02d}:00 +0100] x") for k in range(3000)]
    out = fresh(spark, "archive")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_archive(spark.createDataFrame(rows + rows[:500], "line_id long, value string").repartition(6), MONTHS, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = spark.read.parquet(f"{out}/lines").orderBy("line_no").collect()
    assert [r["line_no"] for r in found] == list(range(1, 3001))
    assert [r["line_id"] for r in found] == sorted(range(3000), key=lambda k: (k % 50, k))


def test_landing_replaces_its_dates_and_no_others(spark, small_dir):
    target, lines = fresh(spark, "landed"), T.access_lines(spark, small_dir)
    land_lines(lines, target)
    files = lambda: {f for f in glob.glob(f"{target}/received_date=*/*.parquet")}
    before, count = files(), landed_lines(spark, target).count()
    day = date(2026, 3, 10)
    land_lines(landed_lines(spark, target, day, day).checkpoint(), target)
    changed = {os.path.basename(os.path.dirname(f)) for f in before ^ files()}
    assert changed == {"received_date=2026-03-10"} and landed_lines(spark, target).count() == count

    start, end = datetime(2026, 3, 10, 6, tzinfo=timezone.utc), datetime(2026, 3, 12, tzinfo=timezone.utc)
    few = batch_lines(landed_lines(spark, target), start, end)
    assert {f.split("received_date=")[1][:10] for f in few.inputFiles()} >= {"2026-03-10"}
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "received_date" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert few.count() == batch_lines(lines, start, end).count()


def test_new_lines_are_landed_without_reading_older_dates(spark, small_dir):
    target, lines = fresh(spark, "landed"), T.access_lines(spark, small_dir)
    land_new_lines(batch_lines(lines, datetime(2000, 1, 1), datetime(2026, 3, 20, 15, tzinfo=timezone.utc)), target)
    old = {f: os.path.getmtime(f) for f in glob.glob(f"{target}/received_date=*/*.parquet") if "2026-03-20" not in f}
    landed = land_new_lines(lines, target)
    assert all(os.path.getmtime(f) == at for f, at in old.items())
    assert sorted(map(tuple, landed.drop("received_date").collect())) == sorted(map(tuple, lines.select(*landed.columns[:-1]).collect()))


def test_released_files_hold_neither_hosts_nor_the_secret(spark, small_dir):
    out = fresh(spark, "released")
    jobs.publish_anonymised_logs(spark, small_dir, secret="a-made-up-secret", output=out)
    hosts = [r["host"].encode() for r in jobs.top_hosts(spark, small_dir).collect() if len(r["host"]) > 6]
    for path in glob.glob(f"{newest_version(spark, out)}/*.parquet"):
        columns = spark.read.parquet(path)
        assert "host" not in columns.columns
        text = "\n".join(map(str, columns.collect())).encode() + open(path, "rb").read()
        assert b"a-made-up-secret" not in text and not any(host in text for host in hosts)


def test_full_minutes_reach_past_midnight_and_chunk_borders(spark):
    rows = [("h", "/", 200, 1, t, k, "web/a") for k, t in enumerate(
        ["2026-03-01 23:59:30"] + ["2026-03-02 00:00:29"] * 3 + ["2026-03-02 00:00:30"] * 2 + ["2026-03-02 05:00:00", None]
    )]
    from weblens.operators.load import peak_load_by_server

    found = {str(r["date"]): tuple(r)[2:] for r in peak_load_by_server(requests(spark, rows + rows[1:2])).collect()}
    first, second = datetime(2026, 3, 1, 23, 59, 30), datetime(2026, 3, 2, 0, 0, 29)
    assert found == {"2026-03-01": (1, 4, first, 4), "2026-03-02": (6, 5, second, 5)}


def test_a_long_scan_counts_each_page_once(spark):
    # One 404 every nine minutes over two days, for two pages only; a third page makes it a scan.
    times = [f"2026-03-0{1 + k * 9 // 1440} {k * 9 % 1440 // 60:02d}:{k * 9 % 60:02d}:00" for k in range(300)]
    rows = [("h", f"/{k % 2}", 404, 0, t, k, "w") for k, t in enumerate(times)]
    assert visits.missing_page_scans(requests(spark, rows)).collect() == []
    found = visits.missing_page_scans(requests(spark, [*rows, ("h", "/third", 404, 0, times[-1], 0, "w")])).collect()
    assert [(r["n_requests"], r["n_endpoints"]) for r in found] == [(301, 3)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 3, 6])
def test_suggestions_equal_comparing_everything(spark, most):
    import random

    draw = random.Random(most)
    word = lambda longest: "".join(draw.choice("ab/é😀") for _ in range(draw.randint(1, longest)))
    paths = [word(n) for n in (2, 4, 8, 14, 20) for _ in range(45)]
    rows = [("h", p + draw.choice(["", "?q=1"]), draw.choice([200, 404, 404, 500]), 0, None, k, "w") for k, p in enumerate(paths)]
    ok, missing = {}, {}
    for row in rows:
        path, counts = row[1].split("?")[0], {200: ok, 404: missing}.get(row[2], {})
        counts[path] = counts.get(path, 0) + 1
    expected = set()
    for path, n in missing.items():
        if path not in ok:
            near = min((edits(path, w), -ok[w], w.encode(), w) for w in ok)
            expected.add((path, n, near[3], near[0]) if near[0] <= most else (path, n, None, None))
    assert {tuple(r) for r in broken_link_suggestions(requests(spark, rows), max_distance=most).collect()} == expected


def test_log_folder_gives_the_same_requests_and_numbers_rejected_lines(spark, tmp_path):
    good = '10.0.0.1 - - [05/Mar/2026:10:00:00 +0000] "GET /{} HTTP/1.1" 200 5'  # made up for the test
    files = {"web 1/access.log": ["junk", good.format("a"), ""], "web-2/old/access.log.gz": [good.format("b")] * 2 + ["-"]}
    for name, lines in files.items():
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True)
        (gzip.open if name.endswith(".gz") else open)(path, "wt").write("".join(line + "\n" for line in lines))
    out = fresh(spark, "folder")
    for _ in range(2):
        found = jobs.ingest_log_folder(spark, str(tmp_path / "logs"), MONTHS, output=out).collect()
        assert sorted((r["log_file"], r["endpoint"]) for r in found) == [("web 1/access.log", "/a"), ("web-2/old/access.log.gz", "/b"), ("web-2/old/access.log.gz", "/b")]
    rejected = read_rejected(spark, newest_version(spark, out)).collect()
    assert sorted(map(tuple, rejected)) == [("web 1/access.log", 1, "junk"), ("web 1/access.log", 3, ""), ("web-2/old/access.log.gz", 3, "-")]

    figures = {(r["report"], r["label"], r["measure"]): r["value"] for r in jobs.report_log_folder(spark, str(tmp_path / "logs"), MONTHS, output=fresh(spark, "figures")).collect()}
    assert figures["status_frequency", "200", "n_requests"] == 3 and figures["top_endpoints", "/b", "n_requests"] == 2
    assert [value for (report, label, _), value in figures.items() if report == "not_found_count" and label is None] == [0]
