"""Laws that tie the reports together, and a render-and-parse round trip."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weblens import jobs
from weblens.operators import reports as R
from weblens.plans.clean import clean_logs

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _total(df, column):
    return df.agg(F.sum(column)).first()[0] or 0


def test_report_laws(spark, odd_dir):
    clean = jobs.clean(spark, odd_dir)
    n_clean = clean.count()
    n_lines = jobs.lines(spark, odd_dir).count()
    assert n_clean + jobs.lines_missing_status(spark, odd_dir).count() == n_lines
    assert _total(R.status_frequency(clean), "n_requests") == n_clean
    assert _total(R.daily_requests(clean), "total_reqs") == n_clean
    assert _total(R.daily_requests(clean, grain="date"), "total_reqs") == n_clean
    assert _total(R.hourly_requests(clean), "n_requests") == n_clean
    n404 = R.not_found_count(clean).first()[0]
    assert _total(R.not_found_by_day(clean), "n_requests") == n404
    assert _total(R.not_found_by_hour(clean), "n_requests") == n404
    assert _total(R.not_found_by_date(clean), "n_requests") == n404
    null_time_404 = R.not_found_requests(clean).filter(F.col("time").isNull()).count()
    assert _total(R.not_found_by_date_hour(clean), "n_requests") == n404 - null_time_404
    by_date = R.status_by_date(clean)
    assert sorted(map(tuple, by_date.groupBy("status").agg(F.sum("n_requests")).collect())) == \
        sorted(map(tuple, R.status_frequency(clean).collect()))
    # The one-aggregate average equals the explicit join of the two per-day tables.
    joined = (
        R.daily_requests(clean).join(R.daily_unique_hosts(clean), "day")
        .withColumn("avg_reqs", F.col("total_reqs") / F.col("total_hosts"))
        .select("day", "total_reqs", "total_hosts", "avg_reqs")
    )
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, R.avg_daily_requests_per_host(clean).collect()))
    sessions = jobs.host_sessions(spark, odd_dir)
    assert _total(sessions, "n_requests") == clean.filter(F.col("time").isNotNull()).count()


_token = st.text(alphabet=st.characters(min_codepoint=33, max_codepoint=0x2FF, exclude_characters='"[]'),
                 min_size=1, max_size=12)
_record = st.fixed_dictionaries({
    "host": _token,
    "method": st.sampled_from(["GET", "POST", "HEAD", "PUT"]),
    "endpoint": st.lists(_token, min_size=1, max_size=3).map(" ".join),
    "protocol": st.sampled_from(["", "HTTP/1.0", "HTTP/1.1"]),
    "status": st.integers(100, 599),
    "size": st.one_of(st.none(), st.integers(0, 2**40)),
    "time": st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda t: t.replace(microsecond=0)),
    "offset": st.integers(-1400, 1400),
})


def _render(r):
    t = r["time"]
    sign = "+" if r["offset"] >= 0 else "-"
    stamp = f"{t.day:02d}/{MONTHS[t.month - 1]}/{t.year:04d}:{t.hour:02d}:{t.minute:02d}:{t.second:02d}"
    offset = f"{sign}{abs(r['offset']) // 100:02d}{abs(r['offset']) % 100:02d}"
    request = f"{r['method']} {r['endpoint']}" + (f" {r['protocol']}" if r["protocol"] else "")
    size = "-" if r["size"] is None else str(r["size"])
    return f'{r["host"]} - - [{stamp} {offset}] "{request}" {r["status"]} {size}'


@settings(max_examples=5, deadline=None)
@given(st.lists(_record, min_size=30, max_size=30))
def test_rendered_lines_parse_back(spark, records):
    # Records are generated by hypothesis for this test; they are not real traffic.
    lines = spark.createDataFrame([(i, _render(r)) for i, r in enumerate(records)], "line_id BIGINT, value STRING")
    months = {m: i + 1 for i, m in enumerate(MONTHS)}
    got = {row["line_id"]: row for row in clean_logs(lines, months, keep=["line_id"]).collect()}
    assert len(got) == len(records)
    for i, r in enumerate(records):
        row = got[i]
        assert (row["host"], row["method"], row["endpoint"], row["protocol"]) == \
            (r["host"], r["method"], r["endpoint"], r["protocol"])
        assert row["status"] == r["status"]
        assert row["content_size"] == (r["size"] or 0)
        assert row["time"] == r["time"]
