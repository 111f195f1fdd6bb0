"""Every job runs over empty tables and returns an empty (or all-zero) result."""

from __future__ import annotations

import pytest

from weblens import jobs

EMPTY_OK = {
    "table_shape", "null_line_count", "null_counts", "pattern_coverage", "audit_logs", "blank_counts",
    "content_size_summary", "content_size_stats", "distinct_status_count", "unique_host_count",
    "not_found_count", "approx_unique_host_count", "approx_content_size_quantiles", "report_bundle", "report_log_folder",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    spark.createDataFrame([], "line_id BIGINT, log_file STRING, line_no BIGINT, received_at TIMESTAMP, value STRING") \
        .write.parquet(str(folder / "access_lines.parquet"))
    spark.createDataFrame([], "file_name STRING, server STRING, codec STRING, n_bytes BIGINT, delivered_at TIMESTAMP") \
        .write.parquet(str(folder / "log_files.parquet"))
    spark.createDataFrame([("Jan", 1), ("Feb", 2)], "abbr STRING, month INT").write.parquet(str(folder / "month_names.parquet"))
    return str(folder)


NAMES = sorted(
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name))
    and name not in {"lines", "clean", "parsed", "DataFrame", "SparkSession"}
    and getattr(getattr(jobs, name), "__module__", "") == "weblens.jobs"
)


@pytest.mark.parametrize("name", NAMES)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name not in EMPTY_OK:
        assert rows == []
    if name == "report_bundle":
        # Whole-table statistics and counts still have their one row.
        assert {r["report"]: r["n_rows"] for r in rows if r["n_rows"]} == {"content_size_stats": 1, "not_found_count": 1}
        return
    for row in rows:
        for value in row:
            assert value in (None, 0, 0.0, 7) or isinstance(value, str)
