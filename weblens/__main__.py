"""Run one report from the command line.

    python -m weblens TABLES_DIR JOB [--output PATH] [--rows N]

TABLES_DIR holds access_lines.parquet, log_files.parquet and month_names.parquet, or raw log files;
JOB is any function of ``weblens.jobs`` (``python -m weblens TABLES_DIR --list``
lists them).  The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _job_names() -> list[str]:
    from weblens import jobs

    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == "weblens.jobs" and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m weblens", description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--size-for-input", action="store_true",
                        help="size shuffle partitions and input splits from the tables' byte count")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return 0
    if args.job not in _job_names():
        parser.error(f"unknown job {args.job!r}; use --list")

    from pyspark.sql import SparkSession

    from weblens import jobs

    spark = SparkSession.builder.appName(f"weblens {args.job}").getOrCreate()
    if args.size_for_input:
        from weblens.session import apply_scale_settings

        for key, value in apply_scale_settings(spark, args.tables_dir).items():
            print(f"{key}={value}", file=sys.stderr)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
