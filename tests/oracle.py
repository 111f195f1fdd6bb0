"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("access_lines", "log_files", "month_names")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(row):
    # Floats are rounded only to order rows; values are compared with a tolerance.
    return tuple(
        (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0)) for x in row
    )


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> None:
    left = rows_of_spark(spark_df)
    right = rows_of_duck(con, sql)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} vs {len(b)}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, f"row {i}: {a} vs {b}"
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i}: {a} vs {b}"
            else:
                assert x == y, f"row {i}: {a} vs {b}"
