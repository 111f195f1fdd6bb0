"""Audits of raw lines and of the parse.

Each audit is a single aggregate over one scan: the counts for every field or
stage are conditional counts (``count_if``) in the same aggregate, and are
turned into rows afterwards with one ``explode``, so an audit never reads its input
more than once, whatever the number of measures.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.plans.clean import add_time, parse_logs


def _rows(one_row: DataFrame, label: str, items: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one wide row into one row per item with the given value columns."""
    structs = [
        F.struct(F.lit(key).alias(label), *[v.alias(n) for v, n in zip(values, names)]) for key, values in items
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("r")).select(f"r.{label}", *[f"r.{n}" for n in names])


def null_line_count(raw: DataFrame, column: str = "value") -> DataFrame:
    """Raw lines that are NULL; an empty line is not NULL."""
    return raw.agg(F.count_if(F.col(column).isNull()).alias("n_null_lines"))


def any_null(columns: list[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows with a NULL in any of the seven fields."""
    return parsed.filter(any_null(list(P.PARSED_COLUMNS)))


def null_counts(parsed: DataFrame) -> DataFrame:
    """NULLs per parsed column after parsing, after dropping rows without status and after filling sizes."""
    has_status = F.col("status").isNotNull()
    aggs = []
    for c in P.PARSED_COLUMNS:
        isnull = F.col(c).isNull()
        aggs += [
            F.count_if(isnull).alias(f"parsed__{c}"),
            F.count_if(isnull & has_status).alias(f"status_dropped__{c}"),
        ]
    wide = parsed.agg(*aggs)
    items = []
    for stage in ("parsed", "status_dropped", "size_filled"):
        values = []
        for c in P.PARSED_COLUMNS:
            if stage == "size_filled":
                values.append(F.lit(0).cast("bigint") if c == "content_size" else F.col(f"status_dropped__{c}"))
            else:
                values.append(F.col(f"{stage}__{c}"))
        items.append((stage, values))
    return _rows(wide, "stage", items, list(P.PARSED_COLUMNS))


def lines_missing_status(raw: DataFrame, column: str = "value") -> DataFrame:
    """Raw lines whose status does not parse."""
    return raw.filter(P.extract_status(column).isNull()).select(column)


def lines_missing_size(raw: DataFrame, column: str = "value") -> DataFrame:
    """Raw lines whose response size does not parse, lines without status included."""
    return raw.filter(P.extract_content_size(column).isNull()).select(column)


def blank_counts(clean: DataFrame) -> DataFrame:
    """Rows and the number of exactly-empty values in each text column."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c) == "").alias(f"blank_{c}") for c in ("host", "method", "endpoint", "protocol")],
    )


def pattern_coverage(raw: DataFrame, column: str = "value") -> DataFrame:
    """How many lines each field's pattern matches and misses."""
    value = F.col(column)
    matched = {
        "host": P.extract_host(value) != "",
        "timestamp": P.extract_timestamp(value) != "",
        "request": P.has_request(value),
        "status": P.extract_status(value).isNotNull(),
        "content_size": P.extract_content_size(value).isNotNull(),
    }
    wide = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in matched.items()],
    )
    items = [(name, [F.col(name), F.col("n_rows") - F.col(name)]) for name in matched]
    return _rows(wide, "field", items, ["n_matched", "n_unmatched"])


def audit_logs(raw: DataFrame, months: DataFrame | Mapping[str, int], column: str = "value") -> DataFrame:
    """Line and parse audit in one pass: null lines, missing status or size, bad rows, clean rows, NULL times."""
    parsed = add_time(parse_logs(raw, column=column, keep=[column]), months, keep_timestamp=True)
    has_status = F.col("status").isNotNull()
    wide = parsed.agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col(column).isNull()).alias("null_lines"),
        F.count_if(~has_status).alias("missing_status"),
        F.count_if(F.col("content_size").isNull()).alias("missing_size"),
        F.count_if(any_null(list(P.PARSED_COLUMNS))).alias("bad_rows"),
        F.count_if(has_status).alias("clean_rows"),
        F.count_if(has_status & F.col("time").isNull()).alias("null_time"),
    )
    names = ["raw_lines", "null_lines", "missing_status", "missing_size", "bad_rows", "clean_rows", "null_time"]
    return _rows(wide, "metric", [(n, [F.col(n).cast("bigint")]) for n in names], ["n"])


def parse_rejected_lines(lines: DataFrame, *, column: str = "value", keep: tuple[str, ...] = ("line_id", "log_file", "line_no")) -> DataFrame:
    """Lines the cleaning drops (no status), with their origin and the fields that still parse."""
    parsed = parse_logs(lines, column=column, keep=[*keep, column])
    return parsed.filter(F.col("status").isNull()).select(
        *keep, column, "host", "timestamp", "method", "endpoint", "protocol", "content_size"
    )
