"""The linear-time parse gives the same fields as the defining patterns, and stays fast on junk."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from tests.conftest import data_dir
from weblens.functions import parse as P
from weblens.functions import patterns


def _by_definition(value):
    request = F.regexp_extract(value, patterns.REQUEST, 1)
    return [
        F.regexp_extract(value, patterns.TIMESTAMP, 1).alias("ts"),
        request.alias("req"),
        F.regexp_extract(request, patterns.REQUEST_PARTS, 1).alias("method"),
        F.regexp_extract(request, patterns.REQUEST_PARTS, 2).alias("endpoint"),
        F.regexp_extract(request, patterns.REQUEST_PARTS, 4).alias("protocol"),
        value.rlike(patterns.REQUEST).alias("has_req"),
        F.when(F.regexp_extract(value, patterns.HOST, 1).rlike(patterns.DOTTED_HOST),
               F.regexp_extract(value, patterns.HOST, 1)).otherwise(F.lit("")).alias("dotted"),
    ]


def _linear(value):
    method, endpoint, protocol = P.extract_request(value)
    return [
        P.extract_timestamp(value).alias("ts"),
        P.request_text(value).alias("req"),
        method.alias("method"),
        endpoint.alias("endpoint"),
        protocol.alias("protocol"),
        P.has_request(value).alias("has_req"),
        P.dotted_host(P.extract_host(value)).alias("dotted"),
    ]


def _mismatches(df):
    value = F.col("value")
    a = df.select("value", *_by_definition(value))
    b = df.select("value", *_linear(value))
    return a.exceptAll(b).union(b.exceptAll(a))


def test_same_fields_on_every_table_line(spark):
    for scale in ("sf0.1", "odd"):
        lines = spark.read.parquet(f"{data_dir(scale)}/access_lines.parquet").select("value")
        bad = _mismatches(lines)
        assert bad.count() == 0, bad.limit(5).collect()


def test_same_fields_on_random_lines(spark):
    # Random junk built from log-line fragments; no line holds a line break.
    rng = random.Random(7)
    parts = ['"', '" ', "[", "]", " ", "  ", "\t", "\r", "\x85", "a", "x.y", "GET", "/p q", "HTTP/", "HTTP/1.0",
             "200", " 404 ", "-", "01/Mar/2026:10:00:00", " +0100]", " -0500", "é", "\x0b", ".", "..", "bc"]
    lines = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 14))) for _ in range(30000)]
    df = spark.createDataFrame([(v,) for v in lines], "value STRING")
    bad = _mismatches(df)
    assert bad.count() == 0, bad.limit(5).collect()


def test_junk_lines_parse_in_linear_time(spark):
    n = 20000
    # Invented junk lines that make a backtracking parser quadratic.
    junk = ['"' * n, "[" * n, '" ' * (n // 2), "h " + "." * n + " x",
            'h - - [01/Mar/2026:10:00:00 -0500] "GET /a' + " " * n + 'b HTTP/1.0" 200 1',
            'h - - [01/Mar/2026:10:00:00 -0500] "GET /a' + "\t " * (n // 2) + '" 200 1']
    df = spark.createDataFrame([(v,) for v in junk * 5], "value STRING").repartition(4)
    method, endpoint, protocol = P.extract_request("value")
    start = time.perf_counter()
    df.select(P.extract_timestamp("value"), method, endpoint, protocol, P.has_request("value"),
              P.dotted_host(P.extract_host("value"))).write.format("noop").mode("overwrite").save()
    assert time.perf_counter() - start < 20
