"""Approximate reports that stay cheap at any scale.

* Distinct hosts use HyperLogLog sketches (``hll_sketch_agg``, Apache
  DataSketches): at most 2^lg_config_k small registers per group and task,
  sparse while a group is small, merged after the shuffle.  With the default
  lg_config_k of 14 the relative standard error is about 0.8%.
* Size quantiles use Spark's ``percentile_approx`` sketch.
* Heavy endpoints use Spark's ``approx_top_k``, a frequent-items sketch of fixed
  size per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.operators.reports import top_k

DEFAULT_QUANTILES = (0.5, 0.9, 0.95, 0.99)


def _distinct_estimate(column: str, lg_config_k: int):
    # The sketch skips empty strings, so every value gets the same one-character
    # prefix: '' still counts as a value and distinct values stay distinct.
    keyed = F.concat(F.lit("h"), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_config_k)).cast("double")


def approx_unique_host_count(clean: DataFrame, *, lg_config_k: int = 14) -> DataFrame:
    return clean.agg(_distinct_estimate("host", lg_config_k).alias("n_hosts_estimate"))


def approx_daily_unique_hosts_by_date(clean: DataFrame, *, lg_config_k: int = 14) -> DataFrame:
    return (
        clean.groupBy(P.calendar_date().alias("date"))
        .agg(_distinct_estimate("host", lg_config_k).alias("total_hosts_estimate"))
        .orderBy(F.col("date").asc_nulls_last())
    )


def approx_content_size_quantiles(
    clean: DataFrame, quantiles=DEFAULT_QUANTILES, *, accuracy: int = 10000
) -> DataFrame:
    """One row per quantile: a size present in the data whose rank is within about n/accuracy of q*n."""
    qs = [float(q) for q in quantiles]
    values = clean.agg(F.percentile_approx("content_size", qs, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("content_size"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.content_size").cast("bigint").alias("content_size"))


def heavy_hitters(df: DataFrame, column: str, *, k: int = 1000, tracked: int = 100_000) -> DataFrame:
    """``column, n``: about the ``k`` most frequent values, from a sketch that tracks at most ``tracked``."""
    top = df.agg(F.expr(f"approx_top_k({column}, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(column), F.col("t.count").alias("n"))


def approx_top_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested endpoints with estimated counts."""
    estimates = heavy_hitters(clean, "endpoint", k=10 * k).withColumnRenamed("n", "n_requests_estimate")
    return top_k(estimates, ["endpoint"], k, measure="n_requests_estimate")
