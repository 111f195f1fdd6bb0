"""Forecast hourly request counts from the weekly pattern.

Requests are counted per wall-clock hour.  The data is taken to
begin and end with the first and last day of regular traffic, so a few lines
with clocks days off do not move the ends.  Hours without requests inside the history
count as zero.  The model is seasonal: the forecast for an hour is the mean
(recent days weigh more) count of the same hour of day over all days of the data, with a band of two standard deviations.  (A weekday-and-hour profile has only a
handful of samples per slot and scored worse on held-out weeks.)  Everything runs as DataFrame jobs; the
hour grids come from Spark's ``sequence`` and have one row per hour of the
history or the horizon.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions import parse as P

from weblens.session import shared_dir

# A day carries regular traffic when it has at least this share of the median daily count.
REGULAR_SHARE = 0.2

# A day this much older counts half as much, so the forecast follows lasting changes in traffic.
HALF_LIFE_DAYS = 7


def hourly_counts(clean: DataFrame) -> DataFrame:
    """``hour_start, n``: requests per wall-clock hour with at least one request."""
    return (
        clean.filter(F.col("time").isNotNull())
        .groupBy(P.hour_start("time").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def data_span(hourly: DataFrame) -> tuple[datetime, datetime] | None:
    """The first and the last hour of the days with regular traffic.

    Days with only a few requests, as clocks set days off leave them, don't
    move the ends.  Next to regular days, a day cut short counts by the hours
    that it has.
    """
    daily = hourly.groupBy(F.to_date("hour_start").alias("day")).agg(
        F.sum("n").alias("n"), F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    median = daily.agg(F.percentile_approx("n", 0.5).alias("m")).first()["m"]
    if median is None:
        return None
    least = REGULAR_SHARE * float(median)
    whole = daily.filter(F.col("n") >= least).agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    near = F.col("day").between(whole["first"] - timedelta(days=1), whole["last"] + timedelta(days=1))
    share_of_day = (F.hour("last") - F.hour("first") + 1) / 24
    regular = daily.filter(near & (F.col("n") >= least * share_of_day))
    return tuple(regular.agg(F.min("first"), F.max("last")).first())


def _ntz(value: datetime):
    """A TIMESTAMP_NTZ literal (a plain Python datetime would become a zoned TIMESTAMP)."""
    return F.expr(f"TIMESTAMP_NTZ'{value:%Y-%m-%d %H:%M:%S}'")


def _hour_grid(spark, start: datetime, end: datetime) -> DataFrame:
    """One row per hour from ``start`` to ``end`` inclusive."""
    bounds = spark.createDataFrame([(start, end)], "lo TIMESTAMP_NTZ, hi TIMESTAMP_NTZ")
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))


def _slot(col: str = "hour_start"):
    return [F.hour(col).alias("hour")]


def hourly_request_forecast(
    clean: DataFrame,
    *,
    horizon_hours: int = 168,
    train_until: datetime | None = None,
) -> DataFrame:
    """``hour_start, forecast, lower, upper, n_history`` for the hours after the data ends.

    ``train_until`` cuts the history earlier (to score the forecast on
    held-out hours); by default the history ends where the data ends.
    """
    spark = clean.sparkSession
    # One row per hour of data: computed once, then read by every step below.
    shared_dir(spark)
    hourly = hourly_counts(clean).checkpoint()
    span = data_span(hourly)
    schema = "hour_start TIMESTAMP_NTZ, forecast DOUBLE, lower DOUBLE, upper DOUBLE, n_history BIGINT"
    if span is None:
        return spark.createDataFrame([], schema)
    start, end = span[0], train_until or span[1]
    history = (
        _hour_grid(spark, start, end)
        .join(hourly.filter(F.col("hour_start").between(_ntz(start), _ntz(end))), "hour_start", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("double"))
    )
    age_days = F.datediff(F.lit(end.date()), F.to_date("hour_start"))
    weight = F.pow(F.lit(0.5), age_days / F.lit(HALF_LIFE_DAYS))
    mean = F.sum(weight * F.col("n")) / F.sum(weight)
    # At most 24 rows: one per hour of day.
    profile = history.groupBy(*_slot()).agg(
        mean.alias("mean"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(weight * F.col("n") * F.col("n")) / F.sum(weight) - mean * mean)).alias("sd"),
        F.count(F.lit(1)).alias("n_history"),
    )
    future = _hour_grid(spark, end + timedelta(hours=1), end + timedelta(hours=horizon_hours))
    return (
        future.select("hour_start", *_slot())
        .join(F.broadcast(profile), ["hour"], "left")
        .select(
            "hour_start",
            F.coalesce(F.col("mean"), F.lit(0.0)).alias("forecast"),
            F.greatest(F.lit(0.0), F.coalesce(F.col("mean") - 2 * F.col("sd"), F.lit(0.0))).alias("lower"),
            F.coalesce(F.col("mean") + 2 * F.col("sd"), F.lit(0.0)).alias("upper"),
            F.coalesce(F.col("n_history"), F.lit(0)).cast("bigint").alias("n_history"),
        )
        .orderBy("hour_start")
    )
