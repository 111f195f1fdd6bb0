"""404 storms: bursts of requests for missing pages that span consecutive hours.

A date-hour is a spike when its 404 count lies more than ``threshold``
standard deviations above the mean hourly 404 count (as in
``not_found_spike_hours``).  Consecutive spike hours form one storm.  For each
storm the report gives its span, its 404s, and the endpoint requested most
during it, so the cause (a broken link, a scan) can be followed up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.operators.reports import not_found_requests, spike_rows
from weblens.session import shared_dir


def not_found_storms(clean: DataFrame, *, threshold: float = 3.0) -> DataFrame:
    """``storm_start, storm_end, n_hours, n_requests, top_endpoint, top_endpoint_requests``."""
    spark = clean.sparkSession
    # 404s per (hour, endpoint): the only pass over the lines, checkpointed,
    # then read for the hourly counts and for each storm's endpoints.
    shared_dir(spark)
    per_endpoint_hour = (
        not_found_requests(clean)
        .filter(F.col("time").isNotNull())
        .groupBy(P.hour_start("time").alias("hour_start"), "endpoint")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    hours = per_endpoint_hour.groupBy("hour_start").agg(F.sum("n").alias("n_requests"))
    spikes = spike_rows(hours, threshold=threshold).select("hour_start", "n_requests")
    # Spike hours are at most 24 per day of data, so they are ordered in one
    # partition; consecutive hours share (hour number - position).
    index = (P.wall_clock_epoch_seconds("hour_start") / 3600).cast("long")
    grouped = spikes.withColumn("storm", index - F.row_number().over(Window.orderBy("hour_start")))
    storms = grouped.groupBy("storm").agg(
        F.min("hour_start").alias("storm_start"),
        F.expr("timestampadd(HOUR, 1, max(hour_start))").alias("storm_end"),
        F.count(F.lit(1)).cast("int").alias("n_hours"),
        F.sum("n_requests").cast("bigint").alias("n_requests"),
    )
    storm_hours = grouped.select("hour_start", "storm")
    per_storm = per_endpoint_hour.join(storm_hours, "hour_start").groupBy("storm", "endpoint").agg(
        F.sum("n").cast("bigint").alias("top_endpoint_requests")
    )
    best = Window.partitionBy("storm").orderBy(F.col("top_endpoint_requests").desc(), F.col("endpoint").asc())
    top = (
        per_storm.withColumn("r", F.row_number().over(best))
        .filter(F.col("r") == 1)
        .select("storm", F.col("endpoint").alias("top_endpoint"), "top_endpoint_requests")
    )
    return (
        storms.join(top, "storm")
        .select("storm_start", "storm_end", "n_hours", "n_requests", "top_endpoint", "top_endpoint_requests")
        .orderBy("storm_start")
    )
