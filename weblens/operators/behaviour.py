"""Client hosts grouped by how they use the site.

Each host gets a traffic profile (volume, share of requests in each quarter
of the day, error and 404 shares, mean response size, breadth of endpoints)
computed by one aggregate over the clean table; Spark ML's k-means then
groups the standardised profiles.  Crawlers (many endpoints, round-the-clock
traffic), proxies (huge volume) and people (few requests in waking hours)
tend to fall into different groups.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.session import shared_dir

FEATURES = (
    "log_requests",
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
    "non_ok_share",
    "not_found_share",
    "log_mean_bytes",
    "log_endpoints",
)


def host_profiles(clean: DataFrame) -> DataFrame:
    """One row per host with its traffic profile; requests without a time count in volume only."""
    hour = F.hour("time")
    n = F.count(F.lit(1))
    timed = F.count("time")

    def share(lo: int, hi: int):
        return F.try_divide(F.count_if((hour >= lo) & (hour < hi)).cast("double"), timed.cast("double"))

    prof = clean.groupBy("host").agg(
        n.alias("n_requests"),
        F.coalesce(share(0, 6), F.lit(0.0)).alias("night_share"),
        F.coalesce(share(6, 12), F.lit(0.0)).alias("morning_share"),
        F.coalesce(share(12, 18), F.lit(0.0)).alias("afternoon_share"),
        F.coalesce(share(18, 24), F.lit(0.0)).alias("evening_share"),
        (F.count_if(F.col("status") != 200) / n).alias("non_ok_share"),
        (F.count_if(F.col("status") == 404) / n).alias("not_found_share"),
        F.avg("content_size").alias("mean_bytes"),
        F.count_distinct("endpoint").alias("n_endpoints"),
    )
    return prof.withColumns(
        {
            "log_requests": F.log1p("n_requests"),
            "log_mean_bytes": F.log1p("mean_bytes"),
            "log_endpoints": F.log1p("n_endpoints"),
        }
    )


PROFILE_COLUMNS = (
    "n_requests", "night_share", "morning_share", "afternoon_share", "evening_share",
    "non_ok_share", "not_found_share", "mean_bytes", "n_endpoints",
)


def host_behaviour_clusters(clean: DataFrame, *, k: int = 4, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """``host, cluster`` plus the profile columns the clusters were built from.

    The profiles (one row per host) are computed once and checkpointed to the
    shared folder, so scaling, k-means iterations and the final assignment
    read them instead of parsing the raw lines again for every pass.
    """
    shared_dir(clean.sparkSession)
    profiles = host_profiles(clean).checkpoint()
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0)).select("host", "cluster", *PROFILE_COLUMNS)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster"),
        ]
    ).fit(profiles)
    return model.transform(profiles).select(
        "host",
        F.col("cluster").cast("int").alias("cluster"),
        *PROFILE_COLUMNS,
    )
