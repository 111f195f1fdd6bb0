"""Traffic and error reports over the clean request table.

Every function takes the clean table (``host, method, endpoint, protocol,
status, content_size, time``) and returns a small DataFrame.  Grouped counts
run as a partial aggregate on each input split followed by a final aggregate
after the shuffle, so a hot key (one proxy sending a third of all lines, or
status 200 on most lines) costs one row per split, not one row per request.
Top-k reports sort by the measure and then by the key, so ties at the cut are
fixed, and Spark plans them as a per-partition top-k (TakeOrderedAndProject).

"Day" means day of month, with months merged, as in the original analysis;
the ``*_by_date`` reports use calendar dates instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.session import shared_dir

NOT_FOUND = 404
OK = 200


def _count() -> Column:
    return F.count(F.lit(1))


def top_k(counts: DataFrame, keys: list[str], k: int, measure: str = "n_requests") -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by keys ascending, NULLs last."""
    order = [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in keys]
    return counts.orderBy(*order).limit(k)


def count_by(clean: DataFrame, *keys: Column | str, name: str = "n_requests") -> DataFrame:
    return clean.groupBy(*keys).agg(_count().alias(name))


# ---------------------------------------------------------------- filters

def non_ok_requests(clean: DataFrame) -> DataFrame:
    """Requests with any status but 200; redirects and 304 count as non-OK."""
    return clean.filter(F.col("status") != OK)


def not_found_requests(clean: DataFrame) -> DataFrame:
    """Requests answered with 404."""
    return clean.filter(F.col("status") == NOT_FOUND)


# ---------------------------------------------------------------- response sizes

def content_size_stats(clean: DataFrame) -> DataFrame:
    """min, max, mean, sample standard deviation and count of sizes, in one row."""
    size = F.col("content_size")
    return clean.agg(
        F.min(size).alias("min_content_size"),
        F.max(size).alias("max_content_size"),
        F.avg(size).alias("mean_content_size"),
        F.stddev_samp(size).alias("std_content_size"),
        F.count(size).alias("count_content_size"),
    )


def content_size_summary(clean: DataFrame) -> DataFrame:
    """The size statistics as five numeric rows: count, mean, stddev, min, max."""
    stats = content_size_stats(clean)
    parts = [
        ("count", "count_content_size"),
        ("mean", "mean_content_size"),
        ("stddev", "std_content_size"),
        ("min", "min_content_size"),
        ("max", "max_content_size"),
    ]
    return stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(label).alias("summary"), F.col(name).cast("double").alias("content_size"))
                    for label, name in parts
                ]
            )
        ).alias("row")
    ).select("row.summary", "row.content_size")


def content_size_by_status(clean: DataFrame) -> DataFrame:
    size = F.col("content_size")
    return clean.groupBy("status").agg(
        _count().alias("n_requests"),
        F.min(size).alias("min_content_size"),
        F.max(size).alias("max_content_size"),
        F.avg(size).alias("mean_content_size"),
        F.stddev_samp(size).alias("std_content_size"),
    )


# ---------------------------------------------------------------- status codes

def status_frequency(clean: DataFrame) -> DataFrame:
    """Requests per status, by status ascending."""
    return count_by(clean, "status").orderBy("status")


def distinct_status_count(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("status").alias("n_statuses"))


def status_log_frequency(clean: DataFrame) -> DataFrame:
    """Requests per status with the natural logarithm of each count."""
    return status_frequency(clean).withColumn("log_count", F.ln(F.col("n_requests").cast("double")))


def status_ranking(clean: DataFrame) -> DataFrame:
    """Statuses from most to least frequent, ties by status; the bar order of the status charts.

    The number of status codes is bounded (three digits), so the final
    ranking runs on a handful of rows.
    """
    ranked = status_log_frequency(clean).withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("status").asc())).cast("int"),
    )
    return ranked.select("position", "status", "n_requests", "log_count").orderBy("position")


def status_by_date(clean: DataFrame) -> DataFrame:
    return count_by(clean, P.calendar_date().alias("date"), "status").orderBy(
        F.col("date").asc_nulls_last(), "status"
    )


# ---------------------------------------------------------------- hosts and days

def unique_host_count(clean: DataFrame) -> DataFrame:
    return clean.agg(F.count_distinct("host").alias("n_hosts"))


def _grain(grain: str) -> tuple[Column, str]:
    if grain == "day":
        return P.day_of_month().alias("day"), "day"
    if grain == "date":
        return P.calendar_date().alias("date"), "date"
    raise ValueError("grain must be 'day' or 'date'")


def host_days(clean: DataFrame) -> DataFrame:
    """Distinct (host, day of month) pairs."""
    return clean.select("host", P.day_of_month().alias("day")).distinct()


def daily_unique_hosts(clean: DataFrame, *, grain: str = "day") -> DataFrame:
    """Distinct hosts per day of month (or calendar date); a NULL day is its own row."""
    key, name = _grain(grain)
    return clean.groupBy(key).agg(F.count_distinct("host").alias("total_hosts")).orderBy(F.col(name).asc_nulls_last())


def daily_requests(clean: DataFrame, *, grain: str = "day") -> DataFrame:
    """Requests per day of month (or calendar date); a NULL day is its own row."""
    key, name = _grain(grain)
    return count_by(clean, key, name="total_reqs").orderBy(F.col(name).asc_nulls_last())


def with_time(counts: DataFrame, measure: str) -> DataFrame:
    """Groups whose ``measure``, a ``count("time")``, is above 0.

    A filter on ``time`` itself would move below the aggregate and down to the
    lines, where the whole time expression would run once more per use.
    """
    return counts.filter(F.col(measure) > 0)


def avg_daily_requests_per_host(clean: DataFrame, *, grain: str = "day") -> DataFrame:
    """Requests, distinct hosts and requests per host for each day with a time.

    One aggregate computes both measures, so the two per-day tables of the
    original analysis need no join.
    """
    key, name = _grain(grain)
    out = clean.groupBy(key).agg(
        F.count("time").alias("total_reqs"),
        F.count_distinct("host").alias("total_hosts"),
    )
    return with_time(out, "total_reqs").withColumn(
        "avg_reqs", F.try_divide(F.col("total_reqs").cast("double"), F.col("total_hosts").cast("double"))
    ).orderBy(name)


def hourly_requests(clean: DataFrame) -> DataFrame:
    return count_by(clean, P.hour_of_day().alias("hour")).orderBy(F.col("hour").asc_nulls_last())


def bytes_by_date(clean: DataFrame) -> DataFrame:
    return (
        clean.groupBy(P.calendar_date().alias("date"))
        .agg(_count().alias("n_requests"), F.sum("content_size").alias("total_bytes"))
        .orderBy(F.col("date").asc_nulls_last())
    )


# ---------------------------------------------------------------- 404 analysis

def not_found_count(clean: DataFrame) -> DataFrame:
    return not_found_requests(clean).agg(_count().alias("n_requests"))


def not_found_by_day(clean: DataFrame) -> DataFrame:
    return count_by(not_found_requests(clean), P.day_of_month().alias("day")).orderBy(F.col("day").asc_nulls_last())


def not_found_by_hour(clean: DataFrame) -> DataFrame:
    """404s per hour of day, summed over all days (a total, not an average)."""
    return count_by(not_found_requests(clean), P.hour_of_day().alias("hour")).orderBy(F.col("hour").asc_nulls_last())


def not_found_by_date(clean: DataFrame) -> DataFrame:
    return count_by(not_found_requests(clean), P.calendar_date().alias("date")).orderBy(
        F.col("date").asc_nulls_last()
    )


def not_found_by_date_hour(clean: DataFrame) -> DataFrame:
    by_hour = not_found_requests(clean).groupBy(P.calendar_date().alias("date"), P.hour_of_day().alias("hour"))
    return with_time(by_hour.agg(F.count("time").alias("n_requests")), "n_requests").orderBy("date", "hour")


def not_found_share_by_date(clean: DataFrame) -> DataFrame:
    out = clean.groupBy(P.calendar_date().alias("date")).agg(
        F.count("time").alias("total_reqs"),
        F.count_if(F.col("status") == NOT_FOUND).alias("n_not_found"),
    )
    return with_time(out, "total_reqs").withColumn(
        "share", F.try_divide(F.col("n_not_found").cast("double"), F.col("total_reqs").cast("double"))
    ).orderBy("date")


def spike_rows(counts: DataFrame, *, threshold: float = 3.0, measure: str = "n_requests") -> DataFrame:
    """Rows whose ``measure`` lies more than ``threshold`` sample standard deviations above the mean, with ``z``.

    The mean and deviation are two numbers from one aggregate over ``counts``
    (a small table, such as one row per date-hour); they are read back and
    applied as literals, so the test needs no join.  No rows when the
    deviation is NULL or 0.
    """
    n = F.col(measure).cast("double")
    stats = counts.agg(F.avg(n).alias("m"), F.stddev_samp(n).alias("s")).first()
    m, s = stats["m"], stats["s"]
    if m is None or s is None or s == 0:
        return counts.withColumn("z", F.lit(None).cast("double")).limit(0)
    return counts.filter(n > F.lit(m) + F.lit(threshold) * F.lit(s)).withColumn("z", (n - F.lit(m)) / F.lit(s))


def not_found_spike_hours(clean: DataFrame, *, threshold: float = 3.0) -> DataFrame:
    """Date-hours whose 404 count lies more than ``threshold`` standard deviations above the mean."""
    # One row per date-hour with 404s, computed once for the statistics and the test.
    shared_dir(clean.sparkSession)
    hours = not_found_by_date_hour(clean).checkpoint()
    return spike_rows(hours, threshold=threshold).select("date", "hour", "n_requests", "z").orderBy("date", "hour")


def broken_link_report(clean: DataFrame) -> DataFrame:
    """Every endpoint that returned 404: how often, from how many hosts, first and last seen."""
    return (
        not_found_requests(clean)
        .groupBy("endpoint")
        .agg(
            _count().alias("n_not_found"),
            F.count_distinct("host").alias("n_hosts"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )


def endpoint_error_rates(clean: DataFrame) -> DataFrame:
    out = clean.groupBy("endpoint").agg(
        _count().alias("n_requests"),
        F.count_if(F.col("status") != OK).alias("n_non_ok"),
        F.count_if(F.col("status") == NOT_FOUND).alias("n_not_found"),
    )
    return out.withColumn(
        "not_found_share", F.try_divide(F.col("n_not_found").cast("double"), F.col("n_requests").cast("double"))
    )


# ---------------------------------------------------------------- top-k

def top_hosts(clean: DataFrame, k: int = 10) -> DataFrame:
    """Busiest hosts; the blank host is a host like any other."""
    return top_k(count_by(clean, "host"), ["host"], k)


def top_hosts_dotted(clean: DataFrame, k: int = 10) -> DataFrame:
    """Busiest hosts when hosts without a dotted form count together as ''."""
    return top_k(count_by(clean, P.dotted_host("host").alias("host")), ["host"], k)


def top_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(clean, "endpoint"), ["endpoint"], k)


def top_error_endpoints(clean: DataFrame, k: int = 10) -> DataFrame:
    return top_k(count_by(non_ok_requests(clean), "endpoint"), ["endpoint"], k)


def top_not_found_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(not_found_requests(clean), "endpoint"), ["endpoint"], k)


def top_not_found_hosts(clean: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(not_found_requests(clean), "host"), ["host"], k)


def top_not_found_host_endpoints(clean: DataFrame, k: int = 20) -> DataFrame:
    return top_k(count_by(not_found_requests(clean), "host", "endpoint"), ["host", "endpoint"], k)


def top_not_found_days(clean: DataFrame, k: int = 3) -> DataFrame:
    return top_k(not_found_by_day(clean), ["day"], k)


def top_endpoints_by_bytes(clean: DataFrame, k: int = 20) -> DataFrame:
    sums = clean.groupBy("endpoint").agg(
        F.sum("content_size").alias("total_bytes"),
        _count().alias("n_requests"),
    )
    return top_k(sums, ["endpoint"], k, measure="total_bytes")


def top_hosts_per_date(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest hosts of each calendar date.

    Counts are first reduced to one row per (date, host); the rank window then
    runs per date over those rows, and Spark keeps only ``k`` rows per date
    while sorting (a window group limit), so a busy date costs its distinct
    hosts, not its requests.
    """
    by_host = clean.groupBy(P.calendar_date().alias("date"), "host")
    counts = with_time(by_host.agg(F.count("time").alias("n_requests")), "n_requests")
    w = Window.partitionBy("date").orderBy(F.col("n_requests").desc(), F.col("host").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("date", "rank", "host", "n_requests")
    )


# ---------------------------------------------------------------- Combined Log Format

def top_user_agents(clean_with_line: DataFrame, k: int = 20, column: str = "value") -> DataFrame:
    """The ``k`` user agents with the most requests, over clean lines that carry an agent.

    ``clean_with_line`` is the clean table with the raw line kept.  Lines in
    plain Common Log Format have no agent and are not counted.
    """
    rows = clean_with_line.filter(P.has_referrer_agent(column)).select(P.extract_agent(column).alias("agent"))
    return top_k(count_by(rows, "agent"), ["agent"], k)


def client_class(column: str = "value") -> Column:
    """``bot`` for a Combined Log Format line whose agent declares a robot, ``other`` for
    other agents, ``no_agent`` for lines without the Combined fields."""
    from weblens.functions import patterns

    agent = P.extract_agent(column)
    return (
        F.when(~P.has_referrer_agent(column), F.lit("no_agent"))
        .when(agent.rlike(patterns.BOT_AGENT), F.lit("bot"))
        .otherwise(F.lit("other"))
    )


def bot_traffic_by_date(clean_with_line: DataFrame, column: str = "value") -> DataFrame:
    """Requests and bytes per calendar date and client class (bot, other, no agent)."""
    return (
        clean_with_line.groupBy(P.calendar_date().alias("date"), client_class(column).alias("client_class"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("content_size").alias("n_bytes"))
    )


def top_referrers(clean_with_line: DataFrame, k: int = 20, column: str = "value") -> DataFrame:
    """The ``k`` referring pages with the most requests; an empty or ``-`` referrer is not a page."""
    rows = clean_with_line.filter(P.has_referrer_agent(column)).select(P.extract_referrer(column).alias("referrer"))
    rows = rows.filter(~F.col("referrer").isin("", "-"))
    return top_k(count_by(rows, "referrer"), ["referrer"], k)


# ---------------------------------------------------------------- endpoint variants

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def normalised_path(endpoint: Column | str = "endpoint") -> Column:
    """The endpoint without query string or fragment, ASCII letters in lower case, no trailing '/'.

    The root stays '/', and an empty endpoint stays ''.  Only ASCII letters
    are folded, so the result does not depend on a locale's case rules.
    """
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    path = F.substring_index(F.substring_index(e, "?", 1), "#", 1)
    folded = F.rtrim(F.translate(path, _UPPER, _LOWER), F.lit("/"))
    return F.when((folded == "") & (path != ""), F.lit("/")).otherwise(folded)


def endpoint_normalised_counts(clean: DataFrame) -> DataFrame:
    """Requests per normalised path, with how many raw endpoint variants fell into it and its 404s."""
    return (
        clean.select(normalised_path().alias("path"), "endpoint", "status")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("endpoint").alias("n_variants"),
            F.count_if(F.col("status") == NOT_FOUND).alias("n_not_found"),
        )
    )
