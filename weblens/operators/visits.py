"""Reports on what hosts do within a visit or from week to week: related pages, scans, retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions import parse as P
from weblens.operators.sessions import with_visits
from weblens.session import stored

NOT_PAGES = (".gif", ".jpg", ".png", ".ico", ".css", ".js")
#: Pages of one visit that a task pairs with all others at a time.
BLOCK_PAGES = 256


def path_of(endpoint: Column | str = "endpoint") -> Column:
    """The endpoint without its query string."""
    return F.substring_index(endpoint, "?", 1)


def page_viewed() -> Column:
    """The path of an answered request for a page; NULL for errors, pictures, styles and scripts."""
    path = path_of()
    ending = F.regexp_extract(path, r"\.[A-Za-z]+$", 0)
    other = F.lower(ending).isin(*NOT_PAGES) | (path == "")
    return F.when((F.col("status") == 200) & ~other, path)


def related_pages(clean: DataFrame, *, k: int = 5, one_in: int = 1000) -> DataFrame:
    """``page, rank, related_page, n_visits, similarity``: the ``k`` pages most often seen in the same visits.

    Similarity is the visits with both pages divided by those with either.
    Pages seen in fewer than one in ``one_in`` visits are ignored, which happens
    before pages are paired.  A visit with very many pages is paired in
    blocks, so that several tasks share it.
    """
    requests = clean.groupBy("host", "time", page_viewed().alias("page")).agg(F.lit(1).alias("_")).drop("_").where("time is not null")
    views = with_visits(stored(requests, "page-requests"), gap_minutes=30).where("page is not null")
    views = stored(views.select("host", "visit_start", "page").distinct(), "page-views")
    visits = views.select("host", "visit_start").distinct().count()
    pages = stored(views.groupBy("page").agg(F.count("*").alias("n")).where(F.col("n") * one_in >= visits), "frequent-pages")

    frequent = views.join(pages.select("page"), "page", "left_semi")
    blocks = F.ceil(F.count("*").over(Window.partitionBy("host", "visit_start")) / BLOCK_PAGES)
    sized = frequent.withColumn("blocks", blocks)
    left = sized.select("host", "visit_start", F.pmod(F.xxhash64("page"), "blocks").alias("block"), "page")
    right = sized.select("host", "visit_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("page").alias("related_page"))
    pairs = left.join(right, ["host", "visit_start", "block"]).where("page <> related_page")
    together = pairs.groupBy("page", "related_page").agg(F.count("*").alias("n_visits"))

    either = F.col("n") + F.col("other") - F.col("n_visits")
    scored = together.join(pages, "page").join(pages.select(F.col("page").alias("related_page"), F.col("n").alias("other")), "related_page")
    scored = scored.withColumn("similarity", F.col("n_visits") / either)
    rank = F.row_number().over(Window.partitionBy("page").orderBy(F.desc("similarity"), "related_page"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("page", "rank", "related_page", "n_visits", "similarity")


def missing_page_scans(clean: DataFrame, *, gap_minutes: int = 10, min_endpoints: int = 3) -> DataFrame:
    """``host, scan_start, scan_end, n_requests, n_endpoints``: runs of 404s of one host for several missing pages.

    A run ends when the host gets no 404 for more than ``gap_minutes``.  Each run
    is first reduced to one row per endpoint, so endpoints count once however
    long the run is, and a busy run is shared by many tasks.
    """
    missing = clean.where("status = 404").groupBy("host", "endpoint", "time").agg(F.count("*").alias("n")).where("time is not null")
    runs = with_visits(stored(missing, "missing-pages"), gap_minutes=gap_minutes)
    each = runs.groupBy("host", "visit_start", "endpoint").agg(F.sum("n").alias("n"), F.max("time").alias("last"))
    return (
        each.groupBy("host", F.col("visit_start").alias("scan_start"))
        .agg(F.max("last").alias("scan_end"), F.sum("n").alias("n_requests"), F.count("*").alias("n_endpoints"))
        .where(F.col("n_endpoints") >= min_endpoints)
    )


def host_retention_by_week(clean: DataFrame) -> DataFrame:
    """``cohort_week, week_no, n_hosts, cohort_hosts, share``: how many hosts first seen in a week return later.

    Weeks begin on Monday.  Requests are reduced to one row per host and week
    before a host's first week is looked up.
    """
    date = P.calendar_date()
    weeks = clean.groupBy("host", F.date_sub(date, F.weekday(date)).alias("week")).agg(F.lit(1).alias("_")).where("week is not null")
    first = F.min("week").over(Window.partitionBy("host"))
    cohorts = weeks.select("week", first.alias("cohort_week")).groupBy("cohort_week", "week").agg(F.count("*").alias("n_hosts"))
    week_no = (F.date_diff("week", "cohort_week") / 7).cast("int")
    cohort_hosts = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("n_hosts"))).over(Window.partitionBy("cohort_week"))
    return cohorts.select("cohort_week", week_no.alias("week_no"), "n_hosts", cohort_hosts.alias("cohort_hosts")).withColumn(
        "share", F.col("n_hosts") / F.col("cohort_hosts")
    )
