"""URL filter: rules first, then trust that spreads over links between hosts.

A rule names a host and the start of a path and fits the host with all its
subdomains; the longest fitting rule decides.  Pages without a rule are judged
by their host.  Trust starts at hosts whose pages rules allow and follows links
(a host vouches for what it links to); distrust starts at hosts whose pages
rules block and follows links backwards (who links to bad hosts is suspect).
Both are personalised PageRank.  Hosts are also tied to their parent domain,
in both directions, unless that is a suffix shared by many owners, such as
``co.uk``; IP addresses have no parents.  A page is blocked if distrust makes up
more than half of its host's total.

A null url, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.tables import written
from weblens.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
DAMPING = 0.85
#: Scores sum to one at most.  What is left to spread no longer counts below this.
TOLERANCE = 1e-6
ROUNDS_PER_WRITE = 5
LINKS_PER_TASK = 1_000_000

_ADDRESS = r"^\[|^[0-9.]+(:[0-9]*)?$"
_SHARED_SUFFIX = r"^(ac|co|com|edu|gov|ne|net|or|org)\.[a-z]{2}$"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/"'?#>\s]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path without query and fragment."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text, and its verdict; both null without one."""
    host, path = F.col("host"), F.col("path")
    rule = verdict = F.when(F.lit(False), "")
    for decision, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule, verdict = rule.when(fits, domain + start), verdict.when(fits, decision)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: links between different hosts, and between each host and its parent domain."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
    links = links.withColumn("target", lower_ascii(F.col("target"))).where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("n"))
    known = links.select(F.explode(F.array("source", "target")).alias("host")).union(pages.select("host")).distinct()
    labels = F.split("host", r"\.")
    chain = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    domains = known.where(F.col("host").contains(".") & ~F.col("host").rlike(_ADDRESS)).select(F.explode(chain).alias("source")).distinct()
    up = domains.select("source", F.regexp_replace("source", r"^[^.]*\.", "").alias("target")).where(F.col("target").contains(".") & ~F.col("target").rlike(_SHARED_SUFFIX))
    both = up.union(up.select("target", "source"))
    return links.union(both.withColumn("n", F.lit(1).cast("long"))).groupBy("source", "target").agg(F.sum("n").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``host, trust, distrust`` after personalised PageRank from ``seeds`` (``verdict, host, weight``).

    The weights of all seeds are scaled to sum to one, so that trust and distrust
    compare.  Both move in the same joins, distrust over reversed links.  Scores
    only grow, and what a round can still add shrinks by ``damping``.  So the
    spread ends once no further host is reached and no host's balance can tip any
    more, or once less than ``tolerance`` is left.

    Every few rounds the scores are written, to keep plans short.  Small graphs
    stay in few partitions.
    """
    ways = links.select(F.lit("allow").alias("verdict"), F.col("source").alias("host"), "target", "n").union(
        links.select(F.lit("block"), F.col("target"), F.col("source"), "n")
    )
    out = ways.groupBy("verdict", "host").agg(F.sum("n").alias("total"))
    ways = written(ways.join(out, ["verdict", "host"]).select("verdict", "host", "target", (F.col("n") / F.col("total")).alias("share")), "host-links")
    tasks = 1 + ways.count() // LINKS_PER_TASK
    ways = written(ways.coalesce(tasks), "host-links")
    start = written(seeds.select("verdict", "host", F.col("weight").cast("double").alias("score")).coalesce(tasks), "host-seeds")
    total = start.agg(F.sum("score")).first()[0] or 1.0
    kept = start.withColumn("score", (1 - damping) / total * F.col("score"))
    part = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("score")).otherwise(0.0))
    score, left, reached = kept, damping, 0
    while True:
        for _ in range(ROUNDS_PER_WRITE):
            moved = score.join(ways, ["verdict", "host"]).select("verdict", F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            score = moved.union(kept).groupBy("verdict", "host").agg(F.sum("score").alias("score")).coalesce(tasks)
            left *= damping
        score = written(score, "host-scores")
        hosts = score.groupBy("host").agg(part("allow").alias("trust"), part("block").alias("distrust"), F.count("*").alias("sides"))
        now = hosts.agg(F.sum("sides").alias("reached"), F.count_if(F.abs(F.col("trust") - F.col("distrust")) <= left).alias("open")).first()
        if left < tolerance or (now["reached"] == reached and not now["open"]):
            return hosts.select("host", "trust", "distrust")
        reached = now["reached"]


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page."""
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = fitting_rule(rules)
    ruled = parsed.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("ruled"))
    seeds = ruled.where("ruled is not null").groupBy(F.col("ruled").alias("verdict"), "host").agg(F.count("*").alias("weight"))
    scores = spread(host_links(parsed), seeds)
    joined = ruled.join(scores, "host", "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    return joined.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, by rule or by its host's standing."""
    return judged_pages(read_table(spark, tables_dir, "pages"))
