"""What each document filter removes, for every order in which filters may run.

When filters run one after another, a document falls to the first one that it
fails.  So what a filter removes depends on its place.  The audit gives the counts
for all orders, and per filter the total over all orders, which is its fair
share of the work.

Documents are counted by the set of filters that they fail.  Orders are numbered
as in a dictionary, so all orders that begin alike have neighbouring numbers.  A set
is removed at a given step by the orders that begin with filters outside the set and
go on with one inside it: a few intervals of numbers.  Its count is added where
an interval starts and taken off where it ends, and running sums over the
numbers give every order's removals at once.

Words are runs of characters other than ASCII white space, told apart by case.  A
null text counts as empty, a null source as the source ''.  Documents without a
label count as neither good nor toxic.  An empty table has no sources, so the
audit is empty too.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.tables import documents
from weblens.sources.tables import read_table

FEW_WORDS = 200
COUNTS = ("n", "good", "toxic")
#: The filter that fails copies of a text, after those that look at one text alone.
COPIES = "E"


def text_filters() -> dict[str, Column]:
    """Failure conditions of ``text``, which is never null, and its ``words``."""
    return {
        "A": F.size("words") < FEW_WORDS,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def removal_intervals(filters: int) -> list[tuple[int, int, int, int]]:
    """``(failed, step, first, end)``: the orders from ``first`` up to ``end`` remove that set at that step.

    A set of filters is a number with one bit per filter, the first the lowest.
    """
    found = []
    for step in range(1, filters + 1):
        for begin in permutations(range(filters), step):
            smaller = (sum(f < g and f not in begin[:k] for f in range(filters)) for k, g in enumerate(begin))
            first = sum(n * factorial(filters - 1 - k) for k, n in enumerate(smaller))
            for failed in range(1, 1 << filters):
                if failed >> begin[-1] & 1 and not any(failed >> f & 1 for f in begin[:-1]):
                    found.append((failed, step, first, first + factorial(filters - step)))
    return found


def failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column] | None = None) -> DataFrame:
    """``part, failed, n, good, toxic``: documents of each source by the set of filters that they fail.

    The last filter fails every document whose text a smaller ``doc_id`` has too.
    Of rows that repeat with one ``doc_id``, one is the original.  Copies agree in
    all other filters, so each distinct text is reduced to one row per source and
    label, however many copies it has, before its original is found.
    """
    filters = text_filters() if filters is None else filters
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    failed = reduce(lambda a, b: a + b, (F.when(condition, 1 << k).otherwise(0) for k, condition in enumerate(filters.values())))
    judged = texts.withColumn("words", words).select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest"))

    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    alike = (
        judged.join(known, "doc_id", "left").groupBy("digest", "part", "failed", "good", "toxic")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    )
    is_first = F.row_number().over(Window.partitionBy("digest").orderBy("least", "part", "good", "toxic")) == 1
    alike = alike.withColumn("originals", is_first.cast("long"))
    counts = lambda failed, n: F.struct(failed.alias("failed"), n.alias("n"))
    split = F.array(counts(F.col("failed"), F.col("originals")), counts(F.col("failed") + (1 << len(filters)), F.col("n") - F.col("originals")))
    counted = alike.select("part", "good", "toxic", F.explode(split).alias("s")).select("part", "good", "toxic", "s.*")
    of = lambda label: F.sum(F.when(F.col(label), F.col("n")).otherwise(0)).alias(label)
    return counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), of("good"), of("toxic"))


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """One row per source, order of ``filters`` and step, from ``failure_counts``.

    ``kept`` documents are left after the step, which removed ``removed`` ones,
    ``good_lost`` and ``toxic_lost`` among them.  ``redundant`` ones fail the step's
    filter but fell earlier, ``unique_fails`` fail no other filter, and ``shapley``
    is what the filter removes over all orders.
    """
    orders, steps = ["".join(p) for p in permutations(filters)], len(filters)
    intervals = counts.sparkSession.createDataFrame(removal_intervals(steps), "failed int, step int, first int, end int")
    signed = lambda at, sign: F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS])
    ends = (
        counts.join(F.broadcast(intervals), "failed")  # a table of fixed size: 840 rows for five filters
        .select("part", "step", F.explode(F.array(signed("first", 1), signed("end", -1))).alias("at")).select("part", "step", "at.*")
        .where(F.col("rank") < len(orders)).withColumn("docs", F.lit(None).cast("long"))
    )
    every = counts.groupBy("part").agg(F.sum("n").alias("docs")).select(
        "part", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "docs"
    ).select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTS], "docs")
    changes = ends.union(every).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS], F.max("docs").alias("docs"))

    up_to = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    order = F.element_at(F.array(*map(F.lit, orders)), F.col("rank") + 1)
    removals = changes.select("part", "step", order.alias("filter_order"), "docs", *[F.sum(c).over(up_to).alias(c) for c in COUNTS])

    earlier = Window.partitionBy("part", "filter_order").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("part", F.substr("filter_order", F.col("step"), F.lit(1)))
    at = lambda step: F.max(F.when(F.col("step") == step, F.col("n"))).over(same)
    return removals.select(
        "part", "filter_order", "step", (F.col("docs") - F.sum("n").over(earlier)).alias("kept"), F.col("n").alias("removed"),
        # As the first step a filter removes all that fail it, as the last those that fail nothing else.
        (at(1) - F.col("n")).alias("redundant"), at(steps).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), F.sum("n").over(same).alias("shapley"),
    )


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five filters over all documents."""
    filters = text_filters()
    counts = failure_counts(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"), filters)
    return audit(counts, "".join(filters) + COPIES)
