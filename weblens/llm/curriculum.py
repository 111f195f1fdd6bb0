"""Mixing of sources along a training curriculum.

Every source has a weight that changes over the training run, given at evenly
spaced moments and straight in between.  The integral of that schedule is the
source's share of the run.  Shares stop at a limit of repeats, and what they
can't use goes to the others by weight.

Within a source the documents stand end to end in an order drawn by hash.  The
schedule also says how many of its words the source must have delivered at each
moment.  Turned around, it gives the moment at which a document is due, from the
number of words before it.  Sorting all documents by that moment gives the
training order, in which the mix follows the schedules.

Sizes are in words: runs of characters other than ASCII white space.  A null text
has size 0 and is never taken.  Null sources form one source, the last.  Repeated
rows count as documents of their own.  The last document that a source delivers
is taken in part, so that the source meets its target to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.tables import documents, written

#: Weights at the start, middle and end of training; sources take these in turn, by name.
#: They integrate to 5, 2 and 1.
SCHEDULES = ((8, 5, 2), (2, 2, 2), (0, 1, 2))
#: Words that the mix takes, as a share of all words.
SHARE = 1.5
#: How often a source may be repeated at most.
REPEATS = 2
#: Documents numbered by one task at a time.
BUCKET_ROWS = 10_000


def integral(schedule: Sequence[float]) -> float:
    """The area below a schedule over a run of length 1."""
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / (len(schedule) - 1)


def due(schedule: Sequence[float], delivered: Column) -> Column:
    """The moment from 0 to 1 by which a schedule asks for a share ``delivered`` of its words."""
    length, need, done, moment = 1 / (len(schedule) - 1), delivered * F.lit(integral(schedule)), 0.0, F.lit(0.0)
    for k, (first, last) in enumerate(zip(schedule, schedule[1:])):
        rest = F.greatest(need - F.lit(done), F.lit(0.0))
        # The weight rises or falls evenly, so the words asked for are a square function of time.
        root = F.sqrt(F.greatest(F.lit(float(first**2)) + 2 * (last - first) / length * rest, F.lit(0.0)))
        within = F.least(2 * rest / F.greatest(root + first, F.lit(1e-300)), F.lit(length))
        moment = F.when(need >= F.lit(done), F.lit(k * length) + within).otherwise(moment)
        done += (first + last) / 2 * length
    return moment


def source_targets(sources: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, schedule, target`` from one row per source (``source, source_size``).

    Sources are numbered and filled in one task, as there is only one row for each.
    """
    weights = [integral(schedule) for schedule in schedules]
    if min(weights) <= 0:
        raise ValueError("every schedule needs a positive weight at some time")
    number = (F.row_number().over(Window.orderBy("source")) - 1) % len(schedules)
    weighed = sources.withColumn("schedule", number).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("schedule") + 1))
    most = F.col("source_size") * repeats
    # From the source that its limit stops first: what a unit of weight gets once all before it have stopped.
    by_limit = Window.orderBy(most / F.col("weight"), "source")
    stopped = F.coalesce(F.sum(most).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - stopped) / left
    filled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(most.cast("double"), F.col("weight") * F.col("level"))
    return filled.select("source", "source_size", "schedule", target.alias("target"))


def mixed(docs: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = SHARE, repeats: int = REPEATS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, size, source_size, target, taken, moments`` of every document, in training order.

    ``taken`` counts the words that the mix takes of the document, repeats
    included, and ``moments`` says when each pass over it is due, from 0 to 1.
    Documents that aren't taken come last.

    Running totals within a source are summed in buckets, so that a source with
    most of the documents is shared by many tasks.
    """
    # "-" sorts after "+", which puts the null source last.
    source = F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-"))
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = written(docs.select("doc_id", source.alias("source"), size.alias("size")), "document-sizes")
    buckets = max(1, -(-sizes.count() // bucket_rows))
    place = F.xxhash64("doc_id")
    sizes = sizes.withColumn("place", place).withColumn("bucket", F.pmod("place", F.lit(buckets)))

    held = written(sizes.groupBy("source", "bucket").agg(F.sum("size").alias("held")), "bucket-sizes")
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select("source", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(held.groupBy("source").agg(F.sum("held").alias("source_size")), schedules, share, repeats)

    within = Window.partitionBy("source", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sizes.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts.join(targets, "source"), ["source", "bucket"])
    words = F.round("target").cast("long")
    first = F.col("start") + F.col("before")
    passes = []
    for k in range(repeats):
        begins = first + k * F.col("source_size")
        taken = F.greatest(F.least(words - begins, F.col("size")), F.lit(0))
        share_before = begins / F.greatest(words, F.lit(1))
        moment = due(schedules[0], share_before)
        for number, schedule in enumerate(schedules[1:], 1):
            moment = F.when(F.col("schedule") == number, due(schedule, share_before)).otherwise(moment)
        passes.append(F.struct(taken.alias("words"), moment.alias("moment")))
    used = F.filter(F.array(*passes), lambda p: p["words"] > 0)
    taken = F.aggregate(used, F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform(used, lambda p: p["moment"]).alias("moments")
    ).orderBy(F.get("moments", F.lit(0)).asc_nulls_last(), "doc_id")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """``moment, doc_id, text``: what to train on, in order, each pass over a document as a row of its own.

    Takes the options of ``mixed``.  A document that is taken in part comes
    whole here.  Of rows with one ``doc_id``, the least text counts.
    """
    passes = mixed(docs, **options).select("doc_id", F.explode("moments").alias("moment"))
    texts = docs.groupBy("doc_id").agg(F.min("text").alias("text"))
    return passes.join(texts, "doc_id").select("moment", "doc_id", "text").orderBy("moment", "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document the mix takes, and when."""
    return mixed(documents(spark, tables_dir))
