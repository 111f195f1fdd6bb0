"""For missing pages, the working page with the most similar address.

Similarity is edit distance.  Comparing every missing path with every working
one would be a cross join.  Instead each working path is cut into one piece more
than the edits allowed: at least one piece must then appear unchanged in any path
that close.  So the two tables are joined on pieces, and only those pairs are
measured.  A piece can lie only a few places off, as edits before and after it count
too.  Very short paths have empty pieces, which every path of similar length
shares, so they are compared as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.operators.visits import path_of
from weblens.session import stored


def _cut(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Where piece ``number`` of a path of ``length`` characters begins, and its length; the shorter pieces come first."""
    size, longer = F.floor(length / pieces).cast("int"), length % pieces
    return number * size + F.greatest(number + longer - pieces, F.lit(0)), size + F.when(number + longer >= pieces, 1).otherwise(0)


def broken_link_suggestions(clean: DataFrame, *, max_distance: int = 3) -> DataFrame:
    """``path, n_not_found, suggestion, distance`` of every path that was missing and never worked.

    The suggestion is the nearest working path within ``max_distance`` edits, then
    the one with more answered requests, then the first by name; NULL without one.
    """
    counts = clean.groupBy(path_of().alias("path")).agg(F.count_if(F.col("status") == 200).alias("n_ok"), F.count_if(F.col("status") == 404).alias("n_not_found"))
    paths = stored(counts.where("path <> '' and n_ok + n_not_found > 0").withColumn("length", F.length("path")), "paths")
    missing = paths.where("n_ok = 0").select("path", "n_not_found", "length")

    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("number")
    start, size = _cut(F.col("length"), F.col("number"), max_distance + 1)
    working = paths.where("n_ok > 0").select(F.col("path").alias("suggestion"), "n_ok", "length", numbers)
    working = working.withColumn("piece", F.substr("suggestion", start + 1, size))

    # How much longer a missing path may be, and how far a piece may lie off, within the edits allowed.
    reach = range(-max_distance, max_distance + 1)
    moves = [(longer, shift) for longer in reach for shift in reach if abs(shift) + abs(longer - shift) <= max_distance]
    move = F.explode(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).alias("shift")) for a, b in moves])).alias("move")
    probes = missing.select("path", "length", move).select("path", (F.col("length") - F.col("move.longer")).alias("length"), "move.shift", numbers)
    probes = probes.where((F.col("length") > 0) & (start + F.col("shift") >= 0))
    probes = probes.select("path", "length", "number", F.substr("path", start + F.col("shift") + 1, size).alias("piece")).distinct()

    near = probes.join(working, ["length", "number", "piece"]).withColumn("distance", F.levenshtein("path", "suggestion", max_distance)).where("distance >= 0")
    best = near.groupBy("path").agg(F.min(F.struct("distance", (-F.col("n_ok")).alias("rare"), "suggestion")).alias("best"))
    return missing.join(best, "path", "left").select("path", "n_not_found", F.col("best.suggestion").alias("suggestion"), F.col("best.distance").alias("distance"))
