"""SimHash fingerprints of documents, and a search for all close ones.

A document's terms are its neighbouring word pairs (the last word stands
alone).  Every term has a 64-bit hash; each bit votes for or against the same
bit of the fingerprint, with the term's length as its weight.  Texts that share
most terms differ in few bits.

To find all fingerprints within a Hamming radius of three, the 64 bits are cut
into five blocks.  Three differing bits leave at least two blocks alike, so ten
permuted tables, each keyed by two blocks, hold every match.

A null text counts as empty; a text without words has the fingerprint 0.
Equal texts have equal fingerprints.  Texts are read whole.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.tables import documents, written

BITS, RADIUS = 64, 3
_BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
_PAIRS = tuple(combinations(range(len(_BLOCKS)), 2))
# Two counters of 32 bits in one number: one for each half of the hash.
_LANES = (1 << 32) | 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprints(texts: DataFrame) -> DataFrame:
    """The other columns of ``texts``, once per row, with the ``fingerprint`` of ``text`` as a number."""
    keys = [c for c in texts.columns if c != "text"]
    words = texts.select(*keys, F.monotonically_increasing_id().alias("_row"), F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "").alias("_words"))
    next_words = F.when(F.size("_words") > 1, F.slice("_words", 2, F.size("_words"))).otherwise(F.array().cast("array<string>"))
    pairs = words.select(*keys, "_row", F.explode_outer(F.arrays_zip(F.col("_words").alias("a"), next_words.alias("b"))).alias("_pair"))
    hashed = pairs.select(
        *keys, "_row", F.when(F.col("_pair").isNotNull(), F.xxhash64("_pair.a", "_pair.b")).alias("_hash"),
        (F.length("_pair.a") + F.coalesce(F.length("_pair.b"), F.lit(0))).cast("long").alias("_weight"),
    )
    votes = hashed.groupBy(*keys, "_row").agg(
        F.sum("_weight").alias("_total"),
        *[F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_v{i}") for i in range(32)],
    )
    print_ = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"_v{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"_v{i}", 32)
        for bit, count in ((i, low), (i + 32, high)):
            print_ = print_.bitwiseOR(F.when(2 * count > F.col("_total"), F.lit(_signed(1 << bit))).otherwise(F.lit(0).cast("long")))
    return votes.select(*keys, print_.alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def with_next(docs: DataFrame, column: str, parts: int) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next lower ``doc_id``; the last row takes the first's.

    Ids are cut into ranges of about equal size, so that no task sorts more
    than its share.  The first row of each range is also sent to the range
    above, where it follows the last row.  Rows without an id come last.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts).alias("cuts")).first()["cuts"]
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or [0]))])
    ranged = docs.withColumn("_range", F.coalesce(F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))), F.lit(-1)))
    ranged = ranged.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("_range")))
    # At most one row per range, so this window and the broadcast are small however many documents there are.
    heads = ranged.groupBy("_range").agg(F.max("doc_id").alias("_head"))
    everywhere = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.withColumn("_above", F.coalesce(F.lead("_range").over(Window.orderBy("_range")), F.first("_range").over(everywhere)))
    marked = ranged.join(F.broadcast(heads), "_range").withColumn("_is_head", F.col("doc_id").eqNullSafe(F.col("_head")))
    place = lambda at, guest: F.struct(F.col(at).alias("at"), F.lit(guest).alias("guest"))
    here, above = place("_range", False), place("_above", True)
    spread = marked.withColumn("_place", F.explode(F.when(F.col("_is_head"), F.array(here, above)).otherwise(F.array(here))))
    order = Window.partitionBy("_place.at").orderBy("_place.guest", F.desc_nulls_last("doc_id"))
    following = spread.withColumn(f"next_{column}", F.lead(column).over(order)).where("not _place.guest")
    return following.select(*docs.columns, f"next_{column}")


def tables_of(prints: DataFrame) -> DataFrame:
    """Ten rows per fingerprint: its key in each of the permuted tables."""
    block = lambda k: F.shiftrightunsigned("fingerprint", _BLOCKS[k][0]).bitwiseAND(F.lit((1 << _BLOCKS[k][1]) - 1))
    keys = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.shiftleft(block(i), 13).bitwiseOR(block(j)).alias("key")) for i, j in _PAIRS]
    return prints.withColumn("_table", F.explode(F.array(*keys))).select(*prints.columns, "_table.*")


def close_fingerprints(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint, near, n``: all entries of ``prints`` (``fingerprint, n``) within ``radius`` of each query.

    Both inputs hold each fingerprint once.  A match is taken only from the
    first table that has it, so it comes out once.
    """
    if radius > RADIUS:
        raise ValueError(f"the tables are complete up to a radius of {RADIUS}")
    a, b = tables_of(queries).alias("a"), tables_of(prints).alias("b")
    differs = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.lit(True)
    for k, (start, width) in enumerate(_BLOCKS):
        mask = F.lit(_signed(((1 << width) - 1) << start))
        first = first & ((F.col("a.i") == k) | (F.col("a.j") <= k) | (differs.bitwiseAND(mask) != 0))
    alike = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("i", "j", "key")]
    return a.join(b, [*alike, F.bit_count(differs) <= radius, first]).select("a.fingerprint", F.col("b.fingerprint").alias("near"), "b.n")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last third comes from the next document.

    ``near_edited`` and ``near_next`` compare the document with its edited copy
    and with the next document.  For every id divisible by 20, ``n_close``
    counts the other documents whose fingerprints differ in at most three bits.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "text", parts).withColumn("n_chars", F.length("text"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars") - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    both = pairs.select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "text", edited.alias("edited"), F.monotonically_increasing_id().alias("place")
    ).select(
        "doc_id", "n_chars", "place", F.sha2("edited", 256).alias("edited_sha256"),
        F.explode(F.array(*[F.struct(F.lit(c == "edited").alias("is_edited"), F.col(c).alias("text")) for c in ("text", "edited")])).alias("version"),
    )
    prints = fingerprints(both.select("doc_id", "n_chars", "place", "edited_sha256", "version.*"))
    of = lambda edited: F.max(F.when(F.col("is_edited") == edited, F.col("fingerprint")))
    own = prints.groupBy("doc_id", "n_chars", "place", "edited_sha256").agg(of(False).alias("fingerprint"), of(True).alias("edited"))
    found = written(own.drop("place"), "fingerprints")

    counted = found.groupBy("fingerprint").agg(F.count("*").alias("n"))
    queries = found.where("doc_id % 20 = 0").select("fingerprint").distinct()
    close = close_fingerprints(queries, counted).groupBy("fingerprint").agg((F.sum("n") - 1).alias("n_close"))
    digits = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return with_next(found, "fingerprint", parts).join(close, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", digits("fingerprint").alias("fingerprint"), digits("edited").alias("edited_fingerprint"),
        likeness("fingerprint", "edited").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"),
        F.when(F.col("doc_id") % 20 == 0, F.col("n_close")).alias("n_close"),
    )
