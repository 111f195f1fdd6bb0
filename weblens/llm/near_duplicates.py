"""Near-duplicate documents by b-bit MinHash, with exact confirmation.

1. Every text becomes the set of its shingles (runs of neighbouring words) and
   a signature of minima over random hash functions.  Only the low bits of the
   minima are kept and packed.  Documents with equal sets form one class, and
   from here on only classes count.
2. Bands of minima put classes that may be alike into common buckets.  In a
   bucket, equal low bits of two signatures are counted; corrected for chance
   collisions, they estimate the similarity.  Pairs that can't reach the limit
   are dropped; of the others, only as many are kept as hold the bucket's
   groups together.  They tie classes into families.
3. Within each family, the texts are read again and the shared shingles of all
   pairs are counted exactly.  Links that reach the limit make the components.

Large buckets and families are cut into blocks, and pairs of blocks are
compared in separate tasks, so that no task holds a whole group and no list of
all pairs is ever written.

Only A-Z are put in lower case, and words are split at ASCII white space.  A
text with fewer words than a shingle is one shingle; a null text, or one
without words, has none and is linked with nothing.  Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from weblens.llm.components import connected_components
from weblens.llm.tables import documents, written

BANDS, ROWS, BITS = 20, 4, 8
BLOCK_SIGNATURES, BLOCK_TEXTS = 2000, 500
#: Standard errors that an estimate may lie below the limit before a pair is dropped.
MARGIN = 5

_REMEMBERED = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_words = _WordHashes()


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words."""
    # For bytes, lower() changes A-Z only and split() splits at ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minima(shingles: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """The least value of the set under each of ``count`` random hash functions."""
    factors = np.random.default_rng(11).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingles), 4096):
        part = shingles[first : first + 4096]
        for k in range(count):
            least[k] = min(least[k], (part * factors[k]).min())
    return least


def sketches(size: int) -> Callable:
    """A function of a text column: ``n_shingles``, a digest of the set, band keys and the packed signature."""
    kind = StructType().add("n_shingles", LongType()).add("digest", BinaryType()).add("bands", ArrayType(LongType())).add("signature", BinaryType())

    @F.pandas_udf(kind)
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, size)
            if not len(shingles):
                rows.append((0, None, [], None))
                continue
            least = minima(shingles)
            # The upper bits are the best mixed ones of a product; the minima's own top bits are all near 0.
            low = ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)).astype(np.uint8)
            bands = [xxhash.xxh3_64_intdigest(band.tobytes(), seed=k) >> 1 for k, band in enumerate(least.reshape(BANDS, ROWS))]
            rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), bands, low.tobytes()))
        return pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "signature"])

    return sketch


def estimated_similarity(equal: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal minima, corrected for low bits that agree by chance."""
    chance = 2.0**-BITS
    return (equal - chance) / (1 - chance)


class _Groups:
    """Union-find over the rows of one task."""

    def __init__(self, size: int):
        self.above = np.arange(size)

    def top(self, k: int) -> int:
        while self.above[k] != k:
            self.above[k] = k = self.above[self.above[k]]
        return int(k)

    def tops(self) -> np.ndarray:
        above = self.above
        while (above[above] != above).any():
            above = above[above]
        self.above = above
        return above

    def join(self, a: int, others: np.ndarray) -> None:
        tops = np.unique(np.append(self.tops()[others], self.top(a)))
        self.above[tops] = tops[0]

    def links(self, names: np.ndarray) -> list[tuple[int, int]]:
        """A star of links per group, from its least name."""
        tops, least = self.tops().tolist(), {}
        for name, top in zip(names.tolist(), tops, strict=True):
            least[top] = min(name, least.get(top, name))
        return [(name, least[top]) for name, top in zip(names.tolist(), tops, strict=True) if name != least[top]]


def links_by_group(rows: DataFrame, keys: list[str], compare: Callable[[pd.DataFrame], list[tuple[int, int]]]) -> DataFrame:
    """``a, b``: the links that ``compare`` finds in each group of ``rows``.

    Most groups are tiny, so each task walks through its sorted groups batch by
    batch, instead of one call per group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for batch in batches:
            frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
            changes = np.zeros(len(frame), bool)
            for key in keys:
                values = frame[key].to_numpy()
                changes[1:] |= values[1:] != values[:-1]
            edges = [0, *np.flatnonzero(changes).tolist()]
            found = [link for start, end in pairwise(edges) for link in compare(frame.iloc[start:end])]
            held = frame.iloc[edges[-1] :]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        if held is not None and len(held):
            yield pd.DataFrame(compare(held), columns=["a", "b"], dtype="int64")

    return rows.repartition(parts, *keys).sortWithinPartitions(*keys).mapInPandas(walk, "a long, b long").distinct()


def in_blocks(members: DataFrame, group: str, block: int) -> DataFrame:
    """``members`` with ``left`` and ``right`` block numbers, once per pair of blocks of their group.

    A group of up to ``block`` members is one block.  Members of larger ones
    are dealt out by a hash of their class.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 0")
    dealt = members.join(blocks, group).withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select(*members.columns, "own", other).select(
        *members.columns, "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")
    )


def family_links(classes: DataFrame, limit: float) -> DataFrame:
    """``a, b``: links that hold together all classes whose signatures may reach ``limit``."""
    least = limit - MARGIN * (limit * (1 - limit) / (BANDS * ROWS)) ** 0.5
    buckets = classes.select("class", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = buckets.join(shared, "bucket").join(classes.select("class", "signature"), "class")

    def compare(rows: pd.DataFrame) -> list[tuple[int, int]]:
        names = rows["class"].to_numpy()
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        groups = _Groups(len(rows))
        for k in range(len(rows) - 1):
            rest = np.flatnonzero(groups.tops()[k + 1 :] != groups.top(k)) + k + 1
            alike = estimated_similarity((signatures[rest] == signatures[k]).mean(axis=1)) >= least
            if alike.any():
                groups.join(k, rest[alike])
        return groups.links(names)

    blocks = in_blocks(members, "bucket", BLOCK_SIGNATURES)
    return links_by_group(blocks, ["bucket", "left", "right"], compare)


def exact_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links that hold together the classes of each family that truly share ``percent`` of their shingles."""

    def compare(rows: pd.DataFrame) -> list[tuple[int, int]]:
        names, sets = rows["class"].to_numpy(), [shingle_set(t, size) for t in rows["text"]]
        sizes = np.array([len(s) for s in sets])
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        groups = _Groups(len(sets))
        for k, own in enumerate(sets[:-1]):
            if (groups.tops() == groups.top(k)).all():
                continue
            first, last = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
            counts = last - first
            places = np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
            shared = np.bincount(owners[places], minlength=len(sets))
            close = np.flatnonzero(100 * shared >= percent * (sizes + sizes[k] - shared))
            groups.join(k, close)
        return groups.links(names)

    blocks = in_blocks(texts, "family", BLOCK_TEXTS)
    return links_by_group(blocks, ["family", "left", "right"], compare)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Documents are linked if they share at least ``percent`` per cent of the
    distinct shingles of both; ``component_id`` is the least id that links lead
    to, a document's own if there are none.
    """
    sketched = docs.select("doc_id", sketches(words)("text").alias("sketch")).select("doc_id", "sketch.*")
    sketched = written(sketched, "sketches")
    classes = sketched.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(
        F.min(F.struct("doc_id", "bands", "signature")).alias("least")
    ).select("digest", F.col("least.doc_id").alias("class"), "least.bands", "least.signature")
    classes = written(classes, "shingle-classes")
    families = connected_components(family_links(classes, percent / 100))
    members = families.select(F.col("node").alias("class"), F.col("component").alias("family"))
    texts = docs.select(F.col("doc_id").alias("class"), "text").join(members, "class").dropDuplicates(["class"])
    linked = connected_components(exact_links(texts, words, percent))
    named = classes.select("digest", "class").join(linked.withColumnRenamed("node", "class"), "class", "left")
    return sketched.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: the document with the least id of each group stays."""
    dropped = near_duplicate_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one to keep."""
    groups = near_duplicate_groups(documents(spark, tables_dir), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
