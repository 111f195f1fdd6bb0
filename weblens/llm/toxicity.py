"""Toxicity by a subsequence string kernel and a support vector machine.

The string kernel compares two words by the letter sequences of length four
that they share, gaps allowed; each skipped or inserted character makes a match
count less.  So ``id-iot`` or ``idiiot`` stay close to ``idiot``.  Word stems that
are more common in toxic than in other training documents, and together cover
the toxic ones, serve as Nyström landmarks, which turn the kernel into a short vector per word; insults are
found in every inflected form.  A sentence is
the sum of its words' vectors.  A linear support vector machine learns from one
labelled sentence per document, the one closest to the landmarks, and a
document scores as its worst sentence does.

A null text counts as empty and scores as a text without any suspicious word.
Texts are read whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from weblens.llm.tables import documents, written
from weblens.sources.tables import read_table

TRAINING_ROWS = 3000
LANDMARKS = 32
LEAST_DOCUMENTS = 3
STEM_LETTERS = (4, 16)

_ORDER, _DECAY, _SHARPNESS = 4, 0.7, 2
_WIDTH = 24
_REMEMBERED = 200_000
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_EDGES = re.compile(r"^\W+|[\W_]+$")


def _letters(words: list[str]) -> np.ndarray:
    """Code points of each word, padded with zeros to a common width."""
    flat = "".join(w[:_WIDTH].ljust(_WIDTH, "\0") for w in words)
    return np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), _WIDTH)


def string_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The subsequence kernel of each pair of padded words."""
    n, wide, high = len(a), int((a > 0).sum(1).max(initial=0)), int((b > 0).sum(1).max(initial=0))
    shared = [[(a[:, i] == b[:, j]) & (a[:, i] > 0) for j in range(high)] for i in range(wide)]
    before = np.ones((wide + 1, high + 1, n), np.float32)
    for _ in range(_ORDER - 1):
        now = np.zeros_like(before)
        for i in range(wide):
            ending = np.zeros(n, np.float32)
            for j in range(high):
                ending = _DECAY * ending + _DECAY**2 * shared[i][j] * before[i, j]
                now[i + 1, j + 1] = _DECAY * now[i, j + 1] + ending
        before = now
    total = np.zeros(n, np.float32)
    for i in range(wide):
        for j in range(high):
            total += _DECAY**2 * shared[i][j] * before[i, j]
    return total


def _units(word: str) -> list[str]:
    """The word without outer punctuation; a very long one as overlapping stretches."""
    word = _EDGES.sub("", word)
    return [word[k : k + _WIDTH] for k in range(0, max(1, len(word) - _WIDTH // 2), _WIDTH // 2)]


@dataclass
class Landmarks:
    """Kernel values of words against fixed stems.

    A value is scaled by the stem's own kernel value, so that a word holding the
    stem counts in full, whatever its ending.

    Only pairs that share at least three quarters of the landmark's letters are
    compared; all others count as 0.
    """

    words: list[str]
    codes: np.ndarray = field(init=False)
    own: np.ndarray = field(init=False)
    counts: list[dict[int, int]] = field(init=False)

    def __post_init__(self):
        self.codes = _letters(self.words)
        self.own = string_kernel(self.codes, self.codes) if self.words else np.zeros(0, np.float32)
        self.counts = [{c: int((row == c).sum()) for c in set(row[row > 0].tolist())} for row in self.codes]

    def compare(self, words: list[str]) -> np.ndarray:
        """Sharpened kernel values from 0 to 1, ``(word, landmark)``."""
        units = [(k, u) for k, w in enumerate(words) for u in _units(w)]
        values = np.zeros((len(words), len(self.words)), np.float32)
        if not units or not self.words:
            return values
        codes = _letters([u for _, u in units])
        held = {c: (codes == c).sum(1, dtype=np.int8) for c in {c for counts in self.counts for c in counts}}
        left, right = [], []
        for j, counts in enumerate(self.counts):
            common = sum(np.minimum(held[c], n) for c, n in counts.items())
            rows = np.flatnonzero(common >= max(_ORDER, 0.75 * sum(counts.values())))
            left.append(rows)
            right.append(np.full(len(rows), j))
        rows, columns = np.concatenate(left), np.concatenate(right)
        if len(rows):
            alike = np.minimum(string_kernel(codes[rows], self.codes[columns]) / self.own[columns], 1)
            of_word = np.array([k for k, _ in units])[rows]
            np.maximum.at(values, (of_word, columns), alike**_SHARPNESS)
        return values


def _spelled_out(words: list[str]) -> list[str]:
    """Runs of four or more single characters, joined to words."""
    runs, run = [], []
    for word in [*words, "--"]:
        if len(word) == 1:
            run.append(word)
        else:
            if len(run) >= 4:
                runs.append("".join(run))
            run = []
    return runs


class Reader:
    """Turns texts into the sum vectors of their sentences; remembers a bounded number of words."""

    def __init__(self, landmarks: Landmarks):
        self.landmarks, self.known, self.close = landmarks, set(), {}

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.known, self.close, new = set(), {}, list(words)
        for k in range(0, len(new), 4096):
            values = self.landmarks.compare(new[k : k + 4096])
            for row in np.flatnonzero(values.max(axis=1, initial=0) > 0.01):
                self.close[new[k + row]] = values[row].copy()  # a view would keep all rows
        self.known.update(new)

    def read(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text, the vectors of the sentences with a word close to a landmark."""
        found: list[np.ndarray] = []
        for first in range(0, len(texts), 64):
            few = [(t or "").lower() for t in texts[first : first + 64]]
            words = [t.split() for t in few]
            spelled = [_spelled_out(w) if len({x for x in w if len(x) == 1}) > 2 else [] for w in words]
            self._learn(set().union(*words, *spelled))
            for text, many, runs in zip(few, words, spelled, strict=True):
                if self.close.keys().isdisjoint(many) and self.close.keys().isdisjoint(runs):
                    found.append(np.zeros((0, len(self.landmarks.words)), np.float32))
                    continue
                parts = (s.split() for s in _SENTENCE.split(text))
                close = ([self.close[w] for w in [*p, *_spelled_out(p)] if w in self.close] for p in parts)
                found.append(np.array([np.sum(c, axis=0) for c in close if c]).reshape(-1, len(self.landmarks.words)))
        return found


@lru_cache(maxsize=1)
def _shared_reader(landmarks: tuple[str, ...]) -> Reader:
    """One reader per Python worker, so that words compared in one task are known in the next."""
    return Reader(Landmarks(list(landmarks)))


@dataclass
class ToxicityModel:
    landmarks: Landmarks
    weights: np.ndarray  # on kernel values
    bias: float
    slope: float
    shift: float

    def probability(self, sentences: list[np.ndarray]) -> np.ndarray:
        worst = np.array([max(0.0, float((s @ self.weights).max(initial=0.0))) for s in sentences]) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def fit_machine(values: np.ndarray, toxic: np.ndarray, landmarks: Landmarks, penalty: float = 1.0) -> ToxicityModel:
    """A linear support vector machine on Nyström features, with its margin scaled to a probability."""
    m = len(landmarks.words)
    power, vectors = np.linalg.eigh(landmarks.compare(landmarks.words).astype(float) + np.zeros((m, m)))
    root = vectors @ np.diag(np.where(power > 1e-6, np.maximum(power, 1e-6) ** -0.5, 0)) @ vectors.T
    features = np.c_[values @ root, np.ones(len(values))]
    sign, weights = np.where(toxic > 0, 1.0, -1.0), np.zeros(m + 1)
    ridge = np.diag([penalty] * m + [1e-3])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = sign * (features @ weights) < 1
        x = features[inside]
        new = np.linalg.solve(x.T @ x + ridge, x.T @ sign[inside])
        if np.allclose(new, weights):
            break
        weights = new
    margin, slope, shift = features @ weights, 2.0, 0.0
    for _ in range(50):  # logistic regression of the label on the margin
        p = 1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30)))
        x, spread = np.c_[margin, np.ones(len(margin))], p * (1 - p)
        step = np.linalg.solve(x.T @ (x * spread[:, None]) + 0.5 * np.eye(2), x.T @ ((toxic > 0) - p) - 0.5 * np.array([slope, shift]))
        slope, shift = max(0.1, slope + step[0]), shift + step[1]
    return ToxicityModel(landmarks, root @ weights[:m], float(weights[m]), float(slope), float(shift))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; its label is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def telling_stems(labelled: DataFrame, most: int = LANDMARKS, least: int = LEAST_DOCUMENTS) -> list[str]:
    """Word stems that together cover the toxic documents, none inside another.

    Each is at least twice as common in toxic as in other documents.  The next
    one is always the stem that covers most toxic documents not yet covered, less
    what its share of other documents would amount to, so that the insults of a
    small language or group get their places too.  Once no stem covers ``least``
    new documents, all are covered a second time, and so on.
    """
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not totals["toxic"]:
        return []
    short, long = STEM_LETTERS
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: F.length(w) >= short)
    stems = F.flatten(F.transform(words, lambda w: F.transform(F.sequence(F.lit(short), F.least(F.length(w), F.lit(long))), lambda n: F.substring(w, 1, n))))
    by_chance = (F.col("all") - F.col("toxic")) * F.lit(totals["toxic"] / max(1, totals["all"] - totals["toxic"]))
    found = (
        labelled.select("doc_id", "toxic", F.explode(F.array_distinct(stems)).alias("stem"))
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"), F.collect_set(F.when(F.col("toxic") == 1, F.col("doc_id"))).alias("docs"))
        .withColumn("by_chance", by_chance).where((F.col("toxic") >= least) & (F.col("toxic") >= 2 * F.col("by_chance")))
        .groupBy(F.array_sort("docs").alias("docs"), "by_chance").agg(F.max(F.struct(F.length("stem"), "stem"))["stem"].alias("stem"))
        .orderBy(F.desc(F.size("docs") - F.col("by_chance")), F.desc(F.length("stem")), "stem").collect()
    )
    if not found:
        return []
    names, chance = [row["stem"] for row in found], np.array([row["by_chance"] for row in found])
    starts = np.cumsum([0, *(len(row["docs"]) for row in found)])
    ids, docs = np.unique(np.concatenate([row["docs"] for row in found]), return_inverse=True)
    covered, free, times, chosen = np.zeros(len(ids), int), np.ones(len(names), bool), 1, []
    while len(chosen) < most and free.any():
        new = np.add.reduceat((covered < times)[docs].astype(int), starts[:-1])
        gain = np.where(free & (new >= least), new - chance, 0)
        best = int(gain.argmax())
        if gain[best] <= 0:
            times += 1
            continue
        chosen.append(names[best])
        covered[docs[starts[best] : starts[best + 1]]] += 1
        free &= [name not in names[best] and names[best] not in name for name in names]
    return chosen


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` toxic and ``rows`` other labelled documents outside the held-out fifth.

    Without toxic training documents that share a stem, every text scores near 0.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    by_hash = lambda part: part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    chosen = by_hash(usable.where("toxic = 1")).union(by_hash(usable.where("toxic = 0")))
    sample = written(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null"), "toxicity-sample")

    landmarks = Landmarks(telling_stems(sample.dropDuplicates(["text"])))
    if not landmarks.words:
        return ToxicityModel(landmarks, np.zeros(0), 0.0, 1.0, -5.0)

    @F.pandas_udf(ArrayType(DoubleType()))
    def closest(texts: pd.Series) -> pd.Series:
        nothing = np.zeros(len(landmarks.words))
        return pd.Series([s[s.sum(1).argmax()].tolist() if len(s) else nothing.tolist() for s in _shared_reader(tuple(landmarks.words)).read(texts.tolist())])

    learned = sample.select("toxic", closest("text").alias("values")).toPandas()
    values = np.array(learned["values"].tolist(), float).reshape(len(learned), len(landmarks.words))
    return fit_machine(values, learned["toxic"].to_numpy(), landmarks)


def scoring(model: ToxicityModel) -> Callable[[Column | str], Column]:
    """A function of a text column that gives its toxicity from 0 to 1."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        reader = _shared_reader(tuple(model.landmarks.words))
        return pd.Series(model.probability(reader.read(texts.tolist())))

    return score


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, from a model trained on the labelled ones."""
    docs = documents(spark, tables_dir)
    model = train(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), scoring(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
