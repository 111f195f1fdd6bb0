"""Quality rules as a short-circuit cascade.

Each rule rejects documents by figures of their text: length, repetition,
symbols, shouting, repeated lines.  Rules differ in cost and in how much they
reject.  Both are estimated on a sample drawn by hash, and the rules then run in
order of rejections per second, so that most rejected documents never reach the
dear ones.  The order decides the speed only; a document stays if it passes all.

Words are runs of characters other than ASCII white space.  A null text counts
as a text without words, which is rejected as too short.  Texts are read whole.
"""

from __future__ import annotations

import time
from collections.abc import Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.tables import documents, written

SAMPLE_ROWS = 500
#: How often a rule reads the sample while it is timed, as one reading takes less than starting a job.
SAMPLE_READINGS = 4
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def window_hashes(words: Column) -> Column:
    """One hash per window of three neighbouring words."""
    size = F.size(words)
    starts = F.when(size >= 3, F.sequence(F.lit(0), size - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))


def ranked_places(hashes: Column) -> Column:
    """Each window's hash and place, sorted so that equal windows are neighbours."""
    return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))


def repeated_places(ranked: Column) -> Column:
    """Places of the windows found more than once; ``ranked`` is from ``ranked_places``."""
    last = F.size(ranked) - 1
    same = lambda x, i: ranked[i]["hash"] == x["hash"]
    repeated = F.filter(ranked, lambda x, i: ((i > 0) & same(x, F.greatest(i - 1, F.lit(0)))) | ((i < last) & same(x, F.least(i + 1, last))))
    return F.transform(repeated, lambda x: x["place"])


def shouts(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^!]+", "")).cast("long")


def measured(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with figures of ``text`` (all, or those named); input columns of the same names are replaced.

    The figures leave through ``explode``, which no filter passes: Spark would
    otherwise compute them within the filter, again for every word.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = docs.withColumns({"_words": words_of(F.col("text")), "_lines": lines})
    steps = steps.withColumn("_hashes", window_hashes(F.col("_words")))
    steps = steps.withColumn("_ranked", ranked_places(F.col("_hashes")))
    steps = steps.withColumn("_repeated", repeated_places(F.col("_ranked")))
    places = F.col("_repeated")
    covered = F.array_union(F.array_union(places, F.transform(places, lambda p: p + 1)), F.transform(places, lambda p: p + 2))
    figures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.size(covered),
        "n_lines": F.size("_lines"),
        "n_shouts": shouts(text),
    }
    wanted = [figures[name].cast("long").alias(name) for name in names or figures]
    others = [c for c in docs.columns if c not in (names or figures)]
    return steps.select(*others, F.explode(F.array(F.struct(*wanted))).alias("_figures")).select(*others, "_figures.*")


#: What rejects a document: the figures that a rule reads, and its condition.
RULES: Mapping[str, tuple[tuple[str, ...], str]] = {
    "too_short": (("n_words",), "n_words < 50"),
    "repetitive": (("n_words", "n_repeat_words"), "100 * n_repeat_words > 50 * n_words"),
    "symbols": (("n_words", "n_symbols"), "10 * n_symbols > n_words"),
    "shouting": (("n_words", "n_shouts"), "10 * n_shouts > 3 * n_words"),
    "repeated_lines": (("n_lines", "n_dup_lines"), "n_lines >= 5 and 10 * n_dup_lines > 3 * n_lines"),
    "word_length": (("n_words", "word_chars"), "word_chars < 2 * n_words or word_chars > 20 * n_words"),
}


def rule_order(docs: DataFrame, rules: Mapping[str, tuple[tuple[str, ...], str]] = RULES, known: Collection[str] = (), rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second, measured on about ``rows`` documents.

    ``known`` figures are there already and cost a rule nothing.
    """
    one_in = max(1, docs.count() // rows)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).select("text")
    sample = written(measured(drawn, *known) if known else drawn, "rule-sample")
    readings = sample.withColumn("_reading", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_READINGS))))

    def timed(df: DataFrame) -> tuple[int, float]:
        df.first()  # compiles the plan, which isn't part of the cost
        began = time.perf_counter()
        return df.first()[0], time.perf_counter() - began

    worth, idle = {}, timed(readings.agg(F.count("text")))[1]
    for name, (figures, condition) in rules.items():
        new = [f for f in figures if f not in known]
        rejected, seconds = timed((measured(readings, *new) if new else readings).agg(F.count_if(F.expr(condition))))
        worth[name] = (rejected + 1) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def keep_good(docs: DataFrame, rules: Mapping[str, tuple[tuple[str, ...], str]] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns.

    Each rule's figures are computed only for the documents that all earlier
    rules let pass.
    """
    left, known = docs.select(F.struct(*docs.columns).alias("_row"), "text"), set()
    for name in rule_order(docs, rules):
        figures, condition = rules[name]
        if new := [f for f in figures if f not in known]:
            left, known = measured(left, *new), known | set(new)
        left = left.where(f"not ({condition})")
    return left.select("_row.*")


#: Figures that are reported for every document, and the rules that reject by them alone.
REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
BASE_RULES = ("too_short", "repetitive")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reported figures of every document and whether the cascade keeps it.

    Figures beyond those are computed only for documents that all rules before
    let pass.
    """
    docs = documents(spark, tables_dir).select("doc_id", "text")
    others = {name: rule for name, rule in RULES.items() if name not in BASE_RULES}
    base_failed = reduce(or_, (F.expr(RULES[name][1]) for name in BASE_RULES))
    kept = F.when(base_failed, False)
    for name in rule_order(docs, others, REPORTED):
        kept = kept.when(F.expr(others[name][1]), False)  # later conditions aren't evaluated once one holds
    judged = measured(docs, *REPORTED).withColumn("n_shouts", shouts(F.coalesce("text", F.lit(""))))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), kept.otherwise(True).alias("kept")
    )
