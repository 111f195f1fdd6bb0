"""The curriculum against the same rules in plain Python, odd documents included."""

from __future__ import annotations

import re

import numpy as np
import pytest

from weblens.llm import curriculum

SCHEMA = "doc_id long, text string, lang string, source string, size string, target string"


def expected_targets(sizes: dict) -> dict:
    """Shares by weight, with what a full source can't take given to the others again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    targets, open_sources, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total >= 2 * sizes[s]}
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    return targets


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(5)
    sources = ["b", "a", "ä", "c", "", None, "hot", "empty"]
    made = []
    for k in range(600):
        source = "hot" if k % 3 == 0 else sources[int(draw.integers(7))]
        made.append((k, "word " * int(draw.integers(0, 60)), "en", source, "kept", None))
    odd = [(600, None, None, "empty", None, None), (601, "", None, "empty", None, None), (602, "\x0bone\ttwo three\n", None, None, None, None)]
    return made + odd + [(603, "long " * 50_000, None, "c", None, None)] + [(604, "same row", None, "a", None, None)] * 2


def test_mix_meets_every_target(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = curriculum.mixed(docs, bucket_rows=40).collect()
    source = {r[0]: r[3] for r in rows}
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    totals: dict = {}
    for r in rows:
        totals[r[3]] = totals.get(r[3], 0) + size[r[0]]
    targets, taken = expected_targets(totals), dict.fromkeys(totals, 0)
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == totals[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]])
        assert 0 <= r["taken"] <= 2 * r["size"] and len(r["moments"]) == -(-r["taken"] // max(1, r["size"]))
        assert all(0 <= m <= 1 for m in r["moments"]) and r["moments"] == sorted(r["moments"])
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in totals)
    firsts = [r["moments"][0] if r["moments"] else 2 for r in found]
    assert firsts == sorted(firsts)

    again = curriculum.mixed(docs.repartition(7), bucket_rows=40).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_sources_follow_their_schedules(spark):
    docs = spark.range(9000).selectExpr("id as doc_id", "'ten words in each one of all these made documents' as text", "array('a', 'b', 'c')[id % 3] as source")
    early = {}
    for row in curriculum.training_order(docs).collect():
        early.setdefault(docs_source(row["doc_id"]), []).append(row["moment"] < 0.5)
    # Of the words that a source delivers, this share is due in the first half: 3.25 of 5, half, and 0.25 of 1.
    assert np.mean(early["a"]) == pytest.approx(0.65, abs=0.01)
    assert np.mean(early["b"]) == pytest.approx(0.5, abs=0.01)
    assert np.mean(early["c"]) == pytest.approx(0.25, abs=0.01)


def docs_source(doc_id: int) -> str:
    return "abc"[doc_id % 3]


def test_no_documents(spark):
    assert curriculum.mixed(spark.createDataFrame([], SCHEMA)).collect() == []
