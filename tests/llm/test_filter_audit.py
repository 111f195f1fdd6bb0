"""The audit against running the filters one after another in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from weblens.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, n long"


def made_texts(count: int) -> list[str | None]:
    """Made-up texts that fail different filters, copies and empty ones among them."""
    draw = np.random.default_rng(3)
    texts: list[str | None] = [None, "", " \x0b\n", "a b", "a b", "É" * 3]
    for _ in range(count):
        words = [f"w{draw.integers(int(draw.choice([40, 900])))}" for _ in range(int(draw.choice([150, 199, 200, 260])))]
        text = " ".join(words) + draw.choice(["", "", "$", " |"])
        texts.append(text.upper() if draw.random() < 0.3 else text)
        if draw.random() < 0.3:
            texts.append(texts[int(draw.integers(len(texts)))])
    return texts


def failed_by(rows: list[tuple]) -> dict[int, str]:
    first, failed = {}, {}
    for doc_id, text in sorted((r[0], r[1] or "") for r in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = "".join(letter for letter, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first.setdefault(text, doc_id) != doc_id,
        }.items() if fails)
    return failed


def test_audit_equals_running_every_order(spark):
    rows = [(k, t, [None, "", "x", "hot"][min(k % 7, 3)], "kept", 1) for k, t in enumerate(made_texts(80))]
    labels = [(k, k % 3 % 2, int(k % 4 == 0)) for k in range(0, len(rows), 2)] + [(1, None, None), (None, 1, 1), (9999, 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    counts = filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(counts, "ABCDE").collect()}

    failed = failed_by(rows)
    good, toxic = ({r[0] for r in labels if r[k] == 1} for k in (1, 2))
    parts = defaultdict(list)
    for r in rows:
        parts[r[2] or ""].append(r[0])
    expected, shapley = {}, defaultdict(int)
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {d for d in left if letter in failed[d]}
                left -= gone
                shapley[part, letter] += len(gone)
                redundant = sum(letter in failed[d] for d in ids) - len(gone)
                expected[part, order, step] = [len(left), len(gone), redundant, sum(failed[d] == letter for d in ids), len(gone & good), len(gone & toxic)]
    assert len(found) == 3 * 600
    assert found == {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def test_orders_that_begin_alike_are_neighbours():
    for filters in (1, 2, 3, 4):
        orders = ["".join(map(str, p)) for p in permutations(range(filters))]
        for failed, step, first, end in filter_audit.removal_intervals(filters):
            for order in orders[first:end]:
                assert [bool(failed >> int(f) & 1) for f in order[:step]] == [False] * (step - 1) + [True]


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    counts = filter_audit.failure_counts(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.audit(counts, "ABCDE").collect() == []
