"""The stages from raw documents to packed tokens, and what they return."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import data_dir
from weblens.llm.byte_bpe import default_tokenizer
from weblens.llm.tables import documents, written


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_output_holds_the_tokens_of_every_kept_document(spark, tables):
    docs = documents(spark, tables)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, tables), "stage-of-test")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 0 < len(kept) < documents(spark, tables).count()

    pieces, sequences = {}, {}
    for r in corpus_pipeline.run(spark, tables).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], ids))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    whole = {d: sum((ids for _, ids in sorted(found)), []) for d, found in pieces.items()}
    assert whole == {d: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for d, text in kept.items()}
    for found in sequences.values():
        ends = np.cumsum([0, *(len(ids) for _, ids in sorted(found))])
        assert [offset for offset, _ in sorted(found)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_stages_take_odd_rows_and_empty_tables(spark, tables):
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string, digest string"
    good = " ".join(f"word{k}" for k in range(80))
    rows = [(1, good, None, None, len(good), "kept", None, "kept"), (2, None, None, None, None, None, None, None), (3, "", "en", "s", 0, None, None, None)]
    for few in (rows, []):
        docs = spark.createDataFrame(few, schema)
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, tables)
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
            docs = written(docs, "stage-of-test")
        assert [tuple(r) for r in docs.collect()] == few[:1]
        assert corpus_pipeline.pack(spark, docs, tables).select("doc_id").distinct().count() == len(few[:1])

