"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)``; what it returns is
written as Parquet and read back as the next stage's documents.  All stages but
the last return the columns of the documents table.  The last one returns what a
trainer reads: token ids with their sequence and their place in it.

Null texts count as empty and fall to the quality rules, like all texts of a few
words.  Rows that repeat with one ``doc_id`` are one document and stay or go together.
Extra columns pass through unread.  An empty table gives empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.llm.near_duplicates import keep_one_per_group
from weblens.llm.packing import packed_documents
from weblens.llm.quality_cascade import keep_good
from weblens.llm.secret_scan import mask_secrets
from weblens.llm.tables import documents, written
from weblens.llm.toxicity import scoring, train
from weblens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity below one half, by a model of the labelled ones among them."""
    score = scoring(train(docs, read_table(spark, tables_dir, "labels")))
    return docs.where(score("text") < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens, cut into pieces with their places in sequences of 2048 tokens."""
    return packed_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
