"""The corpus tables, and where operators keep intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblens.session import fresh_job_dir, shared_dir
from weblens.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, text, lang, source, n_chars``; one row per document."""
    return read_table(spark, tables_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, stored once in the shared folder and read back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs its running tasks only.
    """
    spark = df.sparkSession
    path = fresh_job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` with its lineage cut by a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
