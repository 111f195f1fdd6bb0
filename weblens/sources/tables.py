"""The collector's log tables, read from a folder of Parquet tables.

``access_lines`` holds one row per delivered log line, ``log_files`` lists the
delivered files and ``month_names`` maps month abbreviations to numbers.  Only
the columns a job uses are read: Spark prunes the rest at the Parquet scan.

A folder without any Parquet table is taken as a folder of raw log files,
gzip or plain, in any sub-folders: the same three tables are then read from the
files themselves and from the English month names.  A folder with other Parquet
tables but no ``access_lines.parquet`` is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.session import any_path_exists, path_exists
from weblens.sources.text import read_log_lines

ACCESS_LINES = "access_lines"
LOG_FILES = "log_files"
MONTH_NAMES = "month_names"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_NUMBERS = {name: number for number, name in enumerate(MONTHS, 1)}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def holds_raw_files(spark: SparkSession, tables_dir: str) -> bool:
    if path_exists(spark, table_path(tables_dir, ACCESS_LINES)):
        return False
    if any_path_exists(spark, f"{tables_dir.rstrip('/')}/*.parquet"):
        raise FileNotFoundError(f"{tables_dir} holds Parquet tables, but no {ACCESS_LINES}.parquet")
    return True


def access_lines(spark: SparkSession, tables_dir: str, *, numbered: bool = True) -> DataFrame:
    """``line_id, log_file, line_no, received_at, value``; one row per delivered line.

    Without ``numbered``, lines of raw files have no ``line_no``, which saves a read.
    """
    if holds_raw_files(spark, tables_dir):
        return read_log_lines(spark, tables_dir, numbered=numbered)
    return read_table(spark, tables_dir, ACCESS_LINES)


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, server, codec, n_bytes, delivered_at``; one row per listed file."""
    if holds_raw_files(spark, tables_dir):
        path = F.col("_metadata.file_path")
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir).select(
            path.alias("file_name"), F.element_at(F.split(path, "/"), -2).alias("server"),
            F.when(path.endswith(".gz"), "gzip").otherwise("none").alias("codec"),
            F.col("length").alias("n_bytes"), F.col("modificationTime").alias("delivered_at"),
        )
    return read_table(spark, tables_dir, LOG_FILES)


def month_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``abbr, month``; the month lookup used to read log times."""
    if holds_raw_files(spark, tables_dir):
        return spark.createDataFrame(list(MONTH_NUMBERS.items()), "abbr STRING, month INT")
    return read_table(spark, tables_dir, MONTH_NAMES)
