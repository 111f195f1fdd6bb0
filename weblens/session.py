"""Session-level helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The driver tracks one block per map task and shuffle partition; beyond some ten
# thousand partitions that costs more than smaller partitions save.
MAX_SHUFFLE_PARTITIONS = 20_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write checkpoints, ledgers and output tables below it, because every
    executor can reach it and it outlives any one executor.  When the setting
    is missing in a local session (tests, a laptop) a private folder is made
    and registered; on a cluster a missing setting is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if current:
        return _as_path(current)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="weblens-")
    sc.setCheckpointDir(local)
    return _as_path(sc.getCheckpointDir() or local)


def _as_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") and not uri.startswith("file://") else uri


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output below the shared folder."""
    return "/".join([shared_dir(spark).rstrip("/"), "weblens", *parts])


def fresh_job_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return job_dir(spark, name, uuid.uuid4().hex)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder and read back, for jobs that use them several times."""
    path = fresh_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_dir(spark: SparkSession, *parts: str) -> str:
    """A folder that is the same in every session with the same ``spark.checkpoint.dir``.

    Spark adds a folder of its own per application to that setting; tables that
    later sessions replace or resume lie beside those.
    """
    configured = shared_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return "/".join([configured, "weblens-tables", *parts])


def new_version(output: str) -> str:
    """A new folder below ``output`` for one whole write of a table; earlier ones stay readable."""
    return f"{output.rstrip('/')}/version={time.time_ns()}"


def finish_version(spark: SparkSession, version: str) -> None:
    """Mark a version made of several tables as finished, once all of them are written."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version}/_SUCCESS")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def newest_version(spark: SparkSession, output: str) -> str | None:
    """The folder of the last finished write below ``output``."""
    versions = finished_parts(spark, output, "version")
    return versions[max(versions)] if versions else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system that owns it.

    A path without a scheme resolves against the cluster's default file
    system, exactly as Spark's readers and writers resolve it.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def any_path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether anything fits a pattern such as ``/logs/*.parquet``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hpath))


def finished_parts(spark: SparkSession, path: str, key: str) -> dict[int, str]:
    """The folders ``<path>/<key>=N`` whose write has finished, by ``N``; those of a stopped write are left out."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/{key}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [status.getPath().getParent() for status in found or []]
    return {int(folder.getName().split("=")[1]): folder.toString() for folder in folders}


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size in bytes of the files under ``path``, from the file system's listing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def scale_settings(total_input_bytes: int, total_cores: int) -> dict[str, str]:
    """Session settings sized for an input of ``total_input_bytes`` on ``total_cores`` cores.

    * Input splits of 256 MiB and shuffle partitions of roughly 256 MiB of
      input each (20,000 at most, but at least twice the cores), which adaptive execution then
      coalesces or splits at run time from the real shuffle sizes.
    * Skewed join partitions are split, and a few output files may stay open
      per task so partitioned writes (clean and quarantined rows) need no sort.
    * Streaming state lives in RocksDB, off the JVM heap, because exact
      distinct counts keep one entry per (date, host).
    """
    split = 256 * 1024 * 1024
    partitions = max(2 * total_cores, min(MAX_SHUFFLE_PARTITIONS, -(-total_input_bytes // split)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.maxConcurrentOutputFileWriters": "4",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply_scale_settings(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    """Size the session for the tables under ``tables_dir`` and return what was set.

    Settings that cannot change in a running session are skipped.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes(spark, tables_dir), cores)
    applied = {}
    for key, value in settings.items():
        try:
            spark.conf.set(key, value)
            applied[key] = value
        except AnalysisException:  # a setting that can't change in a running session
            continue
    return applied
