"""Spark session settings and shared-storage helpers.

The catalog jobs are built for large clusters, so the session settings here are
the ones that matter at scale: adaptive query execution (runtime coalescing,
skew-join splitting and broadcast conversion), UTC session time and ANSI SQL.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows above which a lookup side is never broadcast, whatever its byte size.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str | None = None, app_name: str = "vulnspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the settings the catalog jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session with no
    setting gets a fresh folder of its own; a cluster without the setting is an
    error, because a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="vulnspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared root for one job's outputs."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder once and read it back.

    Later steps then read a table instead of repeating the work, and a lost
    executor costs no more than the step that was running.
    """
    path = f"{shared_root(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RewrittenTable:
    """A working table that a loop replaces round by round; only its newest version stays on disk.

    Each version may read the one before it, which is removed once its successor
    is complete.  A lost executor then costs one round at most.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_output_dir(spark, label)
        self._version = 0

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version, remove the last one and return what was written."""
        self._version += 1
        path = f"{self._folder}/{self._version}"
        df.write.parquet(path)
        old = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._version - 1}")
        old.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        return self._spark.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, rows_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a known upper bound on its rows is small."""
    return F.broadcast(df) if rows_bound <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the input is.  A side that fails the check is joined by the planner's
    usual shuffle join, which adaptive execution may still turn into a
    broadcast once it knows the real size.
    """
    size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan over the cluster when it plans into fewer tasks than cores.

    A landing stored in a few large row groups would otherwise parse all its
    documents in a handful of tasks.  A scan that already has enough
    partitions (the usual case for a large corpus) is left untouched, so no
    shuffle is added there.  Hashing on ``keys`` keeps the spread
    deterministic without the local sort a round-robin spread needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly below ``path`` (empty when it does not exist)."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isFile())


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent Spark actions as concurrent jobs; return their results in order.

    Small jobs are bound by scheduling latency rather than by data, so
    submitting independent writes together lets them share the executors.
    The first failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
