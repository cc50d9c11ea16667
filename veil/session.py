"""Spark session settings the library relies on, and where it may write.

The guard compares timestamps and rounds numbers, so the session must run with
ANSI semantics and a fixed UTC time zone. Jobs that cut lineage or keep
streaming progress write under the folder named by ``spark.checkpoint.dir``;
on a cluster that setting names shared storage, so it is read from the session
and only filled in when it is unset (as in local tests).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "veil") -> SparkSession:
    """A session with the settings the guard expects (used by tests and tools)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated name the last value counts
        .config("spark.driver.memory", "16g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="veil-checkpoints-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored for this run; a later run on changed files computes it anew."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def home_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder below the shared one in which a job finds what its earlier runs stored.

    Each ``source``, the path of a table, has its own. A table that gets further files stays the
    same one; if its files were replaced, it is another, and the job starts afresh.
    """
    mark = hashlib.sha256(f"{source}:{_oldest_file(spark, source)}".encode()).hexdigest()[:12] if source else "all"
    return os.path.join(ensure_checkpoint_dir(spark), "veil-home", name, mark)


def _hadoop_path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _oldest_file(spark: SparkSession, path: str) -> tuple[int, str, int]:
    """Time, name and size of the oldest file of a table."""
    hpath, files = _hadoop_path(spark, path)
    found = [(f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in files.listStatus(hpath)]
    return min([f for f in found if f[1][0] not in "._"], default=(0, "", 0))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever file system the path names."""
    hpath, files = _hadoop_path(spark, path)
    return files.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder lies at ``path``, not a single file."""
    hpath, files = _hadoop_path(spark, path)
    return files.getFileStatus(hpath).isDirectory()
