"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is the session's ``spark.checkpoint.dir`` (or the folder given to
    ``SparkContext.setCheckpointDir``). On a cluster, jobs never fall back to
    a machine-local temporary folder, because executors on other hosts could
    not see it. Only a local-mode session, whose executors all share one
    machine, gets a fresh temporary folder when none is set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="hourcast-shared-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_folder(spark)}/hourcast/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def count_files(spark: SparkSession, path: str, ending: str, below: int | None = None) -> int:
    """How many files directly below ``path``, of fewer bytes than ``below`` if given, have names with this ending."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [status for status in fs.listStatus(hadoop_path) if status.getPath().getName().endswith(ending)]
    return sum(below is None or status.getLen() < below for status in files)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column, read from the folder names below ``path``.

    Listing one directory level is enough; no data file is opened.
    """
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(unquote(name[len(prefix):]))
    return sorted(values)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Dimension-like inputs (cities, ledgers, per-group statistics) are small
    by nature but not guaranteed to stay so, so their size is checked with one cheap
    count before they are shipped to every executor. Beyond the bound the
    frame is returned unchanged and the planner uses a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
