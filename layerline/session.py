"""Working folders and session settings shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their landing areas, tables and stream checkpoints below it, so
    every executor sees the same files and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/layerline/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_name(prefix: str) -> str:
    """A unique catalog identifier, for databases that belong to one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def remove_own_folders(spark: SparkSession, folders: list[str]) -> None:
    """Deletes working folders that the calling job created in this run.

    Goes through the Hadoop file system of each path, so it works on any
    store the cluster reads. Only for folders made by ``fresh_folder`` in the
    same run, once nothing reads them any more.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    return [f.getPath().getName() for f in files.listStatus(path) if f.isDirectory()]


def move_own_folder(spark: SparkSession, source: str, target: str) -> None:
    """Moves a folder that the calling job wrote in this run to ``target``, which must not exist yet."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")
