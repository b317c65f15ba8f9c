"""Folder checks through the session's Hadoop file system (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Immediate subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True once Spark's commit protocol has finished writing ``folder``.

    The ``_SUCCESS`` marker is written only after every file of the job has
    been moved into place.
    """
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, path: str, name: str) -> None:
    """Give a folder its final name; fails if that is taken."""
    fs, p = _fs_path(spark, path)
    target = _fs_path(spark, name)[1]
    if fs.exists(target) or not fs.rename(p, target):
        raise FileExistsError(f"{path} can't be renamed to {name}")
