"""Folders in whatever store a path names: a local disk, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it lies in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, fs = hadoop_path(spark, path)
    return fs.exists(found)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    found, fs = hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(found) if s.isDirectory()) if fs.exists(found) else []


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has completed; Spark puts this mark last."""
    return exists(spark, f"{path}/_SUCCESS")
