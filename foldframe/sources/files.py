"""Files and folders on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _located(spark, path)
    return fs.exists(where)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it does not exist."""
    fs, where = _located(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


def mark_complete(spark: SparkSession, path: str) -> None:
    """Put ``<path>.complete`` beside a folder, to say that all of it is written."""
    fs, mark = _located(spark, f"{path}.complete")
    fs.create(mark, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}.complete")


def delete(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Callers pass only what they wrote themselves in the same run."""
    fs, where = _located(spark, path)
    fs.delete(where, True)
