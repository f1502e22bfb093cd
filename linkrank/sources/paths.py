"""File-system checks through Spark's Hadoop configuration (any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder, False for a file; raises when ``path`` doesn't exist."""
    fs, hpath = _file_system(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(f"no such file or folder: {path}")
    return bool(fs.getFileStatus(hpath).isDirectory())


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise before any work when an output already exists."""
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder of intermediate results; only for one that the caller has just made."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
