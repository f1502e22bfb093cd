"""Named Parquet tables in a data folder, read as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.sources.paths import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream of files.

    ``path`` is a folder that receives new Parquet files over time, or a
    single Parquet file, which is streamed through its folder with a file
    name filter.  The path's own file system tells which it is, so any URI
    works.  The schema is taken from the files already present.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")
