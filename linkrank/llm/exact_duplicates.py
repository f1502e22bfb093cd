"""Exact duplicates, found by a stream that remembers every text it has seen.

The stream reads a Parquet table as its files arrive.  Its state, kept on disk by
Spark's RocksDB store and never expired, holds for each SHA-256 digest how many rows
had it and which of them stays: the one with the largest doc_id, and among rows that
share an id the one that is stored last.  Besides the id the state keeps the row's
place in the files, so that its text can be read again.  Rows whose digest was seen
before are then compared with that text byte by byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import run_folder, stateful_session
from linkrank.sources.tables import stream_table, table_path


def with_digest(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty), its digest, and the row's id and place as ``row``."""
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *place)
    row = F.struct("doc_id", "file", "row_index").alias("row")
    return docs.select("doc_id", "text", F.sha2("text", 256).alias("digest"), row)


def update_seen(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Run the stream over what has arrived at ``path``; returns the digests with their count and the row that stays.

    ``folder`` holds the stream's progress, state and results.  A later call with the
    same folder reads only files that are new since.
    """
    seen = with_digest(stream_table(stateful_session(spark), path)).groupBy("digest").agg(F.count("*").alias("n"), F.max("row").alias("keep"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/seen/batch={number}")

    query = (
        seen.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True)
    )
    query.foreachBatch(save).start().awaitTermination()
    batches = spark.read.schema("digest string, n long, keep struct<doc_id:long,file:string,row_index:long>, batch long")
    latest = batches.parquet(f"{folder}/seen").groupBy("digest").agg(F.max_by(F.struct("n", "keep"), "batch").alias("last"))
    return latest.select("digest", "last.n", "last.keep")


def find_exact_duplicates(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """One row per row of the table at ``path``: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; null counts as empty.  One row of each group
    stays, also where rows repeat an id; a null id is the smallest.
    """
    folder = folder or run_folder(spark, "exact-duplicates")
    seen = update_seen(spark, path, folder)
    docs = with_digest(spark.read.parquet(path))
    again = seen.where("n > 1")
    kept_text = docs.select("row", F.col("text").alias("kept_text"))
    again = again.join(kept_text, again["keep"] == kept_text["row"]).drop("row")
    compared = docs.join(again, "digest", "left").select(
        "doc_id", "digest", "row", F.coalesce("n", F.lit(1)).alias("n"), F.coalesce("keep", "row").alias("keep"),
        F.coalesce(F.col("text") == F.col("kept_text"), F.lit(True)).alias("same"),
    )
    path = f"{folder}/compared-{uuid.uuid4().hex[:12]}"
    compared.write.parquet(path)
    compared = spark.read.parquet(path)
    clashes = compared.where("not same").select("digest").distinct()
    if not clashes.isEmpty():
        # Different texts with one digest: these are grouped by the texts themselves.
        texts = docs.join(clashes, "digest", "left_semi")
        groups = texts.groupBy("text").agg(F.count("*").alias("n"), F.max("row").alias("keep"))
        apart = texts.join(groups, "text").withColumn("same", F.lit(True)).select(*compared.columns)
        compared = compared.join(clashes, "digest", "left_anti").unionByName(apart)
    return compared.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all rows of ``documents``."""
    return find_exact_duplicates(spark, table_path(data_dir, "documents"))
