"""Turns the ``documents`` table into token files for training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, documents that
contain benchmark items go, sources are mixed to flatter weights, and what is left is
tokenised.  Each stage takes (spark, docs, sf_dir) and works on all that the one before
it kept; all but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.decontamination import find_contained_items
from linkrank.llm.joins import broadcast_if_small
from linkrank.llm.mixing import mix_sources
from linkrank.llm.near_duplicates import near_duplicate_groups
from linkrank.llm.token_files import tokenize_documents
from linkrank.llm.toxicity import THRESHOLD, fit_toxicity, not_held_out, score_toxicity
from linkrank.session import run_folder
from linkrank.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold.

    The classifier learns from the labels of the original documents, whatever is left of them.
    """
    machine = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels").where(not_held_out()))
    return score_toxicity(docs, machine).where(F.col("toxicity") < THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: that with the smallest id; of rows that repeat id and text, one."""
    groups = near_duplicate_groups(docs).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kept")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    gone = broadcast_if_small(groups.where("not kept").select("_id", "_key").distinct())
    twice = broadcast_if_small(groups.where("kept").groupBy("_id", "_key").count().where("count > 1"))
    left = docs.join(gone, same, "left_anti")
    once = left.join(twice, same, "left_anti")
    return once.unionByName(left.join(twice, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_contained_items(docs, read_table(spark, sf_dir, "benchmark"))
    found = broadcast_if_small(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(found, same, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of smaller sources up to twice as often as those of the largest."""
    return mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, listed by document."""
    return tokenize_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
