"""Finds benchmark items inside documents by MinHash containment search.

A text's shingles are its runs of five words, lower-cased and without punctuation; a text
with fewer words has its whole sequence as its one shingle.  An item is contained in a document that has at least 80 % of the item's distinct shingles,
wherever they stand.  MinHash signatures of whole documents can't show that: a short
item changes next to nothing in a long document's minima.  So only the items have
signatures, and all shingles of a document are looked up in them.

Items are partitioned by size, and in each partition a signature holds the item's
smallest hashes, one more than the partition's largest item may miss.  A document that
contains an item therefore has at least one of them, and no match is lost.  Such
documents are then compared with the item on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.joins import broadcast_if_small
from linkrank.sources.tables import read_table

WORDS, PERCENT = 5, 80
PUNCTUATION = ".,;:!?\"'()[]{}|*#$%&<>"


def word_list(text: str | Column) -> Column:
    """Lower-cased words without punctuation; none for null."""
    blank = "\t\n\x0b\x0c\r"
    plain = F.translate(F.lower(text), blank + PUNCTUATION, " " * len(blank))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def shingle_list(words: str) -> Column:
    """Distinct runs of ``WORDS`` words; of fewer words, the whole sequence."""
    last = F.size(words) - WORDS + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.array_join(F.slice(words, i, WORDS), " "))
    return F.when(F.size(words) > 0, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def item_signatures(items: DataFrame) -> DataFrame:
    """(hash, item_id): of each item the smallest hashes that a document containing it can't all miss."""
    sized = items.select("item_id", F.transform("shingles", lambda s: F.xxhash64(s)).alias("hashes"))
    sized = sized.withColumn("size", F.size("hashes")).withColumn("partition", F.floor(F.log2("size")))
    largest = sized.groupBy("partition").agg(F.max("size").alias("largest"))
    length = F.col("largest") - F.ceil(F.col("largest") * PERCENT / 100) + 1
    minima = F.slice(F.array_sort("hashes"), F.lit(1), length.cast("int"))
    return sized.join(largest, "partition").select(F.explode(minima).alias("hash"), "item_id")


def find_contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles, containment, text_key) for every item that a document contains.

    Items with fewer than five words are found in documents that consist of the same words,
    not inside longer ones, where so few words prove nothing.  Texts without words, null
    among them, match nothing.  Items that repeat an id count as one item for each text, and the best
    match is reported.  Documents that repeat an id, or have none, are judged by their own
    texts, which ``text_key`` (xxhash64) tells apart.
    """
    items = benchmark.select("item_id", word_list("text").alias("words"))
    items = items.select("item_id", shingle_list("words").alias("shingles")).where(F.size("shingles") > 0)
    signatures = broadcast_if_small(item_signatures(items))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    texts = docs.select("doc_id", "text_key", word_list("text").alias("words"))
    first = F.when(F.size("words") > 0, F.sequence(F.lit(0), F.greatest(F.size("words") - WORDS, F.lit(0))))
    places = texts.select("doc_id", "text_key", "words", F.explode_outer(first).alias("i"))  # outer: no filter that splits texts twice
    run = F.concat_ws(" ", *(F.get("words", F.col("i") + k) for k in range(WORDS)))
    likely = places.select("doc_id", "text_key", F.xxhash64(run).alias("hash")).join(signatures, "hash")
    likely = likely.select(F.col("doc_id").alias("likely_id"), F.col("text_key").alias("likely_key"), "item_id").distinct()

    likely = likely.groupBy("likely_id", "likely_key").agg(F.collect_set("item_id").alias("item_ids"))
    found = docs.join(likely, F.col("doc_id").eqNullSafe(F.col("likely_id")) & (F.col("text_key") == F.col("likely_key")))
    found = found.select("doc_id", "text_key", "item_ids", word_list("text").alias("words"))
    found = found.select("doc_id", "text_key", shingle_list("words").alias("own"), F.explode("item_ids").alias("item_id"))
    shared = F.size(F.array_intersect("own", "shingles"))
    found = found.join(items, "item_id")
    found = found.select("doc_id", "text_key", "item_id", shared.alias("n_shared"), F.size("shingles").alias("n_shingles"))
    found = found.where(F.col("n_shared") * 100 >= F.col("n_shingles") * PERCENT)
    best = F.max(F.struct(F.col("n_shared") / F.col("n_shingles"), "n_shared", "n_shingles")).alias("best")
    best = found.groupBy("doc_id", "text_key", "item_id").agg(best)
    return best.select("doc_id", "item_id", "best.n_shared", "best.n_shingles", F.col("best.col1").alias("containment"), "text_key")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = find_contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("text_key")
