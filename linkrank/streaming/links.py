"""Running in-link counts while link rows stream in.

Re-delivered rows are identical copies with the same ``link_id``.  The
stream drops repeats with Spark's streaming dedupe (its state holds the
ids seen so far).  In-link totals drop known (target, source) pairs in the same
way and are kept in a streaming aggregation: each micro-batch emits the new
totals of the keys it changed, and they replace the old ones in a keyed table.
Hours, targets and sources have nearly as many combinations as there are links, so
they lie in a keyed table instead, from which the hourly counts of the buckets that
a micro-batch changed are made anew.  Late rows count in their own hour; no
watermark drops them, so results do not depend on batch sizes, arrival
order or restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import stateful_session
from linkrank.sources.paths import path_exists, remove_made
from linkrank.sources.tables import stream_table
from linkrank.streaming.tables import BUCKET, KeyedTable

TOTALS_SCHEMA = "dst_title string, entries bigint, sources bigint, first_seen timestamp, last_seen timestamp"
HOURLY_KEYS = ["window_start", "dst_title"]
SOURCES_SCHEMA = "window_start timestamp, dst_title string, src_page_id bigint, entries bigint"
HOURLY_SCHEMA = "window_start timestamp, dst_title string, entries bigint, sources bigint"
# Buckets of a table of counts.
BUCKETS = 64


def _newest(keys: list[str], schema: str) -> Callable[[DataFrame], DataFrame]:
    """Per key, the row with the most entries: counts only grow, so it is the newest."""
    values = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]
    columns = [*keys, *(F.col(f"v.{c}").alias(c) for c in values)]
    return lambda rows: rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias("v")).select(*columns)


def totals_table(folder: str, buckets: int = BUCKETS) -> KeyedTable:
    return KeyedTable(f"{folder}/totals", ["dst_title"], TOTALS_SCHEMA, buckets, _newest(["dst_title"], TOTALS_SCHEMA))


def hourly_table(folder: str, buckets: int = BUCKETS) -> KeyedTable:
    return KeyedTable(f"{folder}/totals", HOURLY_KEYS, HOURLY_SCHEMA, buckets, _newest(HOURLY_KEYS, HOURLY_SCHEMA))


def hourly_sources_table(folder: str, buckets: int = BUCKETS) -> KeyedTable:
    """The entries of each source by hour and target, in the same buckets as the counts made from them."""
    return KeyedTable(f"{folder}/sources", HOURLY_KEYS, SOURCES_SCHEMA, buckets, add_entries)


def _counted(links: DataFrame, keys: list[str]) -> DataFrame:
    """Union of per-entry and per-source increments for ``keys``."""
    entries = links.dropDuplicates(["link_id"]).select(
        *keys, F.lit(1).alias("e"), F.lit(0).alias("s"), "seen_at"
    )
    sources = links.dropDuplicates([*keys, "src_page_id"]).select(
        *keys, F.lit(0).alias("e"), F.lit(1).alias("s"), F.lit(None).cast("timestamp").alias("seen_at")
    )
    return entries.unionByName(sources)


def inlink_totals(links: DataFrame) -> DataFrame:
    """``dst_title, entries, sources, first_seen, last_seen`` (stream or batch)."""
    return _counted(links, ["dst_title"]).groupBy("dst_title").agg(
        F.sum("e").cast("bigint").alias("entries"),
        F.sum("s").cast("bigint").alias("sources"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    )


def hourly_entries(links: DataFrame) -> DataFrame:
    """``window_start, dst_title, src_page_id, entries``: 0 for each row, and 1 for each new link (stream or batch).

    A row counts in its own hour however late it arrives, so the state keeps every seen id.
    """
    keys = [F.date_trunc("hour", "seen_at").alias("window_start"), "dst_title", F.col("src_page_id").cast("bigint").alias("src_page_id")]
    new = links.dropDuplicates(["link_id"]).select(*keys, F.lit(1).cast("bigint").alias("entries"))
    return new.unionByName(links.select(*keys, F.lit(0).cast("bigint").alias("entries")))


def add_entries(rows: DataFrame) -> DataFrame:
    """One row for each hour, target and source, with the sum of its entries."""
    return rows.groupBy(*HOURLY_KEYS, "src_page_id").agg(F.sum("entries").alias("entries"))


def count_sources(rows: DataFrame, *keys: str) -> DataFrame:
    """Entries and sources of each hour and target, from one row for each source."""
    return rows.groupBy(*HOURLY_KEYS, *keys).agg(F.sum("entries").alias("entries"), F.count("*").alias("sources"))


def hourly_counts(links: DataFrame) -> DataFrame:
    """``window_start, dst_title, entries, sources`` per hour of recording."""
    return count_sources(add_entries(hourly_entries(links)))


def merge_hourly(folder: str) -> Callable[[DataFrame, int], None]:
    """Adds each micro-batch to the tables in ``folder`` once, also where it is replayed after a stop.

    The staged buckets of a batch stay until the next one is merged; only then is it sure
    that the batch won't come again.
    """
    sources, totals = hourly_sources_table(folder), hourly_table(folder)
    made: list[int] = []

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = not path_exists(spark, sources.staged(batch_id))
        rows = add_entries(batch).persist()
        if not new:  # nothing else reads a staged batch again, but the stream has to save its state
            rows.count()
        staged = sources.stage(rows, batch_id)
        rows.unpersist()
        sources.publish(spark, batch_id)
        totals.replace(count_sources(staged, BUCKET))
        while made and made[0] < batch_id:
            remove_made(spark, sources.staged(made.pop(0)))
        if new:
            made.append(batch_id)

    return each


def merge_totals(folder: str) -> Callable[[DataFrame, int], None]:
    """Puts the new totals of each micro-batch into the table in ``folder``."""
    table = totals_table(folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if path_exists(batch.sparkSession, table.staged(batch_id)):
            batch.count()  # saves the stream's state where the batch was staged before a stop
        table.upsert(batch, batch_id)
        batch.unpersist()

    return each


def _start(rows: DataFrame, each: Callable[[DataFrame, int], None], folder: str, available_now: bool):
    writer = rows.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_inlink_totals(
    spark: SparkSession, links_path: str, folder: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the running in-link totals stream over the link files at ``links_path``."""
    counts = inlink_totals(stream_table(stateful_session(spark), links_path, max_files_per_trigger))
    return _start(counts, merge_totals(folder), folder, available_now)


def start_hourly_counts(
    spark: SparkSession, links_path: str, folder: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the per-hour link count stream over the link files at ``links_path``."""
    rows = hourly_entries(stream_table(stateful_session(spark), links_path, max_files_per_trigger))
    return _start(rows, merge_hourly(folder), folder, available_now)


def current_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals_table(folder).read(spark).drop(BUCKET)


def current_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_table(folder).read(spark).drop(BUCKET)
