"""Jobs over delta lines delivered after the base crawl (table ``crawl_deltas``).

A delta record is an adjacency line with an id, an arrival time and a
place in a delta file.  Valid records (a non-null line holding a tab) are
applied once per ``delta_id``; the merged adjacency orders all crawl lines
first and then the delta records, each by ``(file_name, line_no)``, and
each title keeps the links of its last line.  Arrival time plays no part,
so a record that arrives late can never replace a later line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.adjacency import merge_deltas, quarantine_deltas, quarantine_removals, sync_pages, valid_deltas
from linkrank.operators.report import filter_significant
from linkrank.params import RankParams
from linkrank.plans.runs import start_run
from linkrank.session import cut_lineage, run_folder
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_adjacency

PARAMS = RankParams()


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "crawl_lines"), read_table(spark, data_dir, "crawl_deltas")


def delta_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """``delta_id, file_name, line_no, line, reason`` of unparseable records."""
    _, deltas = _tables(spark, data_dir)
    return quarantine_deltas(deltas)


def merged_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, links, from_delta, line_id`` after the delta upsert."""
    lines, deltas = _tables(spark, data_dir)
    return merge_deltas(lines, deltas)


def delta_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, links, from_delta`` after the upsert.

    Writes the merged adjacency as tab-separated part files and the
    quarantined records as Parquet, in a new run folder.
    """
    lines, deltas = _tables(spark, data_dir)
    out = run_folder(spark, "delta_merge")
    quarantine_deltas(deltas).write.mode("errorifexists").parquet(f"{out}/quarantine")
    merged = cut_lineage(merge_deltas(lines, deltas))
    write_adjacency(merged, f"{out}/adjacency")
    return merged.select("title", "links", "from_delta")


def crawl_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, links, change`` after all delivered link lists and page removals.

    Writes the current adjacency, without removed pages, as tab-separated part files and the
    records that can't be applied as Parquet, in a new run folder.
    """
    lines, deltas = _tables(spark, data_dir)
    removals = read_table(spark, data_dir, "crawl_removals")
    out = run_folder(spark, "crawl_sync")
    quarantine_deltas(deltas).unionByName(quarantine_removals(removals)).write.parquet(f"{out}/quarantine")
    pages = cut_lineage(sync_pages(lines, deltas, removals))
    write_adjacency(pages.where("change != 'removed'"), f"{out}/adjacency")
    return pages


def rank_after_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, rank`` above 5/N after eight steps over the merged graph.

    N counts the crawl lines and the valid delta records.
    """
    lines, deltas = _tables(spark, data_dir)
    n = lines.count() + valid_deltas(deltas).count()
    merged = merge_deltas(lines, deltas)
    pages = cut_lineage(merged.select(F.monotonically_increasing_id().alias("id"), "title", "links"))
    run = start_run(pages, n, PARAMS, pages_have_joins=False).extend(PARAMS.iterations)
    return filter_significant(run.ranked(run.last()).select("title", "rank"), n, PARAMS)
