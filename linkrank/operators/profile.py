"""Structural profiles of an adjacency: red links, missing titles, hubs.

All functions take an adjacency ``title, links`` (one row per page) or its
link entries ``src, dst`` (one row per entry) and compare titles exactly.
Target-keyed steps pre-aggregate before any shuffle, so a hub that
receives a large share of all links sends one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_entries(adjacency: DataFrame) -> DataFrame:
    """``src, dst``: one row per link entry, repeats included."""
    return adjacency.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def page_titles(adjacency: DataFrame) -> DataFrame:
    return adjacency.select(F.col("title").alias("dst"))


def red_entries(adjacency: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """Entries whose target is no page title."""
    entries = link_entries(adjacency) if entries is None else entries
    return entries.join(page_titles(adjacency), "dst", "left_anti")


def red_links(adjacency: DataFrame) -> DataFrame:
    """``src, dst, entries`` per (page, missing target) pair, repeats counted.

    The join comes last, so that Spark can split the partition of a hot target.
    """
    pairs = link_entries(adjacency).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("entries"))
    return pairs.join(page_titles(adjacency), "dst", "left_anti").select("src", "dst", "entries")


def wanted_titles(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """``dst, entries, sources`` per target title that no page carries.

    ``pages`` holds the page titles in column ``dst``.  Only one row per target
    reaches the join, however many links it has.
    """
    per_pair = entries.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    per_target = per_pair.groupBy("dst").agg(
        F.sum("n").cast("bigint").alias("entries"), F.count(F.lit(1)).alias("sources")
    )
    return per_target.join(pages.hint("shuffle_hash"), "dst", "left_anti")


def wanted_pages(adjacency: DataFrame) -> DataFrame:
    """``dst, entries, sources`` for crawl titles that are linked but have no line."""
    return wanted_titles(link_entries(adjacency), page_titles(adjacency))


def dangling_pages(adjacency: DataFrame) -> DataFrame:
    """``title`` of pages without links."""
    return adjacency.where(F.size("links") == F.lit(0)).select("title")


def linked_titles(entries: DataFrame) -> DataFrame:
    """Distinct target titles (``dst``); duplicates collapse map-side."""
    return entries.select("dst").distinct()


def pages_without_inlinks(adjacency: DataFrame) -> DataFrame:
    """``title`` of pages that no entry of any page's links targets."""
    targets = linked_titles(link_entries(adjacency)).select(F.col("dst").alias("title"))
    return adjacency.select("title").join(targets, "title", "left_anti")


def one_row(values: dict[str, DataFrame]) -> DataFrame:
    """Combine one-row, one-column aggregates into one row, in key order.

    Each aggregate becomes a ``(name, value)`` row; a final grouping-free
    aggregation turns the rows into columns.  This avoids cross joins and
    keeps everything inside Spark.
    """
    parts = [df.select(F.lit(k).alias("k"), F.col(df.columns[0]).cast("bigint").alias("v")) for k, df in values.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.agg(
        *[F.coalesce(F.max(F.when(F.col("k") == F.lit(k), F.col("v"))), F.lit(0)).cast("bigint").alias(k) for k in values]
    )


def graph_profile(n: DataFrame, adjacency: DataFrame) -> DataFrame:
    """One row: n, pages, link_entries, red, self and repeated entries,
    dangling pages and pages without in-links."""
    entries = link_entries(adjacency)
    pair_counts = entries.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c"))
    flagged = pair_counts.join(
        page_titles(adjacency).withColumn("is_page", F.lit(True)), "dst", "left"
    )
    entry_stats = flagged.agg(
        F.sum("c").alias("link_entries"),
        F.sum(F.when(F.col("is_page").isNull(), F.col("c")).otherwise(F.lit(0))).alias("red_entries"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("c")).otherwise(F.lit(0))).alias("self_entries"),
        F.sum(F.col("c") - F.lit(1)).alias("repeat_entries"),
    )
    page_stats = adjacency.agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.size("links") == 0, 1).otherwise(0)).alias("dangling_pages"),
    )
    no_inlinks = pages_without_inlinks(adjacency).agg(F.count(F.lit(1)).alias("no_inlink_pages"))
    return one_row(
        {
            "n": n,
            "pages": page_stats.select("pages"),
            "link_entries": entry_stats.select("link_entries"),
            "red_entries": entry_stats.select("red_entries"),
            "self_entries": entry_stats.select("self_entries"),
            "repeat_entries": entry_stats.select("repeat_entries"),
            "dangling_pages": page_stats.select("dangling_pages"),
            "no_inlink_pages": no_inlinks,
        }
    )


def line_audit(lines: DataFrame) -> DataFrame:
    """Per file: counts of the line shapes that change parsing or ranking.

    ``superseded_lines`` counts lines whose title appears again later in
    file order, in any file.
    """
    tab = "\t"
    line = F.col("line")
    trimmed = F.rtrim(line, F.lit(tab))
    tabs = F.size(F.split(line, tab, -1)) - F.lit(1)
    shaped = lines.select(
        "file_name",
        "line_no",
        F.substring_index(line, tab, 1).alias("title"),
        (F.instr(line, tab) == 0).alias("no_tab"),
        (F.endswith(line, F.lit(tab)) & (tabs >= 2)).alias("trailing_tab"),
        (F.instr(trimmed, tab + tab) > 0).alias("empty_field"),
        F.startswith(line, F.lit(tab)).alias("empty_title"),
    )
    last = shaped.groupBy("title").agg(F.max(F.struct("file_name", "line_no")).alias("last"))
    flagged = shaped.join(last, "title").withColumn(
        "superseded", F.struct("file_name", "line_no") < F.col("last")
    )

    def count_if(c: str) -> F.Column:
        return F.sum(F.when(F.col(c), 1).otherwise(0)).cast("bigint")

    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if("no_tab").alias("no_tab_lines"),
        count_if("trailing_tab").alias("trailing_tab_lines"),
        count_if("empty_field").alias("empty_field_lines"),
        count_if("empty_title").alias("empty_title_lines"),
        count_if("superseded").alias("superseded_lines"),
    )
