"""Shortest paths over a prepared :class:`LinkGraph`, by breadth-first search.

Only the pages reached last take part in a round: their edges are looked up where they
lie (the graph is partitioned by source), and the pages found for the first time form
the next round.  So every edge is followed once, whatever the length of the paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph
from linkrank.session import cut_lineage, run_folder

# After this many rounds the reached pages are written as one table, which keeps plans short.
MERGE_EVERY = 12
REACHED = "id long, title string, depth int, via string"


def _next_pages(graph: LinkGraph, frontier: DataFrame) -> DataFrame:
    """``id, via``: every page linked from the frontier, with the first title that links to it."""
    sources = frontier.select(F.col("id").alias("src"), F.col("title").alias("via"))
    links = sources.hint("shuffle_hash").join(graph.edges, "src").select("dst", "via")
    # Sources with very many links are fewer than the partitions, and so are their titles.
    heavy = sources.join(F.broadcast(graph.heavy_ids.select(F.col("id").alias("src"))), "src")
    links = links.unionByName(graph.heavy_edges.join(F.broadcast(heavy), "src").select("dst", "via"))
    return links.groupBy(F.col("dst").alias("id")).agg(F.min("via").alias("via"))


def click_depths(graph: LinkGraph, start: str) -> DataFrame:
    """``title, depth, via`` of every page: fewest links from the page ``start``, and the page before it.

    ``via`` is the first title in binary order if several pages qualify.  Both are null for
    pages that no path reaches, which are all pages if ``start`` is none; ``via`` is null for ``start``.
    """
    spark, folder = graph.names.sparkSession, run_folder(graph.names.sparkSession, "click-depths")
    first = graph.names.where(F.col("title") == start)
    frontier = cut_lineage(first.select("id", "title", F.lit(0).alias("depth"), F.lit(None).cast("string").alias("via")))
    reached, recent, depth = spark.createDataFrame([], REACHED), [frontier], 0
    while True:
        depth += 1
        found = _next_pages(graph, frontier).join(reached.select("id"), "id", "left_anti")
        for level in recent:
            found = found.join(level.select("id"), "id", "left_anti")
        size = Observation(f"reached-{uuid.uuid4().hex[:8]}")
        new = found.join(graph.names, "id").select("id", "title", F.lit(depth).alias("depth"), "via")
        frontier = cut_lineage(new.observe(size, F.count(F.lit(1)).alias("pages")))
        if not size.get["pages"]:
            break
        recent.append(frontier)
        if len(recent) == MERGE_EVERY:
            path = f"{folder}/reached-{depth}"
            _union(reached, recent).write.parquet(path)
            reached = cut_lineage(spark.read.parquet(path).repartition(graph.partitions, "id"))
            frontier, recent = reached.where(F.col("depth") == depth), []
    return graph.names.join(_union(reached, recent).drop("title"), "id", "left").select("title", "depth", "via")


def _union(table: DataFrame, more: list[DataFrame]) -> DataFrame:
    for other in more:
        table = table.unionByName(other)
    return table
