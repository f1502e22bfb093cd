"""How a link graph hangs together: groups of pages that reach each other, and what leads in and out.

All steps follow links by joins, one round for each link of the longest path that matters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph
from linkrank.session import cut_lineage, materialise


def _counted(df: DataFrame, parts: int, what: str = "true") -> tuple[DataFrame, int]:
    """``df`` materialised as it is partitioned, and how many of its rows meet the condition ``what``."""
    size = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df = cut_lineage(df.observe(size, F.count_if(F.expr(what)).alias("rows")), parts)
    return df, size.get["rows"]


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _spread(labels: DataFrame, edges: DataFrame, parts: int) -> DataFrame:
    """``id, label`` of all pages that paths from the labelled ones reach, each with the smallest label that does.

    ``labels`` lists every page of ``edges``, with a null label where it has none yet.  Edges and
    labels are partitioned by page once, so a round shuffles one offer for each page and task at most.
    """
    edges = cut_lineage(edges.repartition(parts, "src"))
    labels, fresh = _counted(labels.withColumn("fresh", F.col("label").isNotNull()).repartition(parts, "id"), parts, "fresh")
    while fresh:
        news = labels.where("fresh").select(F.col("id").alias("src"), "label")
        offers = edges.join(news.hint("shuffle_hash"), "src").groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        better = F.col("offer").isNotNull() & (F.col("label").isNull() | (F.col("offer") < F.col("label")))
        labels = labels.join(offers.hint("shuffle_hash"), "id", "left").select("id", F.least("label", "offer").alias("label"), better.alias("fresh"))
        labels, fresh = _counted(labels, parts, "fresh")
    return labels.where("label is not null").drop("fresh")


def _trim(edges: DataFrame, parts: int) -> tuple[DataFrame, int]:
    """Edges left, and their number, once pages that lead nowhere or that nothing leads to are taken away in turn.

    Taking away a page that nothing leads to leaves all others their links, so each kind is done once.
    """
    for _ in ("lead nowhere", "nothing leads to"):
        edges, left = _counted(_reversed(edges).repartition(parts, "src"), parts)
        before = None
        while left and left != before:
            entered, before = edges.select(F.col("dst").alias("src")).distinct(), left
            edges, left = _counted(edges.join(entered.hint("shuffle_hash"), "src", "left_semi"), parts)
    return edges, left


def strong_groups(edges: DataFrame, parts: int) -> DataFrame:
    """``id, root`` of pages on cycles: two have the same root if paths lead from each to the other.

    Every page takes the smallest id that reaches it; those that lead back to the page of that id
    are its group.  Links between pages of different ids can't lie on a cycle, so they fall away,
    and the rest is searched again.  Some pages on no cycle are listed too, as their own root.
    """
    found = edges.select(F.col("src").alias("id"), F.col("dst").alias("root")).limit(0)
    edges, left = _trim(edges, parts)
    while left:
        own = edges.select(F.col("src").alias("id")).distinct()
        colours = _spread(own.select("id", F.col("id").alias("label")), edges, parts)
        inner = edges.join(colours.toDF("src", "label"), "src").join(colours.toDF("dst", "label"), ["dst", "label"])
        inner = materialise(inner.select("src", "dst"))
        group = _spread(colours.select("id", F.when(F.col("id") == F.col("label"), F.col("label")).alias("label")), _reversed(inner), parts)
        found = found.unionByName(group.toDF("id", "root"))
        rest = inner.join(group.select(F.col("id").alias("src")), "src", "left_anti").join(group.select(F.col("id").alias("dst")), "dst", "left_anti")
        edges, left = _trim(rest, parts)
    return found


def page_structure(graph: LinkGraph) -> DataFrame:
    """``title, group_title, group_pages, region, trap`` of every page.

    A group is a largest set of pages that all reach each other, named by its first title; the one
    with most pages (then the first title) is the core.  ``region`` is core, in (leads to the core),
    out (the core leads to it) or apart.  ``trap`` marks groups with links that all stay inside.
    """
    edges = graph.edges.select("src", "dst").unionByName(graph.heavy_edges.select("src", "dst"))
    edges = materialise(edges.where("src <> dst"))
    pages = graph.names.join(strong_groups(edges, graph.partitions), "id", "left").select("id", "title", F.coalesce("root", "id").alias("root"))
    pages = materialise(pages.join(graph.vertices.select("id", "deg", "red"), "id"))

    root = pages.select("id", "root")
    ends = edges.join(root.toDF("src", "root"), "src").join(root.toDF("dst", "other"), "dst")
    left = ends.where("root <> other").select("root", F.lit(True).alias("left")).distinct()
    groups = pages.groupBy("root").agg(
        F.min("title").alias("group_title"), F.count(F.lit(1)).alias("group_pages"), F.sum("deg").alias("links"), F.sum("red").alias("lost")
    )
    groups = materialise(groups.join(left, "root", "left"))
    core = groups.orderBy(F.desc("group_pages"), "group_title").limit(1).select("root", F.lit(True).alias("core"))

    start = materialise(pages.join(F.broadcast(core), "root", "left").select("id", F.when(F.col("core"), F.lit(0).cast("long")).alias("label")))
    inward, outward = (_spread(start, links, graph.partitions) for links in (_reversed(edges), edges))
    marks = {"core": start.where("label is not null"), "in": inward, "out": outward}
    for name, members in marks.items():
        pages = pages.join(members.select("id", F.lit(name).alias(f"is_{name}")), "id", "left")
    trap = (F.col("links") > 0) & (F.col("lost") == 0) & F.col("left").isNull()
    region = F.coalesce("is_core", "is_in", "is_out", F.lit("apart"))
    return pages.join(groups, "root").select("title", "group_title", "group_pages", region.alias("region"), trap.alias("trap"))
