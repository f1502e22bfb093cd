"""Preparing a link graph for repeated rank steps.

The rank loop touches the link entries once per step, so the graph is
prepared once and persisted in the form each step needs:

* ``names``    - ``id, title``: one row per page, hash-partitioned by ``id``.
* ``vertices`` - ``id, deg, red, rows``: out-degree (all link entries,
  counting repeats, self-links and links to non-pages), entries to
  non-pages, and the number of distinct resolved targets; partitioned
  like ``names``.
* ``lists``    - ``src, deg, targets, mults``: the distinct resolved targets of each
  source with their multiplicities, one row per source, hash-partitioned by
  ``src`` with the same partition count.  Entries to non-pages are
  dropped here, once, since their votes are always lost.
* ``edges``    - ``src, dst, mult, deg``: the same, one row per (source, target) pair.

Titles are resolved to 64-bit ids once, so each step shuffles only
``(long, double)`` pairs.  Sources with more distinct targets than an
average partition holds are "heavy": their edges are spread evenly over all
partitions instead of sitting in one, and their ranks (fewer rows than there
are partitions, so a proven bound) are broadcast to those edges in each step.
A graph without heavy sources runs the same plan over
empty tables.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import cut_lineage, partitioned_checkpoint, partitions as default_partitions


@dataclass
class LinkGraph:
    """A link graph prepared for rank steps (see the module docstring)."""

    n: int
    names: DataFrame
    vertices: DataFrame
    lists: DataFrame
    heavy_edges: DataFrame
    heavy_ids: DataFrame
    partitions: int

    @property
    def edges(self) -> DataFrame:
        return each_target(self.lists).select("src", "dst", "mult", "deg")


def each_target(lists: DataFrame) -> DataFrame:
    """One row per target of each list, with ``dst`` and ``mult`` in place of the lists."""
    rest = [c for c in lists.columns if c not in ("targets", "mults")]
    rows = lists.select(*rest, "mults", F.posexplode("targets").alias("at", "dst"))
    return rows.select(*rest, "dst", F.get("mults", F.col("at")).alias("mult"))


def entries_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """``src, dst`` link entries of an ``id, links`` adjacency, one per entry."""
    return adjacency.select(F.col("id").alias("src"), F.explode("links").alias("dst"))


def build_graph(
    pages: DataFrame,
    entries: DataFrame,
    n: int,
    partitions: int | None = None,
    pages_partitioned: bool = False,
) -> LinkGraph:
    """Prepare ``pages`` (``id, title``, titles distinct) and ``entries``.

    ``entries`` holds ``src, dst``: the source page id and the target title
    of every link entry, repeats included.  ``n`` is the divisor N.  With
    ``pages_partitioned`` the pages are already materialised and
    hash-partitioned by ``id`` into ``partitions`` parts.
    """
    spark = pages.sparkSession
    p = default_partitions(spark, partitions, pages=n)

    names = pages.select("id", "title")
    if not pages_partitioned:
        names = partitioned_checkpoint(names, "id", p)

    # Collapse repeated (source, target) entries, then resolve targets.  Entries
    # exploded from a page table partitioned by id need no exchange here.
    pairs = entries.groupBy("src", F.col("dst").alias("dst_title")).agg(F.count(F.lit(1)).alias("mult"))
    lookup = names.select(F.col("title").alias("dst_title"), F.col("id").alias("dst"))
    resolved = pairs.join(lookup.hint("shuffle_hash"), "dst_title", "left").select("src", "dst", "mult")
    # Materialise with adaptive execution on, so a hub target that holds a
    # large share of all entries is split by the skew-join handling; the
    # lineage cut below only repartitions and aggregates this result.
    resolved = resolved.persist(StorageLevel.MEMORY_AND_DISK)
    resolved.count()

    # The edges are counted while the lists are written, so finding the
    # average partition costs no extra job.
    sizes = Observation(f"edge-rows-{uuid.uuid4().hex[:8]}")
    found = F.col("dst").isNotNull()
    lists = cut_lineage(
        resolved.repartition(p, "src")
        .groupBy("src")
        .agg(
            F.sum("mult").alias("deg"),
            F.sum(F.when(found, F.lit(0)).otherwise(F.col("mult"))).alias("red"),
            F.count("dst").alias("rows"),
            F.collect_list("dst").alias("targets"),
            F.collect_list(F.when(found, F.col("mult"))).alias("mults"),
        )
        .observe(sizes, F.sum("rows").alias("total")),
        p,
    )
    resolved.unpersist()
    zero = F.lit(0).cast("bigint")
    per_src = lists.select("src", "deg", "red", "rows")
    vertices = cut_lineage(
        names.select("id")
        .join(per_src.hint("shuffle_hash"), F.col("id") == F.col("src"), "left")
        .select("id", *[F.coalesce(c, zero).alias(c) for c in ("deg", "red", "rows")]),
        p,
    )

    average = math.ceil((sizes.get.get("total") or 0) / p)
    heavy = F.col("rows") > F.lit(average)
    columns = ["src", "deg", "targets", "mults"]
    heavy_ids = cut_lineage(vertices.where(heavy).select("id", "deg").coalesce(1))
    heavy_edges = each_target(lists.where(heavy).select(*columns)).select("src", "dst", "mult", "deg")
    heavy_edges = cut_lineage(heavy_edges.repartition(p, "src", "dst"))
    lists = lists.where(~heavy & (F.col("rows") > 0)).select(*columns)
    return LinkGraph(n, names, vertices, lists, heavy_edges, heavy_ids, p)
