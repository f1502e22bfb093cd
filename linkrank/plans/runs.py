"""Ranking runs shared by the crawl, state, site and delta jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.adjacency import dedupe_pages, parse_adjacency
from linkrank.operators.graph import LinkGraph, build_graph, entries_from_adjacency
from linkrank.operators.rank import initial_state, run_steps, titled
from linkrank.params import RankParams
from linkrank.session import cut_lineage, partitioned_checkpoint, partitions as default_partitions
from linkrank.session import partitions_fixed, partitions_for_entries


@dataclass
class RankRun:
    """A finished or partial run: the graph and its states by iteration."""

    graph: LinkGraph
    params: RankParams
    states: dict[int, DataFrame] = field(default_factory=dict)
    pages: DataFrame | None = None  # id, title, links (partitioned by id)

    @property
    def n(self) -> int:
        return self.graph.n

    def ranked(self, k: int) -> DataFrame:
        """``id, title, rank`` after iteration ``k``."""
        return titled(self.graph, self.states[k])

    def last(self) -> int:
        return max(self.states)

    def extend(
        self,
        steps: int,
        on_state: Callable[[int, DataFrame], None] | None = None,
        save_in_background: bool = True,
    ) -> "RankRun":
        """Run ``steps`` more steps from the last state.

        ``on_state(k, state)`` runs once iteration ``k`` is recorded, so it
        can use :meth:`ranked` and :meth:`with_links` for ``k``.  It only
        reads the materialised state of ``k``, so by default it runs as a
        concurrent Spark job while the next step computes; all of them have
        finished, and any error is raised, when this method returns.
        """
        pool = ThreadPoolExecutor(max_workers=2) if on_state and save_in_background else None
        pending = []

        def record(k: int, state: DataFrame) -> None:
            self.states[k] = state
            if on_state is None:
                return
            if pool is None:
                on_state(k, state)
            else:
                pending.append(pool.submit(on_state, k, state))

        try:
            k = self.last()
            run_steps(self.graph, self.states[k], steps, self.params, first=k + 1, on_state=record)
        finally:
            if pool is not None:
                pool.shutdown(wait=True)
        for job in pending:
            job.result()
        return self

    def with_links(self, k: int) -> DataFrame:
        """``title, rank, links`` after iteration ``k`` (co-partitioned join)."""
        return self.states[k].join(self.pages, "id").select("title", "rank", "links")


def page_table(
    adjacency: DataFrame, graph_partitions: int, adaptive_first: bool = True, resize: bool = False
) -> tuple[DataFrame, int]:
    """``id, title, links`` partitioned by ``id``, materialised once.

    Returns the table and its partition count.  With ``resize`` the link
    entries are counted while the table is written, and a table whose
    entries need more partitions than it has is repartitioned once more.
    """
    entries = Observation(f"page-table-entries-{uuid.uuid4().hex[:8]}")
    observed = adjacency.select("id", "title", "links").observe(
        entries, F.sum(F.size("links")).alias("entries")
    )
    table = partitioned_checkpoint(observed, "id", graph_partitions, adaptive_first)
    if resize:
        wanted = partitions_for_entries(entries.get.get("entries") or 0)
        if wanted > graph_partitions:
            table = cut_lineage(table.repartition(wanted, "id"))
            graph_partitions = wanted
    return table, graph_partitions


def graph_from_pages(pages: DataFrame, n: int, partitions: int) -> LinkGraph:
    """Prepare a graph from a page table made by :func:`page_table`."""
    return build_graph(
        pages.select("id", "title"), entries_from_adjacency(pages), n, partitions, pages_partitioned=True
    )


def crawl_pages(lines: DataFrame) -> DataFrame:
    """``id, title, links`` of the crawl: each title's last line in file order.

    A line without a tab fails the query, quoting the line.
    """
    winners = dedupe_pages(parse_adjacency(lines))
    return winners.select(F.col("line_id").alias("id"), "title", "links")


def start_run(
    pages: DataFrame,
    n: int,
    params: RankParams = RankParams(),
    partitions: int | None = None,
    pages_have_joins: bool = True,
) -> RankRun:
    """Prepare the graph of ``pages`` (``id, title, links``) and its iteration 0.

    ``pages_have_joins=False`` tells that the plan of ``pages`` has no join
    (as for the crawl adjacency, a single aggregation), so it is computed
    and checkpointed in one job.
    """
    spark = pages.sparkSession
    p = default_partitions(spark, partitions, pages=n)
    table, p = page_table(pages, p, pages_have_joins, resize=not partitions_fixed(spark, partitions))
    graph = graph_from_pages(table, n, p)
    run = RankRun(graph, params, pages=table)
    run.states[0] = initial_state(graph)
    return run


def resume_run(
    pages: DataFrame,
    ranks: DataFrame,
    n: int,
    iteration: int,
    params: RankParams = RankParams(),
    partitions: int | None = None,
) -> RankRun:
    """A run restarted from saved ranks (``id, rank``) after ``iteration``.

    N is passed on from the original count, never recounted from the state.
    """
    spark = pages.sparkSession
    p = default_partitions(spark, partitions, pages=n)
    table, p = page_table(pages, p, resize=not partitions_fixed(spark, partitions))
    graph = graph_from_pages(table, n, p)
    run = RankRun(graph, params, pages=table)
    run.states[iteration] = cut_lineage(ranks.select("id", "rank").repartition(p, "id"))
    return run


def crawl_run(lines: DataFrame, params: RankParams = RankParams(), steps: int | None = None) -> RankRun:
    """Count, dedupe and rank the crawl lines for ``steps`` (default: all) steps."""
    n = lines.count()
    run = start_run(crawl_pages(lines), n, params, pages_have_joins=False)
    return run.extend(params.iterations if steps is None else steps)
