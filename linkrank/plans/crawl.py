"""Jobs over the crawl adjacency lines (table ``crawl_lines``).

``crawl_lines`` holds one row per text line of the adjacency part files:
``line_id, file_name, line_no, line``.  File order is ``(file_name,
line_no)``; a title repeated on several lines keeps its last line's links.
N, the divisor of every rank step, is the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import profile
from linkrank.operators.adjacency import count_lines, dedupe_pages, out_degree, parse_adjacency
from linkrank.operators.pages import html_adjacency
from linkrank.operators.paths import click_depths
from linkrank.operators.rank import edge_votes, run_until_stable
from linkrank.operators.repair import link_corrections, repair_links
from linkrank.operators.sketches import quantile_rows
from linkrank.operators.structure import page_structure
from linkrank.operators.report import filter_significant, rank_order, top_per_group, top_rows
from linkrank.params import RankParams
from linkrank.plans.pipeline import rank_lines
from linkrank.plans.runs import crawl_pages, crawl_run, start_run
from linkrank.session import cut_lineage, materialise, run_folder
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_adjacency

PARAMS = RankParams()
# The page that visitors of the crawled site see first.
FRONT_PAGE = "Front_Page"


def crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_lines")


def crawl_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, links`` per distinct title (last line in file order)."""
    return dedupe_pages(parse_adjacency(crawl_lines(spark, data_dir))).select("title", "links")


def parse_adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawl line split into ``line_id, title, links``."""
    return parse_adjacency(crawl_lines(spark, data_dir)).select("line_id", "title", "links")


def dedupe_crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, line_id, links`` from each title's last line in file order."""
    return dedupe_pages(parse_adjacency(crawl_lines(spark, data_dir)))


def crawl_out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, out_degree``: the divisor of each page's votes."""
    return out_degree(crawl_adjacency(spark, data_dir))



def red_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, entries`` for link entries to titles without a line."""
    return profile.red_links(crawl_adjacency(spark, data_dir))


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title`` of pages whose winning line has no links."""
    return profile.dangling_pages(crawl_adjacency(spark, data_dir))


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title`` of pages no winning link list points to."""
    return profile.pages_without_inlinks(crawl_adjacency(spark, data_dir))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dst, entries, sources`` for linked titles that have no line."""
    return profile.wanted_pages(crawl_adjacency(spark, data_dir))


def crawl_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the crawl graph."""
    lines = crawl_lines(spark, data_dir)
    adjacency = cut_lineage(dedupe_pages(parse_adjacency(lines)).select("title", "links"))
    return profile.graph_profile(count_lines(lines), adjacency)


def crawl_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part file, counts of the line shapes that matter to a run."""
    return profile.line_audit(crawl_lines(spark, data_dir))



def iteration_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """``iteration, title, rank`` for iterations 0 to 8 of the crawl run.

    Every state is also saved as text lines in a new run folder, so a
    stopped run can restart from any of them.
    """
    run = rank_lines(crawl_lines(spark, data_dir), run_folder(spark, "iteration_states"), compress=True).run
    parts = [run.ranked(k).select(F.lit(k).alias("iteration"), "title", "rank") for k in sorted(run.states)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _tagged_states(run, first: int = 0) -> DataFrame:
    """``k, id, rank`` for every state of ``run`` from iteration ``first``."""
    parts = [run.states[k].select(F.lit(k).alias("k"), "id", "rank") for k in range(first, run.last() + 1)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rank_mass_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration: total rank, and rank lost through dangling pages and red links.

    The losses of iteration k are the rank the pages held after k - 1 that
    went nowhere: all of a dangling page's rank, and the share of each
    page's rank that its links to non-pages carry.
    """
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    rank, deg, red = F.col("rank"), F.col("deg"), F.col("red")
    per_state = (
        _tagged_states(run)
        .join(run.graph.vertices, "id")
        .groupBy("k")
        .agg(
            F.sum(rank).alias("total_rank"),
            F.sum(F.when(deg == 0, rank).otherwise(F.lit(0.0))).alias("dangling_loss"),
            F.sum(F.when(deg > 0, rank / deg * red).otherwise(F.lit(0.0))).alias("red_loss"),
        )
    )
    losses = per_state.select((F.col("k") + 1).alias("k"), "dangling_loss", "red_loss")
    return (
        per_state.select("k", "total_rank")
        .join(losses, "k")
        .where(F.col("k") <= F.lit(run.last()))
        .select(F.col("k").cast("int").alias("iteration"), "total_rank", "dangling_loss", "red_loss")
    )


def rank_change_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration: L1 and largest rank change, and the report size."""
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    current = _tagged_states(run, first=1)
    previous = _tagged_states(run).select((F.col("k") + 1).alias("k"), "id", F.col("rank").alias("prev"))
    delta = F.abs(F.col("rank") - F.col("prev"))
    return (
        current.join(previous, ["k", "id"])
        .groupBy("k")
        .agg(
            F.sum(delta).alias("l1_change"),
            F.max(delta).alias("max_change"),
            F.count(F.when(F.col("rank") > F.lit(PARAMS.threshold(run.n)), 1)).alias("report_rows"),
        )
        .select(F.col("k").cast("int").alias("iteration"), "l1_change", "max_change", "report_rows")
    )


def rank_stability_topk(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """How much the top of the ranking still changes from one iteration to the next.

    Per iteration i = 1..8: ``overlap`` = pages in the top ``k`` of both
    iteration i - 1 and i (rank descending, then title ascending),
    ``entered`` = pages new to the top ``k``, ``left`` = pages that dropped
    out.  A run whose top list has stopped changing needs no more steps for
    a top-k report.
    """
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    tops = None
    for i in sorted(run.states):
        best = top_rows(run.ranked(i), k, rank_order()).select(F.lit(i).alias("i"), "title")
        tops = best if tops is None else tops.unionByName(best)
    now = tops.where(F.col("i") >= 1).withColumn("now", F.lit(True))
    before = tops.select((F.col("i") + 1).alias("i"), "title").where(F.col("i") <= F.lit(run.last()))
    before = before.withColumn("before", F.lit(True))
    both = now.join(before, ["i", "title"], "full")
    return both.groupBy("i").agg(
        F.count(F.when(F.col("now") & F.col("before"), 1)).alias("overlap"),
        F.count(F.when(F.col("now") & F.col("before").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("now").isNull() & F.col("before"), 1)).alias("left"),
    ).select(F.col("i").cast("int").alias("iteration"), "overlap", "entered", "left")


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages in exactly one of the iteration-1 and iteration-8 reports."""
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    t = F.lit(PARAMS.threshold(run.n))
    first, last = PARAMS.reported[0], PARAMS.reported[-1]
    both = run.states[first].withColumnRenamed("rank", "rank_1").join(
        run.states[last].withColumnRenamed("rank", "rank_8"), "id"
    )
    changed = both.where((F.col("rank_1") > t) != (F.col("rank_8") > t)).withColumn(
        "change", F.when(F.col("rank_1") > t, F.lit("dropped")).otherwise(F.lit("added"))
    )
    return changed.join(run.graph.names, "id").select("title", "change", "rank_1", "rank_8")


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 highest-ranked pages after iteration 8, whatever the threshold."""
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    best = top_rows(run.ranked(run.last()), 25, rank_order())
    return best.select(
        "place", "title", "rank", (F.col("rank") * F.lit(float(run.n))).alias("rank_times_n")
    )


def vote_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each page of the iteration-8 report, its three largest vote sources.

    Source titles are attached where the votes are made (both sides are
    partitioned by source id), and the best three sources per target are
    kept before any exchange, so a hub page never gathers all of its
    in-links in one task; only then are the targets matched to the report.
    """
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    last = run.last()
    src_names = run.graph.names.select(F.col("id").alias("src"), F.col("title").alias("src_title"))
    votes = edge_votes(run.graph, run.states[last - 1]).join(src_names, "src")
    best = top_per_group(votes, "dst", 3, [F.col("vote").desc(), F.col("src_title").asc()])
    reported = filter_significant(run.states[last], run.n, PARAMS).select(
        F.col("id").alias("dst"), F.col("rank").alias("rank_p")
    )
    dst_names = run.graph.names.select(F.col("id").alias("dst"), "title")
    return best.join(reported, "dst").join(dst_names, "dst").select(
        "title",
        "place",
        F.col("src_title").alias("src"),
        F.col("vote").alias("vote_total"),
        (F.col("vote") * F.lit(PARAMS.damping) / F.col("rank_p")).alias("share"),
    )


def rank_until_stable(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-9, max_steps: int = 200
) -> DataFrame:
    """Ranks at the first step whose L1 change is below ``tolerance``."""
    lines = crawl_lines(spark, data_dir)
    run = start_run(crawl_pages(lines), lines.count(), PARAMS, pages_have_joins=False)
    state, steps = run_until_stable(run.graph, run.states[0], tolerance, max_steps, PARAMS)
    run.states = {steps: state}
    return run.ranked(steps).select("title", "rank", F.lit(steps).cast("int").alias("steps"))



def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.1, 0.5, 0.9, 0.99 of rank x N after iteration 8 (approximate)."""
    run = crawl_run(crawl_lines(spark, data_dir), PARAMS)
    score = (F.col("rank") * F.lit(float(run.n))).alias("score")
    return quantile_rows(run.states[run.last()].select(score), "score", [0.1, 0.5, 0.9, 0.99])


def crawl_click_depth(spark: SparkSession, data_dir: str, start: str = FRONT_PAGE) -> DataFrame:
    """``title, depth, via``: clicks from the front page to each page, null where no path leads."""
    lines = crawl_lines(spark, data_dir)
    return click_depths(start_run(crawl_pages(lines), lines.count(), PARAMS, pages_have_joins=False).graph, start)


def crawl_link_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, links, repaired`` after links that miss their page by case, spaces or Unicode form are mended.

    Writes the repaired adjacency as tab-separated part files and the corrections as Parquet, in a new run folder.
    """
    out = run_folder(spark, "crawl_link_repair")
    adjacency = materialise(crawl_adjacency(spark, data_dir))
    link_corrections(adjacency).write.parquet(f"{out}/corrections")
    repaired = materialise(repair_links(adjacency, spark.read.parquet(f"{out}/corrections")))
    write_adjacency(repaired, f"{out}/adjacency")
    return repaired


def html_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``url, page_id, links`` of the raw HTML ``pages``.

    Also writes them as adjacency part files, which the ranking run can read, in a new run folder.
    """
    adjacency = materialise(html_adjacency(read_table(spark, data_dir, "pages")))
    write_adjacency(adjacency.withColumnRenamed("url", "title"), f"{run_folder(spark, 'html_link_graph')}/adjacency")
    return adjacency


def crawl_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, group_title, group_pages, region, trap``: the crawl's core, what leads in and out, and closed groups."""
    lines = crawl_lines(spark, data_dir)
    return page_structure(start_run(crawl_pages(lines), lines.count(), PARAMS, pages_have_joins=False).graph)
