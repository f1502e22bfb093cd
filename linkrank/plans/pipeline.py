"""The whole ranking job: from adjacency lines to reports on disk.

Outputs, under one output folder that must not exist yet:

* ``num_nodes/``        - N as one line of decimal text;
* ``states/iter<k>/``   - the rank state after iteration k (0 to 8) as
  ``title<TAB>rank<TAB>links`` lines, a recovery point for restarts;
* ``iter<k>.out/``      - for each reported iteration, one file of
  ``title<TAB>rank`` lines for pages above 5/N, rank descending, then
  title ascending.

Each output directory holds Spark part files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.adjacency import count_lines
from linkrank.operators.report import filter_significant, snapshots
from linkrank.params import RankParams
from linkrank.plans.runs import RankRun, crawl_pages, resume_run, start_run
from linkrank.session import cut_lineage, run_folder
from linkrank.sources.paths import refuse_existing
from linkrank.sources.tables import read_table
from linkrank.sources.text import (
    read_rank_state_text,
    scan_parts,
    write_page_count,
    write_rank_state,
    write_ranking,
)


@dataclass
class JobResult:
    """What a finished job leaves: its folder, N, the run and its reports."""

    output: str
    n: int
    run: RankRun
    reports: DataFrame  # iteration, title, rank


def rank_lines(
    lines: DataFrame,
    output: str,
    params: RankParams = RankParams(),
    save_states: bool = True,
    compress: bool = False,
) -> JobResult:
    """Rank crawl lines (``line_id, file_name, line_no, line``) into ``output``.

    Fails before any work when ``output`` exists, and fails the run on a
    line without a tab, quoting the line.
    """
    spark = lines.sparkSession
    refuse_existing(spark, output)
    n = lines.count()
    # Preparing the graph parses every line, so a bad line fails the run
    # before any output is written.
    run = start_run(crawl_pages(lines), n, params, pages_have_joins=False)
    write_page_count(spark.createDataFrame([(n,)], "n bigint"), f"{output}/num_nodes")

    def save(k: int, _state: DataFrame) -> None:
        if save_states:
            write_rank_state(run.with_links(k), f"{output}/states/iter{k}", compress)

    save(0, run.states[0])
    run.extend(params.iterations, on_state=save)
    reports = {k: run.ranked(k).select("title", "rank") for k in params.reported}
    for k, ranked in reports.items():
        write_ranking(filter_significant(ranked, n, params), f"{output}/iter{k}.out")
    return JobResult(output, n, run, snapshots(reports, n, params))


def rank_part_files(
    spark: SparkSession, input_dir: str, output: str, params: RankParams = RankParams()
) -> JobResult:
    """The command-line job: rank the ``part-*`` adjacency files in ``input_dir``."""
    return rank_lines(scan_parts(spark, input_dir), output, params)


def resume_from_state(
    spark: SparkSession,
    state_dir: str,
    iteration: int,
    n: int,
    output: str,
    params: RankParams = RankParams(),
) -> JobResult:
    """Restart a stopped job from the state saved after ``iteration``.

    ``n`` is N of the original run (a state does not determine it).  The
    remaining iterations are saved under ``output/states`` and the reports
    of the remaining reported iterations are written.
    """
    refuse_existing(spark, output)
    saved = read_rank_state_text(spark, state_dir)
    pages = cut_lineage(saved.withColumn("id", F.monotonically_increasing_id()))
    run = resume_run(pages.select("id", "title", "links"), pages.select("id", "rank"), n, iteration, params)

    def save(k: int, _state: DataFrame) -> None:
        write_rank_state(run.with_links(k), f"{output}/states/iter{k}")

    run.extend(params.iterations - iteration, on_state=save)
    later = [k for k in params.reported if k > iteration]
    reports = {k: run.ranked(k).select("title", "rank") for k in later}
    for k, ranked in reports.items():
        write_ranking(filter_significant(ranked, n, params), f"{output}/iter{k}.out")
    empty = saved.sparkSession.createDataFrame([], "iteration int, title string, rank double")
    return JobResult(output, n, run, snapshots(reports, n, params) if reports else empty)


def rank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard run over ``crawl_lines``: ``iteration, title, rank`` above
    5/N after iterations 1 and 8, with every output written to a new run folder."""
    lines = read_table(spark, data_dir, "crawl_lines")
    return rank_lines(lines, run_folder(spark, "rank_run"), compress=True).reports


def ranked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """``iteration, title, rank`` above 5/N after each of the eight iterations,
    with one report file per iteration written to a new run folder."""
    lines = read_table(spark, data_dir, "crawl_lines")
    every = RankParams(reported=tuple(range(1, RankParams().iterations + 1)))
    return rank_lines(lines, run_folder(spark, "ranked_snapshots"), every, save_states=False).reports


def initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteration 0 (``title, rank, links``, every rank 1/N), saved as state lines."""
    lines = read_table(spark, data_dir, "crawl_lines")
    n = lines.count()
    run = start_run(crawl_pages(lines), n, pages_have_joins=False)
    state = run.with_links(0)
    write_rank_state(state, f"{run_folder(spark, 'initial_state')}/states/iter0")
    return state


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n``: the crawl line count, also written as ``num_nodes``."""
    counted = cut_lineage(count_lines(read_table(spark, data_dir, "crawl_lines")))
    write_page_count(counted, f"{run_folder(spark, 'page_count')}/num_nodes")
    return counted
