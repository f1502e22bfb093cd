"""Jobs over a saved rank state (table ``state_lines``).

``state_lines`` holds the text lines of a rank state saved after some
iteration: ``title<TAB>rank<TAB>link...``.  N is not part of a state; jobs
that need it count the crawl lines the run started from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.lines import state_line, state_links, state_rank, state_title
from linkrank.operators.adjacency import count_lines
from linkrank.operators.report import filter_significant, rank_order, with_positions
from linkrank.operators.votes import attach_votes, state_step, sum_votes
from linkrank.operators.votes import link_votes as state_link_votes
from linkrank.params import RankParams
from linkrank.plans.runs import crawl_run, resume_run
from linkrank.session import run_folder
from linkrank.sources.tables import read_table
from linkrank.sources.text import write_lines, write_ranking
from linkrank.sources.text import write_rank_state as write_state_text

PARAMS = RankParams()


def state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, iteration, title, rank, links`` of the saved state."""
    lines = read_table(spark, data_dir, "state_lines")
    return lines.select(
        "line_id",
        "iteration",
        state_title("line").alias("title"),
        state_rank("line").alias("rank"),
        state_links("line").alias("links"),
    )


def crawl_line_count(spark: SparkSession, data_dir: str) -> int:
    """N of the run the state belongs to: the number of crawl lines."""
    return count_lines(read_table(spark, data_dir, "crawl_lines")).first()["n"]


def read_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, rank, links, iteration`` per saved state line."""
    return state_rows(spark, data_dir).select("title", "rank", "links", "iteration")


def link_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, vote`` per link entry of the saved state."""
    return state_link_votes(state_rows(spark, data_dir))


def vote_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, votes`` per state title, ``0.0`` when nothing links to it."""
    state = state_rows(spark, data_dir)
    return attach_votes(state.select("title"), sum_votes(state_link_votes(state)))


def rank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, rank, links`` one step after the saved state."""
    n = crawl_line_count(spark, data_dir)
    return state_step(state_rows(spark, data_dir), n, PARAMS)


def significant_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, rank`` of saved-state pages strictly above 5/N."""
    n = crawl_line_count(spark, data_dir)
    return filter_significant(state_rows(spark, data_dir).select("title", "rank"), n, PARAMS)


def ranking_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, rank, position`` of every saved-state page, highest rank first.

    Also writes the ranking as one ordered file of ``title<TAB>rank`` lines
    into a new run folder.
    """
    ranked = state_rows(spark, data_dir).select("title", "rank")
    write_ranking(ranked, f"{run_folder(spark, 'ranking_order')}/ranking")
    return with_positions(ranked, rank_order())


def write_rank_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, line``: the saved state written back as text part files.

    The lines go into a new run folder; reading them back gives the same
    titles, ranks and links.
    """
    state = state_rows(spark, data_dir)
    out = state.select("title", state_line("title", "rank", "links").alias("line"))
    write_lines(out.select(F.col("line").alias("value")), f"{run_folder(spark, 'write_rank_state')}/state")
    return out


def rank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the run from the saved state to iteration 8.

    The state's titles are the pages and its ranks the starting point; N is
    the crawl line count.  Each of the following iterations is saved as a
    rank state, and the iteration-8 report is written, in a new run folder.
    Returns ``title, rank, links`` after iteration 8.
    """
    state = state_rows(spark, data_dir)
    n = crawl_line_count(spark, data_dir)
    start = state.select("iteration").agg(F.max("iteration")).first()[0]
    out = run_folder(spark, "rank_resume")
    pages = state.select(F.col("line_id").alias("id"), "title", "links")
    run = resume_run(pages, state.select(F.col("line_id").alias("id"), "rank"), n, start, PARAMS)

    def save(k: int, _state: DataFrame) -> None:
        write_state_text(run.with_links(k), f"{out}/states/iter{k}")

    run.extend(PARAMS.iterations - start, on_state=save)
    last = run.last()
    report = filter_significant(run.ranked(last).select("title", "rank"), n, PARAMS)
    write_ranking(report, f"{out}/iter{last}.out")
    return run.with_links(last)


def state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the saved state sits from a recomputation of the same iteration.

    Recomputes the crawl run from ``crawl_lines`` up to the saved state's
    iteration and sets both ranks side by side: ``title, iteration,
    saved_rank, recomputed_rank, abs_diff``.  A title present on one side
    only keeps a null on the other.  Worth checking before a run resumes
    from a saved state.
    """
    saved = state_rows(spark, data_dir)
    iteration = saved.agg(F.max("iteration")).first()[0]
    lines = read_table(spark, data_dir, "crawl_lines")
    run = crawl_run(lines, PARAMS, steps=iteration)
    recomputed = run.ranked(iteration).select("title", F.col("rank").alias("recomputed_rank"))
    both = saved.select("title", F.col("rank").alias("saved_rank")).join(recomputed, "title", "full")
    return both.select(
        "title",
        F.lit(iteration).cast("int").alias("iteration"),
        "saved_rank",
        "recomputed_rank",
        F.abs(F.col("saved_rank") - F.col("recomputed_rank")).alias("abs_diff"),
    )
