"""Jobs over the site graph (tables ``site_pages`` and ``site_links``).

Pages are the distinct titles of ``site_pages``; each title's winning row
is its fetch with the greatest ``page_id``, which also serves as the
page's id in the rank loop.  Entries are the ``site_links`` rows of the
winning fetch, one per ``link_id``.  N is the number of ``site_pages`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import profile
from linkrank.operators.history import link_history
from linkrank.operators.related import related_pages
from linkrank.operators.report import filter_significant, snapshots, top_rows, with_positions
from linkrank.operators.search import word_index
from linkrank.operators.site import distinct_links, site_entries, winning_hosts, winning_pages
from linkrank.operators.site import site_adjacency as adjacency_of
from linkrank.operators.sketches import approx_distinct, frequent_items, quantile_rows
from linkrank.operators.topics import topic_ranks
from linkrank.params import RankParams
from linkrank.plans.runs import RankRun, resume_run, start_run
from linkrank.session import cut_lineage, materialise, run_folder
from linkrank.sources.tables import read_table
from linkrank.sources.text import read_rank_state_text, write_rank_state, write_ranking

PARAMS = RankParams()


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "site_pages"), read_table(spark, data_dir, "site_links")


def site_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, page_id, links``: one ordered link list per page title."""
    return adjacency_of(*_tables(spark, data_dir))


def _kept_entries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    pages, links = _tables(spark, data_dir)
    return winning_pages(pages), site_entries(pages, links)


def site_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, in_entries, in_sources`` per page title (exact title match)."""
    winners, entries = _kept_entries(spark, data_dir)
    return _in_degree(winners, entries)


def _in_degree(winners: DataFrame, entries: DataFrame) -> DataFrame:
    # Pre-aggregate per (target, source) so a hub target sends one row per
    # source and task, then count sources per target.
    per_pair = entries.groupBy("dst", "src_id").agg(F.count(F.lit(1)).alias("c"))
    per_target = per_pair.groupBy(F.col("dst").alias("title")).agg(
        F.sum("c").cast("bigint").alias("in_entries"), F.count(F.lit(1)).alias("in_sources")
    )
    zero = F.lit(0).cast("bigint")
    return winners.select("title").join(per_target, "title", "left").select(
        "title", F.coalesce("in_entries", zero).alias("in_entries"), F.coalesce("in_sources", zero).alias("in_sources")
    )


def site_top_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """``place, title, in_entries`` of the 20 most linked pages."""
    degree = site_in_degree(spark, data_dir)
    best = top_rows(degree, 20, [F.col("in_entries").desc(), F.col("title").asc()])
    return best.select("place", "title", "in_entries")


def site_wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dst_title, entries, sources`` for linked titles no fetched page carries."""
    winners, entries = _kept_entries(spark, data_dir)
    wanted = profile.wanted_titles(entries.select(F.col("src_id").alias("src"), "dst"), winners.select(F.col("title").alias("dst")))
    return wanted.select(F.col("dst").alias("dst_title"), "entries", "sources")


def site_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links to pages that answer with an error: ``src_title, src_host, dst_title, http_status, entries``.

    A page is broken if its latest fetch has a status of 400 or more; an unknown status isn't.
    """
    pages, links = _tables(spark, data_dir)
    latest = winning_pages(pages).join(pages.select("page_id", "host", "http_status"), "page_id")
    sources = latest.select(F.col("page_id").alias("src_id"), F.col("host").alias("src_host"))
    broken = latest.where("http_status >= 400").select(F.col("title").alias("dst"), "http_status")
    # Most links lead to sound pages, so these fall away before anything is kept in memory or sorted.
    # Counted per source first and joined to the targets last, so that a hot target can be split.
    counted = site_entries(pages, links, targets=broken).groupBy("src_id", "src", "dst").agg(F.count("*").alias("entries"))
    return counted.join(sources, "src_id").join(broken, "dst").select(
        F.col("src").alias("src_title"), "src_host", F.col("dst").alias("dst_title"), "http_status", "entries"
    )


def site_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the site graph, with the raw rows the ranking drops.

    The link rows are deduplicated and classified once (source unknown,
    superseded or winning; target a page or not), materialised, and every
    figure is an aggregate of that one table or of the winning pages.
    """
    pages, links = _tables(spark, data_dir)
    winners = winning_pages(pages)
    status = pages.select(F.col("page_id").alias("src_page_id")).join(
        winners.select(F.col("page_id").alias("src_page_id"), F.col("title").alias("src")), "src_page_id", "left"
    ).withColumn("known", F.lit(True))
    targets = winners.select(F.col("title").alias("dst_title"), F.lit(True).alias("is_page"))
    classified = materialise(
        distinct_links(links, "src_page_id", "dst_title")
        .join(status, "src_page_id", "left")
        .join(targets, "dst_title", "left")
        .select("src", F.col("dst_title").alias("dst"), "known", "is_page")
    )
    kept = classified.where(F.col("src").isNotNull())

    def count_if(cond):
        return F.count(F.when(cond, 1))

    link_stats = classified.agg(
        count_if(F.col("src").isNotNull()).alias("link_entries"),
        count_if(F.col("src").isNotNull() & F.col("is_page").isNull()).alias("red_entries"),
        count_if(F.col("src") == F.col("dst")).alias("self_entries"),
        count_if(F.col("known").isNull()).alias("orphan_rows"),
        count_if(F.col("known") & F.col("src").isNull()).alias("superseded_rows"),
    )
    titles = winners.select("title")
    with_links = kept.select(F.col("src").alias("title")).distinct()
    linked = kept.select(F.col("dst").alias("title")).distinct()
    return profile.one_row(
        {
            "n": pages.agg(F.count(F.lit(1))),
            "pages": titles.agg(F.count(F.lit(1))),
            "link_entries": link_stats.select("link_entries"),
            "red_entries": link_stats.select("red_entries"),
            "self_entries": link_stats.select("self_entries"),
            "dangling_pages": titles.join(with_links, "title", "left_anti").agg(F.count(F.lit(1))),
            "no_inlink_pages": titles.join(linked, "title", "left_anti").agg(F.count(F.lit(1))),
            "redelivered_rows": links.agg(F.count(F.lit(1)) - F.count_distinct("link_id")),
            "orphan_rows": link_stats.select("orphan_rows"),
            "superseded_rows": link_stats.select("superseded_rows"),
        }
    )


def site_run_start(spark: SparkSession, data_dir: str) -> RankRun:
    """Prepared site graph at iteration 0; page ids are the winning page ids."""
    pages, links = _tables(spark, data_dir)
    n = pages.count()
    adjacency = adjacency_of(pages, links).select(F.col("page_id").alias("id"), "title", "links")
    return start_run(adjacency, n, PARAMS)


def site_rank_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """``iteration, title, rank`` above 5/N after iterations 1 and 8.

    Saves the state after each iteration and writes each report as one
    ordered file, in a new run folder.
    """
    out = run_folder(spark, "site_rank_run")
    run = site_run_start(spark, data_dir)

    def save(k: int, _state: DataFrame) -> None:
        write_rank_state(run.with_links(k), f"{out}/states/iter{k}", compress=True)

    save(0, run.states[0])
    run.extend(PARAMS.iterations, on_state=save)
    reports = {k: run.ranked(k).select("title", "rank") for k in PARAMS.reported}
    for k, ranked in reports.items():
        write_ranking(filter_significant(ranked, run.n, PARAMS), f"{out}/iter{k}.out")
    return snapshots(reports, run.n, PARAMS)


def site_rank_restart(spark: SparkSession, data_dir: str, stop_after: int = 3) -> DataFrame:
    """The site run stopped after ``stop_after`` and restarted from its saved state.

    The restart reads the saved text state (titles, ranks, links) and keeps
    N from the original count.  Returns ``title, rank`` above 5/N after
    iteration 8.
    """
    out = run_folder(spark, "site_rank_restart")
    first = site_run_start(spark, data_dir)

    def save(k: int, _state: DataFrame) -> None:
        write_rank_state(first.with_links(k), f"{out}/states/iter{k}", compress=True)

    save(0, first.states[0])
    first.extend(stop_after, on_state=save)
    n = first.n

    # Restart: only the saved files and N are carried over.
    saved = read_rank_state_text(spark, f"{out}/states/iter{stop_after}")
    pages = _numbered(saved)
    run = resume_run(pages.select("id", "title", "links"), pages.select("id", "rank"), n, stop_after, PARAMS)

    def save_more(k: int, _state: DataFrame) -> None:
        write_rank_state(run.with_links(k), f"{out}/states/iter{k}", compress=True)

    run.extend(PARAMS.iterations - stop_after, on_state=save_more)
    return filter_significant(run.ranked(run.last()).select("title", "rank"), n, PARAMS)


def _numbered(saved: DataFrame) -> DataFrame:
    """Give restarted pages unique ids; materialised so the ids stay fixed."""
    return cut_lineage(saved.withColumn("id", F.monotonically_increasing_id()))


def host_rank_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host, pages, total_rank, max_rank`` of the iteration-8 site ranks."""
    pages, _ = _tables(spark, data_dir)
    run = site_run_start(spark, data_dir).extend(PARAMS.iterations)
    hosts = winning_hosts(pages).select(F.col("page_id").alias("id"), "host")
    return (
        run.states[run.last()]
        .join(hosts, "id")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank"), F.max("rank").alias("max_rank"))
    )


def approx_distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct link target titles (HyperLogLog++, 1% rsd)."""
    _, links = _tables(spark, data_dir)
    return approx_distinct(links, "dst_title").select(F.col("estimate").alias("distinct_targets"))


def approx_inlink_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99, 0.999 of in-link entries per page."""
    degree = site_in_degree(spark, data_dir)
    return quantile_rows(degree, "in_entries", [0.5, 0.9, 0.99, 0.999])


# Report every title with at least this share of all entries ...
TOP_TARGET_SHARE = 0.001
# ... and none below this share.
TOP_TARGET_FLOOR = 0.0005
# Counters per sketch; the frequent-items error is about 3.5 / counters of all entries.
TOP_TARGET_COUNTERS = 65536


def approx_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``dst_title, entries_est`` for heavily linked targets, one sketch pass.

    Entries are distinct link ids.  A frequent-items sketch with 65,536
    counters keeps the count error near 0.005% of all entries; titles are
    kept when their estimate reaches 0.075% of all entries, halfway between
    the share that must appear and the share that must not.
    """
    _, links = _tables(spark, data_dir)
    unique = distinct_links(links, "dst_title")
    cut = (TOP_TARGET_SHARE + TOP_TARGET_FLOOR) / 2
    k = int(1 / TOP_TARGET_FLOOR) + 1
    items = frequent_items(unique, "dst_title", TOP_TARGET_COUNTERS, k)
    return items.where(F.col("count_est") >= F.col("total") * F.lit(cut)).select(
        F.col("item").alias("dst_title"), F.col("count_est").alias("entries_est")
    )


def site_host_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link flows between sites: ``src_host, dst_host, entries, src_pages, dst_pages``.

    Counts kept link entries (winning fetch, one per ``link_id``) whose
    target is a page title, grouped by the hosts of the source and target
    pages' winning fetches, with the distinct source and target pages.
    Shows which sites pass rank to which.
    """
    pages, links = _tables(spark, data_dir)
    hosts = winning_hosts(pages)
    entries = site_entries(pages, links).select("src_id", "dst")
    src_hosts = hosts.select(F.col("page_id").alias("src_id"), F.col("host").alias("src_host"))
    dst_hosts = hosts.select(F.col("title").alias("dst"), F.col("page_id").alias("dst_id"), F.col("host").alias("dst_host"))
    # Counted per page and target where the links lie, so a hub pair of hosts sends few rows.
    pairs = entries.groupBy("src_id", "dst").agg(F.count(F.lit(1)).alias("c"))
    flows = pairs.join(src_hosts.hint("shuffle_hash"), "src_id").join(dst_hosts.hint("shuffle_hash"), "dst")
    return flows.groupBy("src_host", "dst_host").agg(
        F.sum("c").cast("bigint").alias("entries"),
        F.count_distinct("src_id").alias("src_pages"),
        F.count_distinct("dst_id").alias("dst_pages"),
    )


def site_related_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``title, place, related, common, similarity``: the pages most often linked together with each page."""
    winners, entries = _kept_entries(spark, data_dir)
    links = entries.select(F.col("src_id").alias("src"), F.col("dst").alias("title")).distinct().join(winners.select("title"), "title")
    links = materialise(links)
    # Numbered by linkers and title, so among equally linked pages numbers break ties as titles do.
    linked = links.groupBy("title").agg(F.count(F.lit(1)).alias("linkers"))
    numbered = with_positions(linked, [F.col("linkers").asc(), F.col("title").asc()], "page")
    related = related_pages(links.join(numbered, "title").select("src", "page"), numbered.select("page", "linkers"), k)
    numbered = numbered.select("title", "page")
    others = numbered.select(F.col("title").alias("related"), F.col("page").alias("other"))
    return related.join(numbered, "page").join(others, "other").select("title", "place", "related", "common", "similarity")


def site_topic_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host, title, title_host, rank``: pages above 5/N elsewhere if only the host's pages receive fresh rank."""
    pages, _ = _tables(spark, data_dir)
    graph = site_run_start(spark, data_dir).graph
    hosted = materialise(winning_hosts(pages).withColumnRenamed("page_id", "id"))
    ranks = topic_ranks(graph, hosted.select(F.col("host").alias("topic"), "id"), PARAMS)
    return filter_significant(ranks, graph.n, PARAMS).join(hosted, "id").where("topic != host").select(
        F.col("topic").alias("host"), "title", F.col("host").alias("title_host"), "rank"
    )


def site_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, title, in_title, anchor_entries, rank`` for the words of page titles and of links to them.

    Writes the index sorted by word and falling rank, in a new run folder.  The files split it by all
    sort columns, so the pages of a very common word fill several files, one after another.
    """
    pages, links = _tables(spark, data_dir)
    run = site_run_start(spark, data_dir).extend(PARAMS.iterations)
    ranked = run.ranked(run.last()).select("title", "rank")
    anchors = site_entries(pages, links, "anchor").select(F.col("dst").alias("title"), "anchor")
    out = f"{run_folder(spark, 'site_search_index')}/index"
    index = word_index(ranked, anchors)
    index.orderBy("word", F.col("rank").desc(), "title").write.parquet(out)
    return spark.read.parquet(out)


def site_link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """``title, dst_title, first_page_id, end_page_id, added_at, ended_at``: which fetches of a page hold which links."""
    return link_history(*_tables(spark, data_dir))
