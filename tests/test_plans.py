"""Physical plans: one exchange per rank step, no Python or cartesian nodes, pruned scans."""

import pytest

from linkrank.operators import structure
from linkrank.operators.rank import rank_step
from linkrank.plans import crawl, site
from linkrank.plans.runs import crawl_pages, start_run
from tests.conftest import data_dir

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_step_shuffles_only_the_vote_sums(spark):
    lines = crawl.crawl_lines(spark, data_dir("sf0.001"))
    run = start_run(crawl_pages(lines), lines.count())
    plan = _plan(rank_step(run.graph, run.states[0]))
    # The broadcasts hold the sources with very many links, fewer than there are partitions.
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 1
    assert "Exchange hashpartitioning(dst" in plan
    assert "partial_sum" in plan
    for name in BANNED:
        assert name not in plan


def test_states_stay_dealt_like_the_graph(spark):
    lines = crawl.crawl_lines(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = start_run(crawl_pages(lines), lines.count(), partitions=5).extend(2)
        assert {state.rdd.getNumPartitions() for state in run.states.values()} == {5}
        # So saving a state never moves the link lists.
        assert "Exchange" not in _plan(run.with_links(2))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_site_adjacency_shuffles_links_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(site.site_adjacency(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One for the links, one for the titles and one for the latest fetches.
    assert plan.count("Exchange") == 3


def test_jobs_have_no_python_or_cartesian_nodes(spark):
    folder = data_dir("sf0.001")
    for job in (crawl.red_links, crawl.crawl_graph_summary, crawl.crawl_line_audit, site.site_in_degree,
                site.site_graph_summary, site.site_wanted_pages):
        plan = _plan(job(spark, folder))
        for name in BANNED:
            assert name not in plan, (job.__name__, name)


def test_scans_read_only_needed_columns(spark):
    plan = _plan(site.site_in_degree(spark, data_dir("sf0.001")))
    assert "anchor" not in plan
    assert "fetched_at" not in plan


def test_graph_partitions_follow_the_page_count(spark):
    from linkrank.session import GRAPH_PARTITIONS_KEY, partitions

    slots = spark.sparkContext.defaultParallelism
    assert partitions(spark, pages=10) == slots
    assert partitions(spark, pages=10**10) == 50_000
    assert partitions(spark, requested=3, pages=10**10) == 3
    spark.conf.set(GRAPH_PARTITIONS_KEY, "12")
    try:
        assert partitions(spark, pages=10**10) == 12
    finally:
        spark.conf.unset(GRAPH_PARTITIONS_KEY)


@pytest.fixture()
def large_tables(spark):
    """Plans as for tables too large to broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def _noted_plans(monkeypatch, module) -> list[str]:
    """Collects the plan of everything that ``module`` materialises."""
    plans, cut = [], module.cut_lineage

    def noted(df, parts=None):
        plans.append(_plan(df))
        return cut(df, parts)

    monkeypatch.setattr(module, "cut_lineage", noted)
    return plans


def test_wanted_pages_shuffle_links_by_page_only(spark, large_tables):
    plan = _plan(site.site_wanted_pages(spark, data_dir("sf0.001")))
    assert "hashpartitioning(link_id" not in plan
    # Links by source page, sums by target, latest fetches by title (twice) and by page.
    assert plan.count("Exchange hashpartitioning") == 5


def test_links_to_sound_pages_are_dropped_first(spark, large_tables):
    plan = _plan(site.site_broken_links(spark, data_dir("sf0.001")))
    assert "ShuffledHashJoin [dst_title" in plan and "LeftSemi" in plan


def test_host_links_are_not_sorted(spark, large_tables):
    plan = _plan(site.site_host_links(spark, data_dir("sf0.001")))
    assert "hashpartitioning(link_id" not in plan
    assert "Sort [src_id" not in plan and "Sort [dst" not in plan


def test_ranks_join_the_index_before_it_is_made(spark):
    pages = spark.createDataFrame([("Blue Door", 0.5)], "title string, rank double")
    anchors = spark.createDataFrame([("Blue Door", "door")], "title string, anchor string")
    assert _rows(site.word_index(pages, anchors)) == [("blue", "Blue Door", True, 0, 0.5), ("door", "Blue Door", True, 1, 0.5)]


def test_graph_has_one_row_for_each_source(spark):
    lists = [(1, "a", ["b", "b", "c", "x"]), (2, "b", ["a", "c"]), (3, "c", ["a", "b"]), (4, "d", [])]
    graph = start_run(spark.createDataFrame(lists, "id long, title string, links array<string>"), 4, partitions=1).graph
    assert graph.lists.count() == 3
    assert _rows(graph.edges) == [(1, 2, 2, 4), (1, 3, 1, 4), (2, 1, 1, 2), (2, 3, 1, 2), (3, 1, 1, 2), (3, 2, 1, 2)]


def test_reachable_pages_are_found_without_shuffling_edges(spark, large_tables, monkeypatch):
    plans = _noted_plans(monkeypatch, structure)
    edges = spark.createDataFrame([(i, i + 1) for i in range(5)], "src long, dst long")
    labels = spark.createDataFrame([(i, None if i else 7) for i in range(6)], "id long, label long")
    reached = structure._spread(labels, edges, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert _rows(reached) == [(i, 7) for i in range(6)]
    assert len(plans) == 8 and all(plan.count("Exchange") == 1 for plan in plans)
