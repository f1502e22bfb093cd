"""Hot keys: a source with most of the links and a target most links point to."""

import pytest

from linkrank.plans.runs import crawl_pages, start_run
from tests.graphs import brute_force, lines_frame


def test_heavy_source_and_hub_target(spark):
    # Made-up graph: page "hub" links to 3000 pages, every page links to "home".
    pages = [f"p{i}" for i in range(3000)]
    lines = ["hub\t" + "\t".join(pages) + "\thome", "home\thub"] + [f"{p}\thome\tp{(i * 7) % 3000}" for i, p in enumerate(pages)]
    run = start_run(crawl_pages(lines_frame(spark, lines)), len(lines), partitions=8)
    heavy = {r.id for r in run.graph.heavy_ids.collect()}
    assert len(heavy) == 1
    assert run.graph.heavy_edges.rdd.getNumPartitions() == 8
    run.extend(3)
    expected = brute_force(lines, 3)[3]
    got = {r.title: r.rank for r in run.ranked(3).collect()}
    assert got.keys() == expected.keys()
    for t, r in expected.items():
        assert got[t] == pytest.approx(r, rel=1e-12)


def test_even_graph_splits_nothing(spark):
    lines = [f"p{i}\tp{(i + 1) % 16}" for i in range(16)]
    run = start_run(crawl_pages(lines_frame(spark, lines)), len(lines), partitions=8).extend(2)
    assert run.graph.heavy_ids.isEmpty() and run.graph.heavy_edges.isEmpty()
    assert {r.title: r.rank for r in run.ranked(2).collect()} == pytest.approx(brute_force(lines, 2)[2], rel=1e-12)


def test_many_links_per_page_get_more_partitions(spark, monkeypatch):
    import linkrank.session as session

    # Made-up dense graph: 40 pages that each link to every page.
    pages = [f"p{i}" for i in range(40)]
    lines = [p + "\t" + "\t".join(pages) for p in pages]
    monkeypatch.setattr(session, "ENTRIES_PER_PARTITION", 100)
    run = start_run(crawl_pages(lines_frame(spark, lines)), len(lines))
    assert run.graph.partitions == 16
    assert run.pages.rdd.getNumPartitions() == 16
    run.extend(2)
    expected = brute_force(lines, 2)[2]
    got = {r.title: r.rank for r in run.ranked(2).collect()}
    for t, r in expected.items():
        assert got[t] == pytest.approx(r, rel=1e-12)
