"""Click depths, related pages, topic ranks, the search index, link repair and page removals.

All tables are made up for these tests.
"""

import datetime
import itertools
import random

import pytest

from linkrank.operators.adjacency import sync_pages
from linkrank.operators.paths import click_depths
from linkrank.operators.repair import link_corrections, repair_links
from linkrank.plans.runs import start_run
from linkrank.plans.site import site_search_index

AT = datetime.datetime(2024, 5, 1)


def run(spark, lists):
    rows = [(i, t, links) for i, (t, links) in enumerate(lists.items())]
    return start_run(spark.createDataFrame(rows, "id long, title string, links array<string>"), len(rows), partitions=4)


def plain_depths(lists, start):
    depth, via, frontier = {start: 0} if start in lists else {}, {}, [start] if start in lists else []
    while frontier:
        found = {}
        for page in frontier:
            for target in lists[page]:
                if target in lists and target not in depth:
                    found[target] = min(found.get(target, page), page)
        depth |= {t: depth[frontier[0]] + 1 for t in found}
        via |= found
        frontier = list(found)
    return {t: (depth.get(t), via.get(t)) for t in lists}


def test_click_depths_along_a_long_path_and_over_a_hub(spark):
    lists = {f"p{i}": [f"p{i + 1}", "p0", "no page"] for i in range(30)} | {"p30": []}
    lists |= {"hub": [f"leaf{i}" for i in range(200)], "other": ["leaf7", "hub"], "alone": ["p0"]}
    lists |= {f"leaf{i}": [f"leaf{i + 1}"] for i in range(200)}
    lists["p3"] += ["other", "hub"]
    graph = run(spark, lists).graph
    for start in ("p0", "no page"):
        got = {r.title: (r.depth, r.via) for r in click_depths(graph, start).collect()}
        assert got == plain_depths(lists, start)


def test_search_index_lists_the_highest_ranked_pages_first(spark, scratch):
    pages = [(i, f"common page{i}", "a.org", AT, 200) for i in range(50)]
    spark.createDataFrame(pages, "page_id long, title string, host string, fetched_at timestamp, http_status int").write.parquet(f"{scratch}/site_pages.parquet")
    links = [(i, i % 50, f"common page{i * i % 17}", 0, "common", AT) for i in range(200)]
    spark.createDataFrame(links, "link_id long, src_page_id long, dst_title string, position int, anchor string, seen_at timestamp").write.parquet(f"{scratch}/site_links.parquet")
    files = site_search_index(spark, scratch)
    rows = [r for name in sorted(files.inputFiles()) for r in spark.read.parquet(name).collect()]
    assert rows == sorted(rows, key=lambda r: (r.word, -r["rank"], r.title)) and len(rows) == 100


def test_repair_picks_the_page_most_links_name_and_changes_nothing_twice(spark):
    lists = [
        ("Home", ["HOME", " home ", "home", "x", "", " ", "Café", "HOME"]), ("home", ["Home", "Home", "café"]),
        ("Café", []), ("A", ["a　", "\ta", "b"]), ("a ", ["A"]), ("", [" "]),
    ]
    adjacency = spark.createDataFrame(lists, "title string, links array<string>")
    corrections = link_corrections(adjacency)
    assert sorted(map(tuple, corrections.collect())) == [
        ("\ta", "A", 1), (" home ", "Home", 1), ("Café", "Café", 1), ("HOME", "Home", 2), ("a　", "A", 1), ("café", "Café", 1),
    ]
    repaired = repair_links(adjacency, corrections)
    assert {r.title: (r.links, r.repaired) for r in repaired.collect()} == {
        "Home": (["Home", "Home", "home", "x", "", " ", "Café", "Home"], 4), "home": (["Home", "Home", "Café"], 1),
        "Café": ([], 0), "A": (["A", "A", "b"], 2), "a ": (["A"], 0), "": ([" "], 0),
    }
    assert link_corrections(repaired.drop("repaired")).isEmpty()


def test_last_record_decides_between_lines_and_removals(spark):
    base = [(1, "part-0", 0, "kept\tx"), (2, "part-0", 1, "gone\tx"), (3, "part-1", 0, "back\told"), (4, "part-1", 1, "new links\tx"), (5, "part-1", 2, "tie\tx")]
    deltas = [
        (10, "delta-2", 5, "back\tnew\t"), (11, "delta-2", 6, "new links\t\ty"), (11, "delta-2", 6, "new links\t\ty"), (12, "delta-1", 0, "tie\ty"),
        (13, "delta-3", 0, "brief\tx"), (14, "delta-9", 0, "added\t"), (15, "delta-9", 1, "no tab"), (16, "delta-9", 2, None), (17, "delta-9", 0, "added\tgreater id"),
    ]
    removals = [(20, "delta-1", 9, "back"), (21, "delta-1", 0, "tie"), (22, "delta-4", 0, "brief"), (23, "delta-0", 0, "gone"), (24, "delta-9", 0, None), (25, "delta-9", 0, "never")]
    place = "file_name string, line_no long"
    synced = sync_pages(
        spark.createDataFrame(base, f"line_id long, {place}, line string"),
        spark.createDataFrame(deltas, f"delta_id long, {place}, line string"),
        spark.createDataFrame(removals + removals[:2], f"removal_id long, {place}, title string"),
    )
    assert {r.title: (r.links, r.change) for r in synced.collect()} == {
        "kept": (["x"], "unchanged"), "gone": (None, "removed"), "back": (["new"], "updated"), "new links": (["", "y"], "updated"),
        "tie": (None, "removed"), "brief": (None, "removed"), "added": (["greater id"], "added"),
    }
