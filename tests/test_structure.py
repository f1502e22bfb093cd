"""Groups, regions and traps of made-up link graphs, against a plain search from every page."""

import random

from linkrank.operators.structure import page_structure
from linkrank.plans.runs import start_run


def plain_structure(lists):
    reach = {}
    for page in lists:
        reach[page], todo = {page}, [page]
        while todo:
            new = {t for t in lists[todo.pop()] if t in lists} - reach[page]
            reach[page] |= new
            todo += new
    group = {p: frozenset(q for q in reach[p] if p in reach[q]) for p in lists}
    core = min(group.values(), key=lambda g: (-len(g), min(g)))
    rows = set()
    for page, members in group.items():
        into, out = reach[page] & core, any(page in reach[q] for q in core)
        region = "core" if page in core else "in" if into else "out" if out else "apart"
        links = [t for q in members for t in lists[q]]
        rows.add((page, min(members), len(members), region, bool(links) and set(links) <= members))
    return rows


def test_structure_equals_a_search_from_every_page(spark):
    pick = random.Random(5)
    lists = {f"r{i}": [f"r{pick.randrange(45)}" for _ in range(pick.randrange(3))] for i in range(40)}
    lists |= {f"c{i}": [f"c{(i + 1) % 9}"] for i in range(9)} | {"self": ["self", "self"], "none": [], "lost": ["lost", "no page"]}
    lists |= {"a1": ["a2"], "a2": ["a1", "c0"], "b1": ["b2", "b2"], "b2": ["b1"], "hub": list(lists)}
    lists["c3"] = ["c4", "b1"]
    pages = [(i, title, links) for i, (title, links) in enumerate(lists.items())]
    pick.shuffle(pages)
    graph = start_run(spark.createDataFrame(pages, "id long, title string, links array<string>"), len(pages), partitions=3).graph
    rows = [tuple(r) for r in page_structure(graph).collect()]
    assert set(rows) == plain_structure(lists) and len(rows) == len(lists)
