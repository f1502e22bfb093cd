"""Site jobs over small tables made up for this test, with rows worked out by hand.

Title A was fetched twice, so only the links and the status of its second fetch count.
"a" is a page of its own, "b" is none.  One link is delivered twice, one belongs to the
older fetch of A and one to a page that is not in the table.
"""

import datetime

import pytest

from linkrank.plans import site

PAGES = [(1, "A", "a.org", 200), (2, "B", "a.org", 404), (3, "A", "b.org", 500), (4, "a", "a.org", None), (5, "C", "c.org", 400)]
LINKS = [
    (10, 1, "B", 0), (11, 3, "B", 2), (12, 3, "b", 1), (13, 3, "B", 0), (13, 3, "B", 0), (14, 2, "A", 0),
    (15, 4, "C", 0), (16, 99, "A", 0), (17, 5, "C", 0), (18, 4, "b", 1), (19, 2, "a", 1),
]
EXPECTED = {
    site.site_adjacency: [("A", 3, ["B", "b", "B"]), ("B", 2, ["A", "a"]), ("C", 5, ["C"]), ("a", 4, ["C", "b"])],
    site.site_in_degree: [("A", 1, 1), ("B", 2, 1), ("C", 2, 2), ("a", 1, 1)],
    site.site_top_linked: [(1, "B", 2), (2, "C", 2), (3, "A", 1), (4, "a", 1)],
    site.site_wanted_pages: [("b", 2, 2)],
    site.site_broken_links: [
        ("A", "b.org", "B", 404, 2), ("B", "a.org", "A", 500, 1), ("C", "c.org", "C", 400, 1), ("a", "a.org", "C", 400, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_site_job(spark, scratch, job):
    at = datetime.datetime(2024, 5, 1)
    pages = [(i, title, host, at, status) for i, title, host, status in PAGES]
    schema = "page_id long, title string, host string, fetched_at timestamp, http_status int"
    spark.createDataFrame(pages, schema).write.parquet(f"{scratch}/site_pages.parquet")
    links = [(i, page, target, position, None, at) for i, page, target, position in LINKS]
    schema = "link_id long, src_page_id long, dst_title string, position int, anchor string, seen_at timestamp"
    spark.createDataFrame(links, schema).write.parquet(f"{scratch}/site_links.parquet")
    assert sorted(map(tuple, job(spark, scratch).collect())) == EXPECTED[job]
