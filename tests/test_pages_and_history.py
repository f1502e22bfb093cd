"""Links of HTML pages and the history of links; all pages and fetches are made up for these tests."""

import datetime

import pytest

from linkrank.functions.html import clean_address, link_values, page_links
from linkrank.operators.history import link_history

HREFS = {
    '<a href="?a=1&copy=2&amp;b&lt">x</a>': ["?a=1&copy=2&b<"],
    "<!-- <a href=1> --!><a href=2><!--><a href=3>--><!---><a href=4>": ["2", "3", "4"],
    "<TEXTAREA><a href=1></textarea ><A HREF=2 href=3>": ["2"],
    "<title><a href=1></titles></title><a/href=2><a href=3/>": ["2", "3/"],
    "<script><!-- <script></script> <a href=1> --></script><a href=2>": ["2"],
    "<script><!-- --> <script></script><a href=1>": ["1"],
    "<script>var t='<a href=1>'": [],
    "<a\nhref\n=\n'1'x><a href=\"2\"b><a href><a href=''><a hrefs=3><abbr href=4>": ["1", "2", "", ""],
    "<a title='>' href=1></a href=2><? <a href=3><a href=4>a < b <a href=5": ["1", "4"],
    '<a href="1"><a href="2><b>never closed</b><a href=3>': ["1"],
    "<a href=&#x41;&#66;&eacute;&notit;&nosuch;>": ["ABé&notit;&nosuch;"],
}

# Examples of RFC 3986, section 5.4, seen from http://a/b/c/d;p?q.
RESOLVED = {
    "g": "b/c/g", "./g": "b/c/g", "g/": "b/c/g/", "/g": "g", "?y": "b/c/d;p?y", "g?y": "b/c/g?y", "#s": "b/c/d;p?q", "g#s": "b/c/g",
    ";x": "b/c/;x", "": "b/c/d;p?q", ".": "b/c/", "./": "b/c/", "..": "b/", "../g": "b/g", "../..": "", "../../../g": "g", "/./g": "g",
    "/../g": "g", "g.": "b/c/g.", "..g": "b/c/..g", "./g/.": "b/c/g/", "g/../h": "b/c/h", "g?y/../x": "b/c/g?y/../x",
}


@pytest.mark.parametrize("html", HREFS)
def test_links_are_read_as_browsers_read_them(html):
    assert link_values(html) == (None, HREFS[html])


def test_references_resolve_against_page_and_base():
    for reference, path in RESOLVED.items():
        assert page_links("http://a/b/c/d;p?q", f'<a href="{reference}">') == [f"http://a/{path}"]
    page = "<a href=x><base><base href='//B.org/d/e#f'><base href='/no'><a href='#top'><a href='mailto:a@b'><a href='HTTPS://U@C.org'>"
    assert page_links("http://a/", page) == ["http://b.org/d/x", "http://b.org/d/e", "https://U@c.org/"]


def test_clean_addresses():
    assert clean_address(" \nHTTP://Ex\tAMPLE.org:80?Q=É#f ") == "http://example.org:80/?Q=É"
    for other in (None, "", "example.org/a", "ftp://a/b", "http:///a", "http:a", "mailto:a@b.c"):
        assert clean_address(other) is None


@pytest.mark.parametrize("block", [2, 3, 256])
def test_stretches_of_a_link_across_fetches(spark, monkeypatch, block):
    monkeypatch.setattr("linkrank.operators.history.BLOCK", block)
    day = [None] + [datetime.datetime(2026, 3, d) for d in range(1, 31)]
    held = {"always": range(1, 11), "early": range(1, 4), "twice": [2, 3, 4, 7, 8], "once": [6], "again": [1, 10]}
    pages = [(i, "p", day[i]) for i in range(1, 11)] + [(20, "a", None), (21, "a", day[21]), (22, "q", day[22])]
    links = [(i, link) for link, fetches in held.items() for i in fetches] * 2 + [(20, "early"), (22, "always"), (99, "no page")]
    history = link_history(
        spark.createDataFrame(pages, "page_id long, title string, fetched_at timestamp"), spark.createDataFrame(links, "src_page_id long, dst_title string")
    )
    stretches = [("always", 1, None), ("early", 1, 4), ("twice", 2, 5), ("twice", 7, 9), ("once", 6, 7), ("again", 1, 2), ("again", 10, None)]
    expected = {("p", link, first, end, day[first], day[end or 0]) for link, first, end in stretches}
    expected |= {("a", "early", 20, 21, None, day[21]), ("q", "always", 22, None, day[22], None)}
    rows = [tuple(r) for r in history.collect()]
    assert set(rows) == expected and len(rows) == len(expected)
