"""Approximate jobs stay within their stated error against exact DuckDB counts."""

import math

from linkrank.plans import crawl, site
from tests.compare import duck
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")

IN_ENTRIES = """
WITH w AS (SELECT title, max(page_id) AS page_id FROM site_pages GROUP BY title),
l AS (SELECT DISTINCT link_id, src_page_id, dst_title FROM site_links),
e AS (SELECT l.dst_title FROM l JOIN w ON l.src_page_id = w.page_id)
SELECT w.title, count(e.dst_title) AS c FROM w LEFT JOIN e ON e.dst_title = w.title GROUP BY w.title
"""


def _rank_window(values, q, value, slack):
    values = sorted(values)
    n = len(values)
    below = sum(1 for v in values if v < value)
    at_or_below = sum(1 for v in values if v <= value)
    target = q * n
    return below - slack * n <= target <= at_or_below + slack * n


def test_distinct_targets_within_five_percent(spark):
    got = site.approx_distinct_targets(spark, FOLDER).first()[0]
    exact = duck(FOLDER, "SELECT count(DISTINCT dst_title) FROM site_links")[1][0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_inlink_quantiles_within_one_percent_of_rank(spark):
    values = [r[1] for r in duck(FOLDER, IN_ENTRIES)[1]]
    for row in site.approx_inlink_quantiles(spark, FOLDER).collect():
        assert _rank_window(values, row.q, row.value, 0.01), row


def test_rank_quantiles_within_one_percent_of_rank(spark):
    from linkrank.plans.runs import crawl_run

    run = crawl_run(crawl.crawl_lines(spark, FOLDER))
    scores = [r.rank * run.n for r in run.states[8].collect()]
    for row in crawl.approx_rank_quantiles(spark, FOLDER).collect():
        assert _rank_window(scores, row.q, row.value, 0.01), row


def test_top_targets_bounds(spark):
    counts = dict(duck(FOLDER, "SELECT dst_title, count(DISTINCT link_id) FROM site_links GROUP BY ALL")[1])
    total = duck(FOLDER, "SELECT count(DISTINCT link_id) FROM site_links")[1][0][0]
    got = {r.dst_title: r.entries_est for r in site.approx_top_targets(spark, FOLDER).collect()}
    must = {t for t, c in counts.items() if c >= 0.001 * total}
    never = {t for t, c in counts.items() if c < 0.0005 * total}
    assert must <= set(got)
    assert not (never & set(got))
    for t, est in got.items():
        assert math.isclose(est, counts[t], abs_tol=0.0001 * total)
