"""Random small graphs: the distributed run equals the plain recurrence."""

import string

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.plans.runs import crawl_pages, start_run
from tests.graphs import brute_force, lines_frame

TITLES = st.text(alphabet=string.ascii_letters[:4] + " é", min_size=0, max_size=2)


@st.composite
def graphs(draw):
    titles = draw(st.lists(TITLES, min_size=1, max_size=8))
    lines = []
    for t in titles:
        links = draw(st.lists(TITLES, max_size=5))
        tail = "\t" * draw(st.integers(0, 2))
        lines.append("\t".join([t, *links]) + ("\t" if not links else "") + tail)
    return lines


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=graphs(), partitions=st.sampled_from([1, 3, 8]))
def test_run_matches_recurrence(spark, lines, partitions):
    frame = lines_frame(spark, lines)
    run = start_run(crawl_pages(frame), len(lines), partitions=partitions).extend(3)
    expected = brute_force(lines, 3)
    for k in (1, 3):
        got = {r.title: r.rank for r in run.ranked(k).collect()}
        assert got.keys() == expected[k].keys()
        for t, r in expected[k].items():
            assert got[t] == pytest.approx(r, rel=1e-12, abs=1e-15)
        mass = sum(got.values())
        assert mass <= 1.0 + 1e-6
