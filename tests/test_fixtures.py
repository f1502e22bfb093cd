"""Ranks, reports and parsing on small hand-made graphs."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.operators.adjacency import parse_adjacency
from linkrank.plans.pipeline import rank_lines
from linkrank.plans.runs import crawl_pages, start_run
from tests.graphs import F1, F2, F3, F4, F5, F6, F7, brute_force, lines_frame, parse

EXPECTED = {
    "F1": (F1, {"A": (0.250000005960464, 0.370440184297621), "B": (0.143750002980232, 0.200365604870237),
                "C": (0.568750014901161, 0.391694326466667), "D": (0.0375, 0.0375)}),
    "F2": (F2, {t: (0.191666670640310, 0.087218771047083) for t in "ABC"}),
    "F3": (F3, {"A": (0.429166676600774, 0.234441090654408), "B": (0.358333341280619, 0.210838864925054)}),
    "F4": (F4, {t: (0.250000005960464, 0.250000028908631) for t in "ABC"}),
    "F5": (F5, {"H": (0.875000023841858, 0.875000115634526), **{f"S{i}": (0.025, 0.025) for i in range(1, 6)}}),
    "F7": (F7, {"A": (1.000000023841858, 1.000000115634526)}),
}


def _ranks(result, k):
    return {r.title: r.rank for r in result.run.ranked(k).collect()}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_fixture_ranks(spark, scratch, name):
    lines, expected = EXPECTED[name]
    result = rank_lines(lines_frame(spark, lines), f"{scratch}/out")
    first, last = _ranks(result, 1), _ranks(result, 8)
    assert set(first) == set(expected)
    for title, (r1, r8) in expected.items():
        assert first[title] == pytest.approx(r1, abs=1e-12)
        assert last[title] == pytest.approx(r8, abs=1e-12)


def test_plain_damping_would_be_caught(spark, scratch):
    # The float-widened damping moves F1 by about 1e-7 relative to plain 0.85.
    result = rank_lines(lines_frame(spark, F1), f"{scratch}/out")
    assert abs(_ranks(result, 1)["A"] - (0.15 / 4 + 0.85 * (0.25 / 2 + 0.25))) > 1e-9


def test_f6_reports_and_ties(spark, scratch):
    result = rank_lines(lines_frame(spark, F6), f"{scratch}/out")
    assert result.n == 24
    rows = result.reports.collect()
    assert sorted(r.title for r in rows if r.iteration == 1) == ["A", "B", "Z"]
    assert sorted(r.title for r in rows if r.iteration == 8) == ["A", "B"]
    first = spark.read.text(f"{scratch}/out/iter1.out").collect()
    assert [r.value.split("\t")[0] for r in first][0] == "Z"


def test_report_needs_more_than_five_lines(spark, scratch):
    small = ["H\tH", "S1\tH", "S2\tH", "S3\tH", "S4\tH"]
    result = rank_lines(lines_frame(spark, small), f"{scratch}/out")
    assert result.reports.count() == 0
    f5 = rank_lines(lines_frame(spark, F5), f"{scratch}/out5")
    assert {(r.iteration, r.title) for r in f5.reports.collect()} == {(1, "H"), (8, "H")}


def test_last_line_in_file_order_wins(spark, scratch):
    frame = lines_frame(spark, ["A\tB", "A\tC", "B\t"], files=["part-00001", "part-00000", "part-00000"])
    result = rank_lines(frame, f"{scratch}/out")
    pages = {r.title: r.links for r in result.run.pages.collect()}
    assert pages["A"] == ["B"]  # part-00001 comes after part-00000
    assert result.n == 3


def test_every_rank_at_least_teleport_share(spark, scratch):
    result = rank_lines(lines_frame(spark, F6), f"{scratch}/out")
    for k in range(1, 9):
        low = result.run.states[k].agg(F.min("rank")).first()[0]
        assert low >= 0.15 / 24 - 1e-18


@pytest.mark.parametrize(
    "line,title,links",
    [
        ("A\tB\tC", "A", ["B", "C"]),
        ("A\t", "A", []),
        ("A\t\t\t", "A", []),
        ("A\tB\t\t", "A", ["B"]),
        ("A\t\tB", "A", ["", "B"]),
        ("\tB", "", ["B"]),
        ("\t", "", []),
        ("#\t$\t0.5", "#", ["$", "0.5"]),
        ('São Paulo\t a \tA\tx"y', "São Paulo", [" a ", "A", 'x"y']),
    ],
)
def test_parse_adjacency_line(spark, line, title, links):
    row = parse_adjacency(lines_frame(spark, [line])).select("title", "links").first()
    assert (row.title, list(row.links)) == (title, links)


@pytest.mark.parametrize("line", ["A", ""])
def test_line_without_tab_fails_quoting_it(spark, line):
    frame = lines_frame(spark, ["B\tA", line])
    with pytest.raises(Exception, match="line without a tab"):
        parse_adjacency(frame).collect()


def test_brute_force_agrees_on_fixtures(spark, scratch):
    for i, lines in enumerate([F1, F2, F3, F4, F5, F6, F7]):
        expected = brute_force(lines)
        result = rank_lines(lines_frame(spark, lines), f"{scratch}/out{i}")
        for k in (1, 4, 8):
            got = _ranks(result, k)
            assert set(got) == set(expected[k])
            for t, r in expected[k].items():
                assert got[t] == pytest.approx(r, rel=1e-12)


def test_until_stable_matches_plain_loop(spark, scratch):
    from linkrank.operators.rank import run_until_stable

    lines = F6
    ranks = brute_force(lines, 0)[0]
    pages = {t: l for t, l in (parse(x) for x in lines)}
    expected_steps = None
    for k in range(1, 201):
        votes = {t: 0.0 for t in pages}
        for src, links in pages.items():
            for dst in links:
                if dst in votes:
                    votes[dst] += ranks[src] / len(links)
        new = {t: 0.15 / len(lines) + 0.8500000238418579 * votes[t] for t in pages}
        change = sum(abs(new[t] - ranks[t]) for t in pages)
        ranks = new
        if change < 1e-9:
            expected_steps = k
            break
    run = start_run(crawl_pages(lines_frame(spark, lines)), len(lines))
    state, steps = run_until_stable(run.graph, run.states[0], 1e-9, 200, folder=f"{scratch}/loop", reset_every=3)
    assert abs(steps - expected_steps) <= 1
    got = {r.title: r.rank for r in run.graph.names.join(state, "id").collect()}
    for t, r in ranks.items():
        assert got[t] == pytest.approx(r, abs=1e-9)


def test_rank_mass_law(spark):
    from linkrank.plans import crawl
    from tests.conftest import data_dir

    folder = data_dir("odd")
    rows = sorted(crawl.rank_mass_by_iteration(spark, folder).collect(), key=lambda r: r.iteration)
    n = crawl.crawl_lines(spark, folder).count()
    pages = crawl.crawl_adjacency(spark, folder).count()
    previous = pages / n
    for r in rows:
        expected = 0.15 * pages / n + 0.8500000238418579 * (previous - r.dangling_loss - r.red_loss)
        assert r.total_rank == pytest.approx(expected, rel=1e-12)
        previous = r.total_rank
