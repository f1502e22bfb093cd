"""Rank-state lines, part-file folders, restarts and refusal to overwrite."""

import os
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from linkrank.functions.lines import rank_text, state_line, state_links, state_rank, state_title
from linkrank.plans.pipeline import rank_part_files, resume_from_state
from tests.graphs import F6, brute_force


def _state(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    return df.select(
        state_title("line").alias("title"), state_rank("line").alias("rank"), state_links("line").alias("links")
    )


def test_state_lines_parse_threshold_and_write_back(spark, scratch):
    lines = ["A\t0.5\tB", "B\t0.5000000000000001\tA\tC", "C\t9.5E-4", "D\t0.001\t"]
    state = _state(spark, lines)
    rows = {r.title: (r.rank, list(r.links)) for r in state.collect()}
    assert rows == {"A": (0.5, ["B"]), "B": (0.5000000000000001, ["A", "C"]), "C": (9.5e-4, []), "D": (0.001, [])}
    above = [r.title for r in state.where(F.col("rank") > F.lit(5.0 / 10)).collect()]
    assert above == ["B"]
    written = {r.title: r.line for r in state.select("title", state_line("title", "rank", "links").alias("line")).collect()}
    assert written == {"A": "A\t0.5\tB", "B": "B\t0.5000000000000001\tA\tC", "C": "C\t9.5E-4", "D": "D\t0.001"}


def _java_text(x: float) -> str:
    """Shortest round-trip digits in Java's layout: plain from 1e-3 up to 1e7, else d.dddE<exp>."""
    if 1e-3 <= x < 1e7:
        return repr(x)
    _, digits, exp = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    return f"{ds[0]}.{ds[1:] or '0'}E{exp + len(ds) - 1}"


def test_rank_text_is_shortest_round_trip(spark):
    rnd = random.Random(7)
    values = [0.001, 9.5e-4, 1.25e-7, 0.1 + 0.2, 1e7, 123456.789, 2.0 ** -40]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(62) | (0x3E0 << 52)))[0] for _ in range(300)]
    values += [rnd.random() * 10 ** rnd.randint(-9, 0) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "rank double").select("rank", rank_text("rank").alias("t"))
    for row in df.collect():
        assert float(row.t) == row.rank
        assert row.t == _java_text(row.rank), (row.rank, row.t)


def _write_parts(folder, parts: dict[str, list[str]], newline="\n", final_newline=True):
    os.makedirs(folder, exist_ok=True)
    for name, lines in parts.items():
        text = newline.join(lines) + (newline if final_newline and lines else "")
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_later_file_wins_and_empty_input(spark, scratch):
    _write_parts(f"{scratch}/in", {"part-00000": ["A\tB"], "part-00001": ["A\tC"]})
    result = rank_part_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert result.n == 2
    assert [list(r.links) for r in result.run.pages.collect()] == [["C"]]
    _write_parts(f"{scratch}/empty", {"part-00000": []})
    empty = rank_part_files(spark, f"{scratch}/empty", f"{scratch}/out2")
    assert empty.n == 0
    assert spark.read.text(f"{scratch}/out2/num_nodes").first().value == "0"
    assert empty.reports.count() == 0


def test_later_line_wins_across_splits(spark, scratch):
    lines = [f"T\tX{i}" for i in range(2000)] + ["X1\t"]
    _write_parts(f"{scratch}/in", {"part-00000": lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        result = rank_part_files(spark, f"{scratch}/in", f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pages = {r.title: list(r.links) for r in result.run.pages.collect()}
    assert pages["T"] == ["X1999"]
    assert result.n == 2001


def test_existing_output_is_refused_and_untouched(spark, scratch):
    _write_parts(f"{scratch}/in", {"part-00000": ["A\tB", "B\tA"]})
    os.makedirs(f"{scratch}/out")
    with open(f"{scratch}/out/keep", "w") as fh:
        fh.write("x")
    with pytest.raises(FileExistsError):
        rank_part_files(spark, f"{scratch}/in", f"{scratch}/out")
    assert os.listdir(f"{scratch}/out") == ["keep"]


def test_stop_save_restart_equals_straight_run(spark, scratch):
    parts = {"part-00000": F6}
    _write_parts(f"{scratch}/in", parts)
    full = rank_part_files(spark, f"{scratch}/in", f"{scratch}/out")
    resumed = resume_from_state(spark, f"{scratch}/out/states/iter3", 3, full.n, f"{scratch}/again")
    straight = {r.title: r.rank for r in full.run.ranked(8).collect()}
    again = {r.title: r.rank for r in resumed.run.ranked(8).collect()}
    assert straight.keys() == again.keys()
    for t in straight:
        assert again[t] == pytest.approx(straight[t], rel=1e-13)
    expected = brute_force(F6)[8]
    for t in expected:
        assert again[t] == pytest.approx(expected[t], rel=1e-12)
    assert spark.read.text(f"{scratch}/again/iter8.out").count() == 2


def test_command_line_rank(spark, scratch, capsys):
    from linkrank.__main__ import main

    _write_parts(f"{scratch}/in", {"part-00000": F6})
    main(["rank", f"{scratch}/in", f"{scratch}/out"])
    assert "N = 24" in capsys.readouterr().out
    assert spark.read.text(f"{scratch}/out/iter8.out").count() == 2


def test_bad_line_fails_before_any_output(spark, scratch):
    from tests.graphs import lines_frame
    from linkrank.plans.pipeline import rank_lines

    with pytest.raises(Exception, match="line without a tab: B no tab"):
        rank_lines(lines_frame(spark, ["A\tB", "B no tab"]), f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
