"""Small hand-made link graphs and a plain-Python rank recurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DAMPING = 0.8500000238418579

# Each fixture is a list of adjacency lines ("\t" separates fields).
F1 = ["A\tB\tC", "B\tC", "C\tA", "D\tC"]
F2 = ["A\tB\tX", "B\tA\tC", "C\t"]
F3 = ["A\tA\tB\tB", "B\t\tA\t\t"]
F4 = ["A\tB", "B\tA", "C\tB", "A\tC"]
F5 = ["H\tH"] + [f"S{i}\tH" for i in range(1, 6)]
F6 = (
    ["A\tA", "B\tB", "Z\tY", "Y\t"]
    + [f"a{i}\tA" for i in range(1, 7)]
    + [f"b{i}\tB" for i in range(1, 7)]
    + [f"z{i}\tZ" for i in range(1, 9)]
)
F7 = ["A\tA"]


def lines_frame(spark: SparkSession, lines: list[str], files: list[str] | None = None) -> DataFrame:
    """``line_id, file_name, line_no, line`` rows; all lines in one file unless given."""
    rows = []
    counters: dict[str, int] = {}
    for i, line in enumerate(lines):
        name = files[i] if files else "part-00000"
        rows.append((i, name, counters.get(name, 0), line))
        counters[name] = counters.get(name, 0) + 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def parse(line: str) -> tuple[str, list[str]]:
    title, _, rest = line.partition("\t")
    rest = rest.rstrip("\t")
    return title, (rest.split("\t") if rest else [])


def brute_force(lines: list[str], steps: int = 8) -> list[dict[str, float]]:
    """Ranks after each of ``steps`` steps, straight from the recurrence."""
    n = len(lines)
    pages: dict[str, list[str]] = {}
    for line in lines:
        title, links = parse(line)
        pages[title] = links
    ranks = {t: 1.0 / n for t in pages}
    out = [dict(ranks)]
    for _ in range(steps):
        votes = {t: 0.0 for t in pages}
        for src, links in pages.items():
            for dst in links:
                if dst in votes:
                    votes[dst] += ranks[src] / len(links)
        ranks = {t: 0.15 / n + DAMPING * votes[t] for t in pages}
        out.append(dict(ranks))
    return out
