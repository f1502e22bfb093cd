"""DuckDB SQL stating the results of the jobs that plain SQL can express.

Each ``<job>.sql`` file in this folder computes, over the input tables
registered as views under their names, the rows the job of the same name
returns.  They serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every SQL file in the ``sql`` folder."""
    if not HERE.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
