"""Constants of the rank recurrence.

A step gives page p the rank ``teleport / N + damping * sum(r(q) / deg(q))``
over the link entries q -> p.  The damping factor is the single-precision
value 0.85 widened to double precision, and the teleport term is its own
literal 0.15 (the two add up to slightly more than 1).  N is the number of
input lines, which is not always the number of pages.
"""

from __future__ import annotations

from dataclasses import dataclass

# float32(0.85) widened to float64; the recurrence uses this exact value.
DAMPING = 0.8500000238418579
# Teleport share, written as its own literal rather than 1 - DAMPING.
TELEPORT = 0.15
# Pages are reported when their rank is strictly above FACTOR / N.
FACTOR = 5.0
# Number of synchronous steps in a standard run.
ITERATIONS = 8
# Steps after which a standard run writes a report.
REPORTED = (1, 8)


@dataclass(frozen=True)
class RankParams:
    """Parameters of one ranking run; the defaults are the standard run."""

    iterations: int = ITERATIONS
    damping: float = DAMPING
    teleport: float = TELEPORT
    factor: float = FACTOR
    reported: tuple[int, ...] = REPORTED

    def threshold(self, n: int) -> float:
        """Rank a page must exceed to be reported for a run over N lines."""
        return self.factor / n if n else float("inf")
