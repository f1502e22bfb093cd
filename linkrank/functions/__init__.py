"""Column expressions for the text formats the ranking reads and writes."""

from linkrank.functions.lines import (
    adjacency_line,
    adjacency_links,
    adjacency_title,
    has_tab,
    rank_text,
    state_line,
    state_links,
    state_rank,
    state_title,
)

__all__ = [
    "adjacency_line",
    "adjacency_links",
    "adjacency_title",
    "has_tab",
    "rank_text",
    "state_line",
    "state_links",
    "state_rank",
    "state_title",
]
