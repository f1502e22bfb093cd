"""Parsing and formatting of adjacency and rank-state lines.

Adjacency line: ``title<TAB>link<TAB>link...``; a page without links is
``title<TAB>``.  Rank-state line: ``title<TAB>rank<TAB>link...``; a page
without links is ``title<TAB>rank`` (older files also end it with a tab).

Field rules: the title is the text before the first tab.  The remaining
fields are split at every tab; trailing empty fields are dropped and inner
empty fields are kept as links to the empty title.  Nothing is trimmed,
case-folded or normalised.  All helpers are built-in expressions, so they
run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip_trailing_tabs(c: Column) -> Column:
    return F.rtrim(c, F.lit(TAB))


def _after_first_tab(line: Column) -> Column:
    return F.substr(line, F.instr(line, TAB) + F.lit(1))


def _fields(text: Column) -> Column:
    """Tab-separated fields of ``text`` after dropping trailing empty ones."""
    trimmed = _strip_trailing_tabs(text)
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, TAB, -1)
    )


def has_tab(line: Column | str) -> Column:
    """True when the line holds at least one tab (null for a null line)."""
    return F.instr(_col(line), TAB) > F.lit(0)


def _checked(line: Column, value: Column, what: str) -> Column:
    message = F.concat(F.lit(f"{what} line without a tab: "), F.coalesce(line, F.lit("<null>")))
    return F.when(has_tab(line), value).otherwise(F.raise_error(message))


def adjacency_title(line: Column | str, strict: bool = True) -> Column:
    """Title of an adjacency line; a line without a tab fails the query when strict."""
    line = _col(line)
    title = F.substring_index(line, TAB, 1)
    return _checked(line, title, "adjacency") if strict else title


def adjacency_links(line: Column | str, strict: bool = True) -> Column:
    """Ordered link list of an adjacency line, ``[]`` for a page without links."""
    line = _col(line)
    links = _fields(_after_first_tab(line))
    return _checked(line, links, "adjacency") if strict else links


def state_title(line: Column | str) -> Column:
    """Title of a rank-state line."""
    line = _col(line)
    return _checked(line, F.substring_index(line, TAB, 1), "rank state")


def _state_fields(line: Column) -> Column:
    return F.split(_strip_trailing_tabs(_after_first_tab(line)), TAB, -1)


def state_rank(line: Column | str) -> Column:
    """Rank of a rank-state line as the nearest double (plain or exponent form)."""
    line = _col(line)
    return _checked(line, F.element_at(_state_fields(line), 1).cast("double"), "rank state")


def state_links(line: Column | str) -> Column:
    """Links of a rank-state line: the fields after the rank, ``[]`` if none."""
    line = _col(line)
    fields = _state_fields(line)
    links = F.when(F.size(fields) > F.lit(1), F.slice(fields, 2, F.size(fields) - F.lit(1))).otherwise(
        F.array().cast("array<string>")
    )
    return _checked(line, links, "rank state")


def rank_text(rank: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double.

    Spark's double-to-string cast uses exponent form (``9.5E-4``) below 0.001
    and at or above 10^7.  On some Java versions it writes one digit more than
    needed for a few values, so the last digit is rounded away wherever the
    rest still reads back as the same double.
    """
    rank = _col(rank)
    text = rank.cast("string")
    digits = F.substring_index(text, "E", 1)
    decimals = F.length(digits) - F.instr(digits, ".")
    rounded = F.printf(F.concat(F.lit("%."), decimals - F.lit(1), F.lit("f")), digits.try_cast("double"))
    shorter = F.concat(F.regexp_replace(rounded, r"(\.\d+?)0+$", "$1"), F.substr(text, F.length(digits) + F.lit(1)))
    return F.when((decimals > F.lit(1)) & (shorter.try_cast("double") == rank), shorter).otherwise(text)


def _held(line: Column, title: Column, links: Column | None = None, what: str = "adjacency") -> Column:
    """``line``, unless it could not be read back: titles hold tabs or line breaks, or the last link is empty.

    A carriage return ends a line too when text is read.
    """
    titles = title if links is None else F.concat_ws("", title, links)
    damaged = titles.contains(TAB) | titles.contains("\n") | titles.contains("\r")
    if links is not None:
        damaged |= F.coalesce(F.get(links, F.size(links) - F.lit(1)) == F.lit(""), F.lit(False))
    message = F.concat(F.lit(f"{what} line can't hold the titles of page: "), title)
    return F.when(damaged, F.raise_error(message)).otherwise(line)


def adjacency_line(title: Column | str, links: Column | str) -> Column:
    """``title<TAB>link...``; a page without links becomes ``title<TAB>``.

    A title that a line can't carry fails the query.
    """
    title, links = _col(title), _col(links)
    return _held(F.concat(title, F.lit(TAB), F.array_join(links, TAB)), title, links)


def ranking_line(title: Column | str, rank: Column | str) -> Column:
    """``title<TAB>rank``; a title that a line can't carry fails the query."""
    title = _col(title)
    return _held(F.concat(title, F.lit(TAB), rank_text(rank)), title, what="ranking")


def state_line(title: Column | str, rank: Column | str, links: Column | str) -> Column:
    """``title<TAB>rank<TAB>link...``; a page without links becomes ``title<TAB>rank``.

    A title that a line can't carry fails the query.
    """
    title, links = _col(title), _col(links)
    head = F.concat(title, F.lit(TAB), rank_text(rank))
    line = F.when(F.size(links) > F.lit(0), F.concat(head, F.lit(TAB), F.array_join(links, TAB))).otherwise(head)
    return _held(line, title, links, "rank state")
