"""Title-keyed building blocks of one rank step over a rank state.

A rank state here is ``title, rank, links``.  These operators express one
step directly on titles: emit votes, drop votes for titles without a page,
sum them per target, attach the sums to every page and apply the damped
update.  Multi-step runs use the id-keyed loop in :mod:`linkrank.operators.rank`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.rank import damped_update
from linkrank.params import RankParams


def link_votes(state: DataFrame) -> DataFrame:
    """``src, dst, vote``: one row per link entry, ``rank / out-degree``.

    The out-degree counts every entry (repeats, self-links, entries to
    titles without a page).  Pages without links emit nothing, so no
    division by zero can occur.
    """
    exploded = state.select(
        F.col("title").alias("src"), "rank", F.size("links").alias("deg"), F.explode("links").alias("dst")
    )
    return exploded.select("src", "dst", (F.col("rank") / F.col("deg")).alias("vote"))


def sum_votes(votes: DataFrame) -> DataFrame:
    """``title, votes`` per target, with a map-side partial sum."""
    return votes.groupBy(F.col("dst").alias("title")).agg(F.sum("vote").alias("votes"))


def attach_votes(pages: DataFrame, sums: DataFrame) -> DataFrame:
    """Every page with its vote sum, ``0.0`` when nothing links to it."""
    return pages.join(sums, "title", "left").withColumn("votes", F.coalesce("votes", F.lit(0.0)))


def state_step(state: DataFrame, n: int, params: RankParams = RankParams()) -> DataFrame:
    """``title, rank, links`` after one damped step from ``state``."""
    sums = sum_votes(link_votes(state))
    return attach_votes(state.select("title", "links"), sums).select(
        "title", damped_update("votes", n, params).alias("rank"), "links"
    )
