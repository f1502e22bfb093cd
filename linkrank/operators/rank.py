"""Damped rank steps over a prepared :class:`LinkGraph`.

A rank state is ``id, rank`` with one row per page, hash-partitioned by
``id``.  One step:

1. joins the state to the link lists on the source id (both sides share their
   partitioning, so no exchange);
2. weighs each edge ``rank * mult / deg`` and sums the votes per target,
   with a map-side partial sum, so a hub that receives a large share of
   all links still gets at most one row per map task (the only shuffle);
3. left-joins the sums to every page (co-partitioned again) and applies
   ``teleport / N + damping * votes``; a page nobody links to gets exactly
   ``teleport / N``.

Rank held by pages without links, and votes for titles that are no page,
are lost; ranks are never renormalised.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import LinkGraph, each_target
from linkrank.params import RankParams
from linkrank.session import cut_lineage, run_folder


def initial_state(graph: LinkGraph) -> DataFrame:
    """Iteration 0: every page at ``1 / N``."""
    start = 1.0 / graph.n if graph.n else 0.0
    return graph.vertices.select("id", F.lit(start).alias("rank"))


def edge_votes(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """``src, dst, vote``: the rank each resolved edge carries in the next step."""
    vote = (F.col("rank") * F.col("mult") / F.col("deg")).alias("vote")
    ranks = state.select(F.col("id").alias("src"), "rank")
    votes = each_target(ranks.hint("shuffle_hash").join(graph.lists, "src")).select("src", "dst", vote)
    heavy_ranks = ranks.join(F.broadcast(graph.heavy_ids.select(F.col("id").alias("src"))), "src")
    return votes.unionByName(graph.heavy_edges.join(F.broadcast(heavy_ranks), "src").select("src", "dst", vote))


def vote_sums(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """``dst, votes``: summed votes per target page that receives any."""
    return edge_votes(graph, state).groupBy("dst").agg(F.sum("vote").alias("votes"))


def damped_update(votes: DataFrame | str, n: int, params: RankParams) -> F.Column:
    """``teleport / N + damping * votes`` with missing votes counted as 0."""
    v = F.col(votes) if isinstance(votes, str) else votes
    base = params.teleport / n if n else 0.0
    return F.lit(base) + F.lit(params.damping) * F.coalesce(v, F.lit(0.0))


def rank_step(graph: LinkGraph, state: DataFrame, params: RankParams = RankParams()) -> DataFrame:
    """The state after one more step (lazy; see :func:`run_steps`)."""
    sums = vote_sums(graph, state)
    return (
        state.select("id")
        .join(sums.hint("shuffle_hash"), F.col("id") == F.col("dst"), "left")
        .select("id", damped_update("votes", graph.n, params).alias("rank"))
    )


def run_steps(
    graph: LinkGraph,
    state: DataFrame,
    steps: int,
    params: RankParams = RankParams(),
    first: int = 1,
    on_state: Callable[[int, DataFrame], None] | None = None,
) -> list[DataFrame]:
    """Run ``steps`` synchronous steps from ``state``; return every new state.

    Each new state is cut from its lineage with a reliable checkpoint, so a
    lost executor recomputes at most one step, and the plan of a step never
    grows with the number of steps before it.  ``on_state(k, state)`` is
    called after iteration ``k`` (numbered from ``first``), for example to
    save the state as a recovery point.
    """
    states = []
    for k in range(first, first + steps):
        state = cut_lineage(rank_step(graph, state, params), graph.partitions)
        if on_state is not None:
            on_state(k, state)
        states.append(state)
    return states


def titled(graph: LinkGraph, state: DataFrame) -> DataFrame:
    """``id, title, rank`` (co-partitioned join, no exchange)."""
    return state.join(graph.names, "id").select("id", "title", "rank")


def run_until_stable(
    graph: LinkGraph,
    state: DataFrame,
    tolerance: float,
    max_steps: int,
    params: RankParams = RankParams(),
    folder: str | None = None,
    reset_every: int = 10,
) -> tuple[DataFrame, int]:
    """Step until the L1 change of one step is below ``tolerance``.

    Returns the state after the first such step (or after ``max_steps``)
    and its step number.  Each step's checkpoint carries the per-page
    change, so the convergence test reads one checkpoint and joins nothing.

    A checkpoint still remembers the plan it came from (Spark keeps it for
    size estimates), so a long loop would carry an ever longer chain of
    plans.  Every ``reset_every`` steps the state is therefore written as
    Parquet under ``folder`` and read back, which starts a fresh chain.
    """
    spark = state.sparkSession
    folder = folder or run_folder(spark, "until-stable")
    steps = 0
    while steps < max_steps:
        sums = vote_sums(graph, state).hint("shuffle_hash")
        new = damped_update("votes", graph.n, params)
        moved = state.join(sums, F.col("id") == F.col("dst"), "left").select(
            "id", new.alias("rank"), F.abs(new - F.col("rank")).alias("delta")
        )
        checked = cut_lineage(moved, graph.partitions)
        steps += 1
        change = checked.agg(F.sum("delta")).first()[0]
        state = checked.select("id", "rank")
        if change is None or change < tolerance:
            break
        if steps % reset_every == 0:
            path = f"{folder}/state-{steps}"
            state.write.mode("errorifexists").parquet(path)
            state = cut_lineage(spark.read.parquet(path).repartition(graph.partitions, "id"))
    return state, steps
