"""Mixes the sources of a corpus to target weights by temperature.

A source's weight is its share of all tokens to the power ``alpha``, normalised.  An
``alpha`` of 1 keeps the shares as they are and 0 gives all sources the same weight.
It is found by bisection: the smallest at which no source is repeated more than
``most_repeats`` times as often as the largest one, or the one at which the weights
have the wanted entropy.

The weights are then realised within a budget of tokens.  A source is read in whole
passes, each a new permutation of its blocks, and the last pass ends with the block that
uses up the budget.  Without a budget, it is the smallest one at which every document is
used at least once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.joins import broadcast_if_small
from linkrank.llm.token_files import count_tokens, default_tokenizer
from linkrank.session import run_folder
from linkrank.sources.tables import read_table

MOST_REPEATS = 2.0
#: A source has at least ``LEAST_BLOCKS`` blocks, so that its last pass can end near the budget.
BLOCK_TOKENS, LEAST_BLOCKS = 16 << 20, 100


def weights(totals: dict[int, int], alpha: float) -> dict[int, float]:
    """The weight of a source of each size; ``totals`` says how many sources have that size."""
    whole = sum(t * n for t, n in totals.items())
    raw = {t: (t / whole) ** alpha for t in totals}
    norm = sum(raw[t] * n for t, n in totals.items())
    return {t: r / norm for t, r in raw.items()}


def find_alpha(totals: dict[int, int], most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> float:
    """The exponent that meets the wanted ``entropy`` (in nats), or else the limit on repeats."""

    def too_flat(alpha: float) -> bool:
        w = weights(totals, alpha)
        if entropy is not None:
            return -sum(n * w[t] * math.log(w[t]) for t, n in totals.items()) > entropy
        passes = [w[t] / t for t in totals]
        return max(passes) > most_repeats * min(passes)

    low, high = 0.0, 1.0
    if not totals or not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(
    docs: DataFrame,
    budget: float | None = None,
    most_repeats: float = MOST_REPEATS,
    entropy: float | None = None,
    seed: int = 6,
    tokenizer: str | None = None,
) -> DataFrame:
    """The rows of ``docs`` as often as the mixture uses them, with ``mix_pass`` and ``mix_place``.

    Ordered by ``mix_place`` (0 to 1), the sources alternate at their weights throughout.
    A null source is a source of its own; one without any tokens is used once.  Columns of
    ``docs`` named like the two new ones are replaced.  ``tokenizer`` is the file of the
    tokenizer that counts, by default that of the token files.
    """
    own = [c for c in docs.columns if c not in ("mix_pass", "mix_place")]
    key = F.xxhash64("doc_id", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long"))

    folder = run_folder(docs.sparkSession, "mixing")
    counted = count_tokens(docs.select("source", key.alias("key"), "text"), tokenizer or default_tokenizer())
    counted.withColumnRenamed("n_tokens", "size").write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    sizes = counted.groupBy("source").agg(F.sum("size").alias("total"))
    totals = {r["total"]: r["count"] for r in sizes.where("total > 0").groupBy("total").count().collect()}  # different sizes only
    weight = weights(totals, find_alpha(totals, most_repeats, entropy))
    if budget is None:
        budget = max((t / w for t, w in weight.items()), default=0.0)
    passes = docs.sparkSession.createDataFrame(
        [(0, 1.0), *((t, round(budget * w / t, 9)) for t, w in weight.items())], "total long, passes double"
    )
    blocks = F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("total") / BLOCK_TOKENS))
    plan = sizes.join(F.broadcast(passes), "total").select(F.col("source").alias("of"), "total", "passes", blocks.alias("blocks"))
    plan = broadcast_if_small(plan)

    placed = counted.join(plan, F.col("source").eqNullSafe(F.col("of")))
    placed = placed.groupBy("of", "total", "passes", "blocks", F.pmod("key", "blocks").alias("block")).agg(F.sum("size").alias("size"))
    turns = placed.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), (F.ceil("passes") - 1).cast("int"))))
    turn = Window.partitionBy("of", "mix_pass").orderBy(F.xxhash64("block", "mix_pass", F.lit(seed)), "block")
    before = F.coalesce(F.sum("size").over(turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.withColumn("before", before).withColumn("rank", F.row_number().over(turn) - 1)
    turns = turns.where("mix_pass + 1 <= passes or before < (passes - mix_pass) * total")
    place = (F.col("mix_pass") + F.col("rank") / F.col("blocks")) / F.col("passes")
    width = 1 / (F.col("blocks") * F.col("passes"))
    turns = turns.select(F.col("of").alias("_of"), F.col("block").alias("_of_block"), F.col("mix_pass"), place.alias("_begin"), width.alias("_width"))
    turns = broadcast_if_small(turns)

    of = plan.select(F.col("of").alias("_of"), F.col("blocks").alias("_blocks"))
    rows = docs.select(*own, key.alias("_key")).join(of, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    rows = rows.withColumn("_block", F.pmod("_key", "_blocks"))
    rows = rows.join(turns, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_of_block")))
    inside = F.pmod(F.xxhash64("_key", "mix_pass", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return rows.select(*own, "mix_pass", F.least(F.lit(1.0), F.col("_begin") + F.col("_width") * inside).alias("mix_place"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the mixture uses, in which pass and where."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_pass", "mix_place")
