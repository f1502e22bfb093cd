"""Reports over ranks: thresholds, orderings, positions and top-k lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.params import RankParams
from linkrank.session import cut_lineage


def filter_significant(ranked: DataFrame, n: int, params: RankParams = RankParams()) -> DataFrame:
    """Rows whose rank is strictly above ``factor / N`` (unrounded compare)."""
    if not n:
        return ranked.where(F.lit(False))
    return ranked.where(F.col("rank") > F.lit(params.factor / n))


def rank_order() -> list[Column]:
    """Rank descending, then title ascending in binary (code point) order."""
    return [F.col("rank").desc(), F.col("title").asc()]


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add a 1-based gapless position in ``order``, which must be a total order.

    Distributed: a range sort spreads the rows over partitions, each row
    takes its index within its partition, and one small table of partition
    sizes (one row per partition) turns indices into global positions.
    No step moves all rows into a single task.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumns(
        {"_part": F.shiftright("_mid", 33), "_idx": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("bigint")
    )
    return out.drop("_mid", "_part", "_idx", "_offset")


def top_rows(df: DataFrame, k: int, order: list[Column], name: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``name`` = 1..k.

    The limit is the feature here: each task keeps its own best ``k`` and
    only those are merged, so at most ``k`` rows per task move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(df: DataFrame, group: str, k: int, order: list[Column], name: str = "place") -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, with ``name`` = 1..k.

    The row-number filter is planned as a partial group limit before the
    shuffle, so a group with many rows sends at most ``k`` per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= F.lit(k))


def snapshots(ranked_by_iteration: dict[int, DataFrame], n: int, params: RankParams = RankParams()) -> DataFrame:
    """``iteration, title, rank`` of the reported pages of chosen iterations."""
    parts = [
        filter_significant(df, n, params).select(F.lit(k).cast("int").alias("iteration"), "title", "rank")
        for k, df in sorted(ranked_by_iteration.items())
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
