"""Approximate aggregates with stated error bounds, all mergeable sketches.

Each sketch is built per task and merged, so no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def quantile_rows(df: DataFrame, column: str, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``q, value`` per requested quantile of ``column`` (rank error 1/accuracy)."""
    arr = F.percentile_approx(F.col(column).cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy)
    values = df.agg(arr.alias("values"))
    zipped = values.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))).alias("z"))
    return zipped.select(F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"))


def approx_distinct(df: DataFrame, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: an estimate of the distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("estimate"))


def frequent_items(df: DataFrame, column: str, max_items: int, k: int) -> DataFrame:
    """``item, count_est, total``: frequent values from a mergeable items sketch.

    Uses Spark's ``approx_top_k`` aggregate (a frequent-items sketch that
    tracks up to ``max_items`` values per task and merges the summaries).
    """
    sketch = F.expr(f"approx_top_k({column}, {int(k)}, {int(max_items)})")
    summary = df.agg(sketch.alias("top"), F.count(F.lit(1)).alias("total"))
    return summary.select(F.explode("top").alias("t"), "total").select(
        F.col("t.item").alias("item"), F.col("t.count").cast("double").alias("count_est"), "total"
    )
