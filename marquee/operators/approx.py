"""Sketch-based aggregates for inputs too large to count exactly.

Both sketches are mergeable: every task builds its own and only the
sketches cross the shuffle, whatever the number of rows or distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: 2**14 registers give a relative standard
# error near 0.8%.  Small cardinalities are counted exactly by the sketch's
# list and set modes.
HLL_LG_K = 14
# Items tracked per frequent-items sketch; counts are exact while the number
# of distinct values stays below it, and the error bound shrinks with it.
TOP_K_TRACKED = 100_000


def approx_distinct(df: DataFrame, column: str, alias: str = "approx_distinct", lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: an HLL estimate of the distinct non-null values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_top(df: DataFrame, column: str, k: int = 10, tracked: int = TOP_K_TRACKED,
               value_col: str | None = None, count_col: str = "n_estimate") -> DataFrame:
    """Up to ``k`` most frequent non-null values of ``column`` with estimated counts."""
    value_col = value_col or column
    top = df.where(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {int(k)}, {int(tracked)})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("string").alias(value_col), F.col("t.count").cast("double").alias(count_col)
    )
