"""Score grading and percentage labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bound of each grade band, best first; anything valid below the last
# bound is an F.
GRADE_BANDS: tuple[tuple[str, float], ...] = (("A", 0.9), ("B", 0.8), ("C", 0.7), ("D", 0.6))
FAIL_GRADE = "F"


def score_is_valid(score: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """True when ``score`` is a number (not null, not NaN) within ``[low, high]``."""
    return F.coalesce(~F.isnan(score) & (score >= F.lit(low)) & (score <= F.lit(high)), F.lit(False))


def grade_band(score: Column, bands: tuple[tuple[str, float], ...] = GRADE_BANDS,
               fail: str = FAIL_GRADE) -> Column:
    """Grade of a valid score, comparing as doubles; null for invalid scores."""
    score = score.cast("double")
    expr = F.when(~score_is_valid(score), F.lit(None).cast("string"))
    for grade, bound in bands:
        expr = expr.when(score >= F.lit(bound), F.lit(grade))
    return expr.otherwise(F.lit(fail))


def percent_label(rate: Column, decimals: int = 1) -> Column:
    """A share from 0 to 1 written as a percentage, rounding halves to even.

    ``0.0625`` gives ``6.2%`` and ``0`` gives ``0.0%``.
    """
    return F.format_string(f"%.{decimals}f%%", F.bround(rate.cast("double") * 100, decimals))
