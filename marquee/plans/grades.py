"""Grading of typed scores (``grade_inputs``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.grades import grade_band, score_is_valid
from marquee.functions.numbers import parse_decimal_text
from marquee.plans.tables import load

INVALID = "invalid"


def grade_scores(df: DataFrame, score: Column, id_col: str = "entry_id") -> DataFrame:
    """(id, score, is_valid, grade) for a double ``score`` column expression."""
    s = score.cast("double")
    return df.select(
        F.col(id_col),
        s.alias("score"),
        score_is_valid(s).alias("is_valid"),
        grade_band(s).alias("grade"),
    )


def grade_counts(graded: DataFrame) -> DataFrame:
    """Entries per grade, invalid entries under ``invalid``; empty grades absent."""
    label = F.when(F.col("is_valid"), F.col("grade")).otherwise(F.lit(INVALID))
    return graded.groupBy(label.alias("grade")).agg(F.count("*").alias("entries"))


def score_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = load(spark, tables_dir, "grade_inputs")
    return grade_scores(inputs, parse_decimal_text(F.col("score_text")))


def grade_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_counts(score_grade(spark, tables_dir))
