"""Seed, staging and mart models over the cleaned catalogue, and their tests.

The seed is the cleaned CSV read back with the cleaned types.  Staging
trims text, narrows the year and keeps eight columns; the mart groups
staging rows by normalised country.  ``mart(staging(seed))`` is one plan
with one aggregation.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import try_cast_iso_timestamp
from marquee.functions.text import blank_to_unknown, trim_space_separators
from marquee.operators.quality import model_test_results, raise_on_failed_tests
from marquee.sources.csv import read_csv, write_csv
from marquee.sources.store import read_table, write_table
from marquee.workspace import materialize

logger = logging.getLogger(__name__)

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def strict_int(col_name: str) -> F.Column:
    """``col_name`` as a 32-bit integer; a value that does not fit fails the query."""
    c = F.col(col_name)
    fits = c.isNull() | c.between(_INT_MIN, _INT_MAX)
    return F.when(fits, c.cast("int")).otherwise(
        F.raise_error(F.format_string("%s value %s does not fit a 32-bit integer", F.lit(col_name), c.cast("string")))
    )


def _as_timestamp(df: DataFrame, name: str) -> F.Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return try_cast_iso_timestamp(F.col(name))
    return F.col(name).cast("timestamp_ntz")


def staging_titles(seed: DataFrame) -> DataFrame:
    """The staging model: eight columns of the seed rows that have a title.

    ``show_id`` as text; ``title``, ``type`` and ``country`` trimmed of
    Unicode space separators; ``release_year`` as a 32-bit integer (an error
    if it does not fit); ``date_added`` as a timestamp without zone;
    ``listed_in`` and ``description`` unchanged.
    """
    return seed.where(F.col("title").isNotNull()).select(
        F.col("show_id").cast("string").alias("show_id"),
        trim_space_separators(F.col("title")).alias("title"),
        trim_space_separators(F.col("type")).alias("type"),
        trim_space_separators(F.col("country")).alias("country"),
        strict_int("release_year").alias("release_year"),
        _as_timestamp(seed, "date_added").alias("date_added"),
        F.col("listed_in"),
        F.col("description"),
    )


def mart_by_country(staging: DataFrame) -> DataFrame:
    """Per normalised country: title, movie and TV show counts and the year span.

    Null and empty countries form one ``Unknown`` group; a null or other
    type only counts toward ``title_count``.  Ordered by ``title_count``
    descending, then country.
    """
    t = F.col("type")
    return (
        staging.groupBy(blank_to_unknown(F.col("country")).alias("country"))
        .agg(
            F.count("*").alias("title_count"),
            F.count_if(t == "Movie").alias("movie_count"),
            F.count_if(t == "TV Show").alias("tv_show_count"),
            F.min("release_year").cast("int").alias("min_release_year"),
            F.max("release_year").cast("int").alias("max_release_year"),
        )
        .orderBy(F.col("title_count").desc(), F.col("country").asc())
    )


def seed_load(spark: SparkSession, csv_path: str, seed_path: str, schema: T.StructType) -> DataFrame:
    """Read the cleaned CSV with ``schema`` (never inferring) and replace the seed table."""
    seed = read_csv(spark, csv_path, schema=schema)
    write_table(seed, seed_path, mode="replace")
    return read_table(spark, seed_path)


def materialize_models(spark: SparkSession, seed: DataFrame, staging_view: str, mart_path: str) -> DataFrame:
    """Publish staging as a temp view and the mart as a table; return each relation's size.

    The view is recomputed from the seed when read; the mart replaces an older table.
    """
    staging_titles(seed).createOrReplaceTempView(staging_view)
    write_table(mart_by_country(spark.table(staging_view)), mart_path, mode="replace")
    sizes = spark.table(staging_view).agg(F.count("*").alias("row_count")).select(
        F.lit("staging").alias("model"), F.lit("view").alias("kind"), "row_count"
    )
    return sizes.unionByName(
        read_table(spark, mart_path).agg(F.count("*").alias("row_count")).select(
            F.lit("mart").alias("model"), F.lit("table").alias("kind"), "row_count"
        )
    )


def build_models(
    spark: SparkSession,
    cleaned: DataFrame,
    folder: str,
    *,
    staging_view: str = "stg_titles",
    fail_on_test_failure: bool = True,
) -> DataFrame:
    """Seed, staging view and country mart from the cleaned rows, then the six model tests.

    The cleaned rows are written as CSV under ``folder`` and re-read as the
    typed seed; the mart is written as a table.  Every result is logged; a
    failed test raises :class:`ModelTestFailure` afterwards unless
    ``fail_on_test_failure`` is false.  The models are kept either way.
    """
    csv_path, seed_path, mart_path = f"{folder}/seed_csv", f"{folder}/seed", f"{folder}/mart"
    write_csv(cleaned, csv_path)
    seed = seed_load(spark, csv_path, seed_path, cleaned.schema)
    materialize_models(spark, seed, staging_view, mart_path)
    results = model_test_results(spark, seed, spark.table(staging_view), read_table(spark, mart_path))
    results = materialize(results)
    for r in results.collect():
        log = logger.info if r["passed"] else logger.warning
        log("model test %s.%s %s: %s failures", r["model"], r["column_name"], r["test"], r["failures"])
    if fail_on_test_failure:
        raise_on_failed_tests(results)
    return results
