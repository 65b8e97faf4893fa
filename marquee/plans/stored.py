"""Jobs over the stored catalogue table (``title_store``) of a tables folder.

The stored table is read as it is: earlier appends left repeats, and every
row counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import blank_to_unknown as blank_to_unknown_col
from marquee.operators import analytics, cleaning, history
from marquee.operators.quality import model_test_results
from marquee.plans import models
from marquee.plans.tables import load, table_path
from marquee.schema import CATALOGUE_COLUMNS
from marquee.sources import store

logger = logging.getLogger(__name__)

STORE = "title_store"

# The shipped example queries of the stored table, in the order they run.
EXAMPLE_QUERIES = {
    "titles_of_2020": "SELECT * FROM {view} WHERE release_year = 2020",
    "titles_and_types": "SELECT title, type FROM {view}",
    "recent_movies": "SELECT * FROM {view} WHERE type = 'Movie' AND release_year >= 2020",
    "japan_count": "SELECT COUNT(*) AS n FROM {view} WHERE country = 'Japan'",
}


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, STORE)


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.read_table(spark, table_path(tables_dir, STORE))


def sql_query(spark: SparkSession, tables_dir: str, query: str | None = None) -> DataFrame:
    """A caller's SQL over the stored table, registered as the view ``titles``."""
    return store.query_table(spark, table_path(tables_dir, STORE), query)


def filter_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = analytics.rows_where(stored(spark, tables_dir), F.col("release_year") == 2020)
    logger.info("titles released in 2020: %d rows", rows.count())
    return rows


def project_title_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, tables_dir).select("title", "type")


def filter_recent_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.rows_where(
        stored(spark, tables_dir), (F.col("type") == "Movie") & (F.col("release_year") >= 2020)
    )


def count_where_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, tables_dir).where(F.col("country") == "Japan").agg(F.count("*").alias("n"))


def dedup_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored rows over the twelve catalogue columns (nulls equal)."""
    return stored(spark, tables_dir).select(*CATALOGUE_COLUMNS).distinct()


def top_countries_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_values(
        stored(spark, tables_dir), "country", k=10, count_col="title_count", count_of="title", keep_null=True
    )


def summary_report_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_report(stored(spark, tables_dir))


def mart_by_country_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.mart_by_country(models.staging_titles(stored(spark, tables_dir)))


def model_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model tests with the stored table as the seed."""
    seed = stored(spark, tables_dir)
    staging = models.staging_titles(seed)
    return model_test_results(spark, seed, staging, models.mart_by_country(staging))


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, tables_dir).select(
        F.col("show_id").cast("string").alias("show_id"), models.strict_int("release_year").alias("release_year")
    )


def blank_to_unknown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, tables_dir).select(blank_to_unknown_col(F.col("country")).alias("country"))


def store_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An audit of the stored table against the latest delivery of each entry: every missing entry and differing value."""
    current = history.latest_deliveries(cleaning.clean_values(load(spark, tables_dir, "title_feed")))
    return history.store_differences(stored(spark, tables_dir), current)
