"""Jobs over the delivered title feed (``title_feed``) of a tables folder.

Each function takes a session and the tables folder and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.dates import try_cast_iso_timestamp
from marquee.functions.grades import percent_label as percent_text
from marquee.functions.nulls import null_if_token, nullify_tokens
from marquee.functions.numbers import coerce_whole_number
from marquee.functions.text import fill_country as fill_country_col
from marquee.functions.text import trim_space_separators
from marquee.operators import analytics, approx, cleaning, history, people, quality
from marquee.plans import models
from marquee.plans.tables import load
from marquee.schema import ACCEPTED_TYPES, REQUIRED_COLUMNS, YEAR_RANGE

FEED = "title_feed"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, FEED)


def clean_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned feed, every input column kept; how many values fail validation is logged."""
    return cleaning.clean_and_log(feed(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_titles(feed(spark, tables_dir))


def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(table_name, column_name) per table and required column it lacks; schemas only."""
    rows = [
        (name, column)
        for name in ("title_feed", "title_store", "feed_records")
        for column in cleaning.missing_columns(load(spark, tables_dir, name).columns, REQUIRED_COLUMNS)
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: load(spark, tables_dir, name) for name in ("title_feed", "title_store")}
    return quality.check_types(spark, tables)


def drop_null_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir).select("row_id", null_if_token(F.col("title")).alias("title"))
    return cleaning.drop_null_titles(df)


def parse_date_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir).select("row_id", null_if_token(F.col("date_added")).alias("date_added"))
    return cleaning.parse_dates(df, "date_added", order_by=("row_id",))


def coerce_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    return df.select("row_id", coerce_whole_number(null_if_token(F.col("release_year"))).alias("release_year"))


def fill_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    return df.select("row_id", fill_country_col(null_if_token(F.col("country"))).alias("country"))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    return df.select("row_id", *[trim_space_separators(F.col(c)).alias(c) for c in ("title", "type", "country")])


def try_cast_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = feed(spark, tables_dir)
    return df.select("row_id", try_cast_iso_timestamp(null_if_token(F.col("date_added"))).alias("date_added"))


def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = nullify_tokens(feed(spark, tables_dir).select("row_id", "title", "date_added"))
    df = cleaning.parse_dates(df, "date_added", order_by=("row_id",))
    return cleaning.keep_first(df, ["title", "date_added"], ["row_id"])


def count_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_rows(_cleaned(spark, tables_dir), "nb_titres")


def distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.count_distinct_values(_cleaned(spark, tables_dir), "country", "nb_pays_uniques")


def count_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.counts_by(_cleaned(spark, tables_dir), "type", keep_null=True)


def count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.counts_by(_cleaned(spark, tables_dir), "release_year", keep_null=False, by_key=True)


def missing_date_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.missing_rate(_cleaned(spark, tables_dir), "date_added", "taux_date_added_manquante")


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_values(_cleaned(spark, tables_dir), "country", k=10)


def country_bar_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = analytics.top_values(_cleaned(spark, tables_dir), "country", k=10, rank_col=None)
    return analytics.bar_widths(top).select("country", "n", "width")


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.summary_report(_cleaned(spark, tables_dir))


def row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, cleaned and dropped row counts, from two one-row aggregates."""
    raw = feed(spark, tables_dir)
    cleaned_rows = _cleaned(spark, tables_dir).select(F.count("*")).scalar()
    return raw.agg(F.count("*").alias("raw_rows")).select(
        "raw_rows",
        F.coalesce(cleaned_rows, F.lit(0)).cast("bigint").alias("cleaned_rows"),
        (F.col("raw_rows") - F.coalesce(cleaned_rows, F.lit(0))).cast("bigint").alias("dropped_rows"),
    )


def reconcile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: raw rows, rows kept by cleaning the whole feed, rows dropped."""
    raw = feed(spark, tables_dir).groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    kept = _cleaned(spark, tables_dir).groupBy("source_file").agg(F.count("*").alias("cleaned_rows"))
    return raw.join(kept, "source_file", "left").select(
        "source_file",
        "raw_rows",
        F.coalesce("cleaned_rows", F.lit(0)).cast("bigint").alias("cleaned_rows"),
        (F.col("raw_rows") - F.coalesce("cleaned_rows", F.lit(0))).cast("bigint").alias("dropped_rows"),
    )


def cleaning_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that cleaning drops and every date or year it blanks, with the reason, for the supplier to correct."""
    return history.cleaning_losses(feed(spark, tables_dir), ["row_id", "source_file", "line_no"])


def title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version of every catalogue entry over the daily drops and the days it was valid."""
    return history.title_history(feed(spark, tables_dir))


def best_known_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalogue entry with the latest usable value of every field, so that a damaged re-send erases nothing."""
    return history.best_known_catalogue(feed(spark, tables_dir))


def catalogue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard figures of the best known catalogue: titles per country, genre and release year, with every subtotal."""
    return analytics.catalogue_cube(best_known_catalogue(spark, tables_dir))


def people_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone credited in the best known catalogue: titles directed and acted in, active years, closest colleague."""
    return people.people_profiles(best_known_catalogue(spark, tables_dir))


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Productions that the best known catalogue lists under several ids, so that they can be merged."""
    return people.duplicate_entries(best_known_catalogue(spark, tables_dir))


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten similar titles for each entry of the best known catalogue, by shared people and genres."""
    return people.similar_titles(best_known_catalogue(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_cleaned(spark, tables_dir), ["title", "country", "release_year"])


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_cleaned(spark, tables_dir), "type", ACCEPTED_TYPES)


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_range(_cleaned(spark, tables_dir), "release_year", *YEAR_RANGE)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_cleaned(spark, tables_dir), "title")


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation failure of the cleaned feed; counts and an example of each are logged."""
    return quality.validate_schema(cleaning.clean_and_log(feed(spark, tables_dir)))


def validation_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.failure_counts(_cleaned(spark, tables_dir))


def staging_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.staging_titles(_cleaned(spark, tables_dir))


def mart_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.mart_by_country(models.staging_titles(_cleaned(spark, tables_dir)))


def percent_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop day with cleaned rows: its missing-date rate and that rate as a label."""
    rates = _cleaned(spark, tables_dir).groupBy("drop_date").agg(
        F.avg(F.col("date_added").isNull().cast("double")).alias("missing_rate")
    )
    return rates.select("drop_date", "missing_rate", percent_text(F.col("missing_rate")).alias("label"))


def reports_by_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary report of each drop day's cleaned batch, cleaned on its own."""
    raw = feed(spark, tables_dir)
    cleaned = cleaning.clean_titles(raw, group_by=["drop_date"])
    return analytics.reports_for_groups(raw.select("drop_date").distinct(), cleaned, ["drop_date"])


def approx_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct(_cleaned(spark, tables_dir), "country", "approx_countries")


def approx_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top(_cleaned(spark, tables_dir), "country", k=10)
