"""Counts, rankings and the six-field summary report.

Every aggregate is partial in each task before its shuffle, and every top-k
is a ``limit`` over an ordered aggregate (``TakeOrderedAndProject``), so a
hot value never lands all its rows in one task and nothing unbounded is
collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import listed_parts, trim_space_separators

REPORT_FIELDS = (
    "nb_titres",
    "nb_pays_uniques",
    "repartition_par_type",
    "top_10_pays",
    "titres_par_annee",
    "taux_date_added_manquante",
)
NULL_KEY = "nan"


#: Buckets in which distinct countries are ranked before the best are put together.
RANK_BUCKETS = 64


def count_rows(df: DataFrame, alias: str = "nb_titres") -> DataFrame:
    """One row: the number of rows (0 for empty input)."""
    return df.agg(F.count("*").alias(alias))


def count_distinct_values(df: DataFrame, column: str, alias: str = "nb_pays_uniques") -> DataFrame:
    """One row: the exact number of distinct non-null values of ``column``."""
    return df.agg(F.count_distinct(column).alias(alias))


def missing_rate(df: DataFrame, column: str = "date_added", alias: str = "taux_date_added_manquante") -> DataFrame:
    """One row: the share of rows whose ``column`` is null; null for empty input."""
    return df.agg(F.avg(F.col(column).isNull().cast("double")).alias(alias))


def counts_by(df: DataFrame, column: str, count_col: str = "n", keep_null: bool = True,
              by_key: bool = False) -> DataFrame:
    """Rows per value of ``column``.

    Ordered by count descending then key ascending with null last, or by key
    ascending when ``by_key``.  Without ``keep_null`` the null group is left out.
    """
    src = df if keep_null else df.where(F.col(column).isNotNull())
    out = src.groupBy(column).agg(F.count("*").alias(count_col))
    if by_key:
        return out.orderBy(F.col(column).asc_nulls_last())
    return out.orderBy(F.col(count_col).desc(), F.col(column).asc_nulls_last())


def top_values(df: DataFrame, column: str, k: int = 10, count_col: str = "n",
               count_of: str | None = None, keep_null: bool = False, rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` most frequent values of ``column``, ties broken by value ascending.

    Counts rows, or non-null values of ``count_of`` when given.  The null group
    takes part only with ``keep_null``, and then ranks after equal counts.
    """
    src = df if keep_null else df.where(F.col(column).isNotNull())
    counter = F.count("*") if count_of is None else F.count(count_of)
    return largest_counts(src.groupBy(column).agg(counter.alias(count_col)), column, k, count_col, rank_col)


def largest_counts(counts: DataFrame, column: str, k: int = 10, count_col: str = "n", rank_col: str | None = "rank") -> DataFrame:
    """The ``k`` values of ``column`` with the largest counts, one row per value given; null ranks after equal counts."""
    order = [F.col(count_col).desc(), F.col(column).asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    # The window sees at most k rows, after the limit.
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, column, count_col)


def bar_widths(top: DataFrame, count_col: str = "n", width_col: str = "width", full: int = 300) -> DataFrame:
    """Scale each count against the largest to an integer width from 0 to ``full``.

    Meant for a top-k result: the unpartitioned window only sees those rows.
    """
    largest = F.max(count_col).over(Window.partitionBy())
    # Whole numbers all the way: a rounded quotient can fall just below the exact width.
    return top.withColumn(width_col, F.call_function("div", F.col(count_col) * full, largest).cast("int"))


def _entries_to_map(entries: Column, key: str, value: str) -> Column:
    pairs = F.transform(entries, lambda e: F.struct(e[key].alias("key"), e[value].alias("value")))
    return F.map_from_entries(pairs)


def _last_null_key(entries: Column) -> Column:
    """Drop every entry under ``NULL_KEY`` but the last, as repeated assignment into a dict would.

    No other key can repeat: this one stands for null types and for the literal text.
    """
    last = F.size(entries) - F.array_position(F.reverse(F.transform(entries, lambda e: e["key"])), NULL_KEY)
    return F.filter(entries, lambda e, i: (e["key"] != NULL_KEY) | (i == last))


def summary_report(df: DataFrame, *, type_col: str = "type", country_col: str = "country",
                   year_col: str = "release_year", date_col: str = "date_added", k: int = 10,
                   group_by: list[str] | None = None, weight_col: str | None = None,
                   missing_col: str | None = None) -> DataFrame:
    """The six-field summary of a catalogue table, one row (or one per group).

    * ``nb_titres``: rows; ``nb_pays_uniques``: distinct non-null countries;
    * ``repartition_par_type``: rows per type, largest first, the null type
      under the key ``nan``;
    * ``top_10_pays``: the ``k`` most frequent non-null countries in rank order;
    * ``titres_par_annee``: rows per non-null year, ascending, keyed by the year's digits;
    * ``taux_date_added_manquante``: share of null dates, null for no rows.

    The per-type, per-country and per-year counts and the totals come from a
    single grouping-sets aggregate, so the input is scanned once; the top-k
    countries are ranked over that aggregate's rows.  Pre-aggregated input
    gives its row count in ``weight_col`` and its null-date count in
    ``missing_col``.
    """
    rows = F.count("*") if weight_col is None else F.sum(weight_col)
    missing = F.count_if(F.col(date_col).isNull()) if missing_col is None else F.sum(missing_col)
    groups = list(group_by or [])
    sets = [groups + [type_col], groups + [country_col], groups + [year_col], groups]
    g = (
        df.groupingSets(sets, *groups, type_col, country_col, year_col)
        .agg(
            rows.alias("n"),
            missing.alias("missing"),
            F.grouping_id().alias("gid"),
        )
    )
    by_type, by_country, by_year, total = F.col("gid") == 3, F.col("gid") == 5, F.col("gid") == 6, F.col("gid") == 7
    country = F.col(country_col)
    # Rank the aggregated rows within hash buckets, then keep the best of the
    # buckets' winners: the input is scanned once and no task ranks all values.
    rank = F.row_number().over(
        Window.partitionBy(*groups, "gid", F.pmod(F.hash(country), F.lit(RANK_BUCKETS))).orderBy(F.col("n").desc(), country.asc_nulls_last())
    )
    combined = g.withColumn("rk", rank)
    is_top = by_country & country.isNotNull() & (F.col("rk") <= k)
    type_entries = F.sort_array(
        F.collect_list(
            F.when(by_type, F.struct(
                (-F.col("n")).alias("neg_n"),
                F.col(type_col).isNull().alias("is_null"),
                F.col(type_col).alias("k"),
                F.coalesce(F.col(type_col), F.lit(NULL_KEY)).alias("key"),
                F.col("n").alias("value"),
            ))
        )
    )
    top_entries = F.slice(F.sort_array(
        F.collect_list(
            F.when(is_top, F.struct((-F.col("n")).alias("neg_n"), country.alias("key"),
                                    F.col("n").alias("value")))
        )
    ), 1, k)
    year_entries = F.sort_array(
        F.collect_list(
            F.when(by_year & F.col(year_col).isNotNull(), F.struct(
                F.col(year_col).alias("y"), F.col(year_col).cast("string").alias("key"),
                F.col("n").alias("value"),
            ))
        )
    )
    aggs = [
        F.coalesce(F.max(F.when(total, F.col("n"))), F.lit(0)).cast("bigint").alias("nb_titres"),
        F.count_if(by_country & country.isNotNull()).cast("bigint").alias("nb_pays_uniques"),
        _entries_to_map(_last_null_key(type_entries), "key", "value").alias("repartition_par_type"),
        _entries_to_map(top_entries, "key", "value").alias("top_10_pays"),
        _entries_to_map(year_entries, "key", "value").alias("titres_par_annee"),
        F.max(F.when(total, F.col("missing") / F.col("n"))).cast("double").alias("taux_date_added_manquante"),
    ]
    if groups:
        return combined.groupBy(*groups).agg(*aggs)
    return combined.agg(*aggs)


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """All columns of the rows matching ``condition``; repeats kept."""
    return df.where(condition)


def reports_for_groups(groups: DataFrame, cleaned: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`summary_report` per group of ``keys``, one row for every row of ``groups``.

    A group without cleaned rows gets zero counts, empty maps and a null rate.
    """
    reports = summary_report(cleaned, group_by=keys)
    empty = F.create_map().cast("map<string,bigint>")
    return groups.join(reports, keys, "left").select(
        *keys,
        F.coalesce("nb_titres", F.lit(0)).cast("bigint").alias("nb_titres"),
        F.coalesce("nb_pays_uniques", F.lit(0)).cast("bigint").alias("nb_pays_uniques"),
        F.coalesce("repartition_par_type", empty).alias("repartition_par_type"),
        F.coalesce("top_10_pays", empty).alias("top_10_pays"),
        F.coalesce("titres_par_annee", empty).alias("titres_par_annee"),
        F.col("taux_date_added_manquante"),
    )


def catalogue_cube(entries: DataFrame) -> DataFrame:
    """Titles, movies and TV shows per country, genre and release year, with every subtotal.

    ``country`` and ``listed_in`` are comma-separated; an entry counts once for each different part.  In a
    subtotal one or more of the three columns are null and open to any value; an entry without a value counts only there.
    ``entries`` has one row per entry.  A table without entries gives no rows.

    Each entry is repeated for its own combinations and counted in its task before the shuffle, which takes no distinct count.
    """
    def or_open(values: Column) -> Column:
        return F.explode(F.array_distinct(F.array_append(values, F.lit(None))))

    kind = trim_space_separators(F.col("type"))
    return (
        entries.select(kind.alias("kind"), listed_parts(F.col("listed_in")).alias("genres"), "release_year", or_open(listed_parts(F.col("country"))).alias("country"))
        .select("kind", "country", "release_year", or_open(F.col("genres")).alias("genre"))
        .select("kind", "country", "genre", or_open(F.array("release_year")).alias("release_year"))
        .groupBy("country", "genre", "release_year")
        .agg(F.count("*").alias("title_count"), F.count_if(F.col("kind") == "Movie").alias("movie_count"),
             F.count_if(F.col("kind") == "TV Show").alias("tv_show_count"))
    )
