"""Cleaning of a raw catalogue feed.

``clean_titles`` applies, in order: required-column check, null tokens,
dropping missing titles, date parsing with one inferred format, whole-number
years, the ``Unknown`` country and keep-first deduplication.  ``clean_and_log``
also computes the result and logs how many of its values fail validation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import (
    DATE_FORMATS,
    format_index_sql,
    parse_by_index_sql,
    parse_sql,
    quote_name,
)
from marquee.functions.nulls import nullify_tokens
from marquee.functions.numbers import coerce_whole_number
from marquee.functions.text import fill_country
from marquee.operators.quality import Validation
from marquee.schema import NULL_TOKENS, REQUIRED_COLUMNS
from marquee.workspace import materialize


def missing_columns(columns: Iterable[str], required: Iterable[str] = REQUIRED_COLUMNS) -> list[str]:
    """Required names absent from ``columns``, sorted; names match case-sensitively."""
    present = set(columns)
    return sorted(c for c in set(required) if c not in present)


def require_columns(df: DataFrame, required: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` naming the missing columns.

    Only the schema is consulted; no job runs.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def drop_null_titles(df: DataFrame, column: str = "title") -> DataFrame:
    """Drop rows whose ``column`` is null; blank or padded values stay."""
    return df.where(F.col(column).isNotNull())


def _order_value(order_by: Sequence[str]) -> Column:
    cols = [F.col(c) for c in order_by]
    return cols[0] if len(cols) == 1 else F.struct(*cols)


def parse_dates(
    df: DataFrame,
    column: str = "date_added",
    order_by: Sequence[str] = ("row_id",),
    fmt: str | None = None,
    formats: tuple[str, ...] = DATE_FORMATS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Replace ``column`` by its parsed timestamp without zone.

    With ``fmt`` every value is parsed by that format.  Otherwise the format is
    the first of ``formats`` that fits the first non-null value in ``order_by``
    order (per ``group_by`` group when given), and every value is parsed with
    it alone; when none fits, each value parses by any candidate that fits it.
    Values that do not parse become null.  Timestamp and date columns are
    converted without parsing.
    """
    data_type = df.schema[column].dataType
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    text = f"CAST({quote_name(column)} AS STRING)"
    if fmt is not None:
        return df.withColumn(column, F.expr(parse_sql(text, fmt)))
    order = ", ".join(quote_name(c) for c in order_by)
    order = order if len(order_by) == 1 else f"struct({order})"
    choose = F.expr(format_index_sql(f"min_by({text}, {order})", formats))
    parsed = F.expr(parse_by_index_sql(text, "`_format_index`", formats))
    if not group_by:
        # One scalar subquery: a single partial aggregate over two columns,
        # evaluated once and shared by every row.
        index = df.where(F.col(column).isNotNull()).select(choose).scalar()
        out = df.withColumn("_format_index", index)
        return out.withColumn(column, parsed).drop("_format_index")
    keys = list(group_by)
    choice = df.where(F.col(column).isNotNull()).groupBy(*keys).agg(choose.alias("_format_index"))
    out = df.join(choice, on=keys, how="left").withColumn(
        "_format_index", F.coalesce(F.col("_format_index"), F.lit(-1)))
    return out.withColumn(column, parsed).select(*df.columns)


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ("row_id",)) -> DataFrame:
    """Keep, per ``keys`` group, the row that comes first in ``order_by`` order.

    Keys compare exactly and nulls equal each other.  ``order_by`` must not
    tie inside a group (a row id, or a file name and record number).

    Spark keeps only the first row of each key in every task before the
    shuffle (a partial group limit), so a hot key stays small.
    """
    first = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")


def clean_values(
    df: DataFrame,
    *,
    order_by: Sequence[str] = ("row_id",),
    date_format: str | None = None,
    null_tokens: Iterable[str] = NULL_TOKENS,
    group_by: Sequence[str] = (),
    required: Iterable[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """The steps of :func:`clean_titles` before deduplication: every titled row, its values cleaned."""
    require_columns(df, required)
    out = nullify_tokens(df, tokens=null_tokens)
    out = drop_null_titles(out)
    out = parse_dates(out, "date_added", order_by=order_by, fmt=date_format, group_by=group_by)
    year_type = out.schema["release_year"].dataType
    return out.withColumns(
        {
            "release_year": coerce_whole_number(F.col("release_year"), year_type),
            "country": fill_country(F.col("country")),
        }
    )


def clean_titles(
    df: DataFrame,
    *,
    order_by: Sequence[str] = ("row_id",),
    date_format: str | None = None,
    null_tokens: Iterable[str] = NULL_TOKENS,
    group_by: Sequence[str] = (),
    validation: Validation | None = None,
    required: Iterable[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Clean a raw title feed; every input column is kept in place.

    Steps, in order: fail on missing required columns; text equal to a null
    token becomes null; rows without a title are dropped; ``date_added`` is
    parsed (:func:`parse_dates`); ``release_year`` becomes a nullable 64-bit
    integer; a null ``country`` becomes ``Unknown``; per (``title``,
    ``date_added``) only the first row in ``order_by`` order is kept.  With
    ``group_by`` (for example a drop day) format choice and deduplication act
    within each group.  ``validation`` counts failures, as of
    :func:`marquee.operators.quality.validate_schema`, while the rows are computed; no row is dropped or changed.
    """
    out = clean_values(df, order_by=order_by, date_format=date_format, null_tokens=null_tokens,
                       group_by=group_by, required=required)
    out = keep_first(out, [*group_by, "title", "date_added"], order_by)
    return out if validation is None else validation.observe(out, row_key=_order_value(order_by))


def clean_and_log(df: DataFrame, *, order_by: Sequence[str] = ("row_id",), **options) -> DataFrame:
    """:func:`clean_titles`, computed once into the shared checkpoint folder, with its validation failures logged."""
    validation = Validation()
    cleaned = materialize(clean_titles(df, order_by=order_by, validation=validation, **options))
    validation.log()
    return cleaned
