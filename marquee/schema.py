"""Catalogue presets: column names, null tokens, accepted values and types."""

from __future__ import annotations


# Text values that CSV readers of the catalogue treat as missing, in every
# column.  This is the default missing-value list of the pandas CSV reader;
# matching is exact and case-sensitive, without trimming.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Columns a feed must carry before it can be cleaned.
REQUIRED_COLUMNS: tuple[str, ...] = ("title", "date_added", "release_year", "country", "type")

# The twelve catalogue columns of a stored title row, in table order.
CATALOGUE_COLUMNS: tuple[str, ...] = (
    "show_id",
    "type",
    "title",
    "director",
    "cast_members",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

# Header names of a delivered export file (``cast`` instead of ``cast_members``).
EXPORT_COLUMNS: tuple[str, ...] = (
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
)

ACCEPTED_TYPES: tuple[str, ...] = ("Movie", "TV Show")
YEAR_RANGE: tuple[int, int] = (1900, 2030)
UNKNOWN_COUNTRY = "Unknown"

# Declared types of the checked columns after cleaning.  A column may match any
# of the listed Spark type names.
EXPECTED_TYPES: dict[str, tuple[str, ...]] = {
    "title": ("string",),
    "type": ("string",),
    "country": ("string",),
    "release_year": ("bigint",),
    "date_added": ("timestamp", "timestamp_ntz"),
}
