"""Text normalisation used by cleaning, staging and the country mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.schema import UNKNOWN_COUNTRY

# Leading or trailing run of Unicode space separators (category Zs): the
# ordinary space, the no-break space, the ideographic space and the like.
# Tabs and line breaks are not in that category and stay.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+\z"


def trim_space_separators(col: Column) -> Column:
    """Remove leading and trailing Unicode space separators; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACES, "")


def fill_country(col: Column, fill: str = UNKNOWN_COUNTRY) -> Column:
    """Replace null with ``fill``; blanks and padding are left alone."""
    return F.coalesce(col, F.lit(fill))


def blank_to_unknown(col: Column, fill: str = UNKNOWN_COUNTRY) -> Column:
    """Replace null and the empty string with ``fill``; nothing is trimmed."""
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(fill))


def listed_parts(col: Column) -> Column:
    """The different parts of a comma-separated list, trimmed; none for null, and no empty ones."""
    trimmed = F.transform(F.split(col, ","), trim_space_separators)
    return F.coalesce(F.array_distinct(F.filter(trimmed, lambda part: part != "")), F.array().cast("array<string>"))
