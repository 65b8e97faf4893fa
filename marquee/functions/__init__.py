"""Column functions: each takes and returns a ``pyspark.sql.Column``.

Everything here compiles to built-in Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from marquee.functions.nulls import null_if_token, nullify_tokens
from marquee.functions.text import blank_to_unknown, fill_country, trim_space_separators
from marquee.functions.numbers import coerce_whole_number, parse_decimal_text
from marquee.functions.dates import (
    DATE_FORMATS,
    parse_with_format,
    parse_any_format,
    try_cast_iso_timestamp,
)
from marquee.functions.grades import grade_band, percent_label, score_is_valid

__all__ = [
    "null_if_token",
    "nullify_tokens",
    "blank_to_unknown",
    "fill_country",
    "trim_space_separators",
    "coerce_whole_number",
    "parse_decimal_text",
    "DATE_FORMATS",
    "parse_with_format",
    "parse_any_format",
    "try_cast_iso_timestamp",
    "grade_band",
    "percent_label",
    "score_is_valid",
]
