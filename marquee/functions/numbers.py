"""Numeric coercion of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading and trailing ASCII white space.
_EDGE_WHITESPACE = r"^\s+|\s+$"
# A plain decimal whose value is whole: sign, digits, then an optional point
# followed only by zeros ("2019", "2019.0", "-7.", "+12").
_WHOLE_DECIMAL = r"^[+-]?[0-9]+(\.0*)?$"
# A decimal number: sign, digits with an optional fraction or a point and
# digits, then an optional exponent.  ASCII digits only.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def coerce_whole_number(col: Column, data_type: T.DataType | None = None) -> Column:
    """Convert to a nullable 64-bit integer; anything not a whole number is null.

    Text is judged with surrounding white space ignored: ``2019`` and
    ``2019.0`` give 2019, while ``2019.5``, ``2019d`` and ``n.d.`` give null.
    Integral columns are widened; floating columns keep whole values only.
    """
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("bigint")
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = col.cast("double")
        return F.when(~F.isnan(d) & (d == F.floor(d)), d.try_cast("bigint"))
    text = strip_whitespace(col.cast("string"))
    integer_part = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1)
    return F.when(text.rlike(_WHOLE_DECIMAL), integer_part.try_cast("bigint"))


def parse_decimal_text(col: Column) -> Column:
    """Double value of decimal text, surrounding white space ignored, else null.

    Words, ``nan``, ``inf``, commas, percent signs, hexadecimal and non-ASCII
    digits all give null.
    """
    text = strip_whitespace(col)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
