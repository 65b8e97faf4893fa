"""Strict date parsing for catalogue date text.

A format only matches when the whole text matches it: English month names
capitalised, a day of one or two digits, no surrounding white space and a
real calendar date.  A pattern check guards a calendar-checking parse into a
date (or a timestamp built from its fields), so the result is a timestamp
without time zone that no session zone can shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, full and abbreviated, January first.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
MONTHS_SHORT = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Patterns end in \z: $ would also accept a line break after the value.

# Candidate formats, in the order they are tried against the first value.
DATE_FORMATS: tuple[str, ...] = (
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
)

_LONG = r"^(" + "|".join(MONTHS) + r") [0-9]{1,2}, [0-9]{4}\z"
_SHORT = r"^(" + "|".join(MONTHS_SHORT) + r") [0-9]{1,2}, [0-9]{4}\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Text accepted by ``try_cast_iso_timestamp`` once surrounding white space is removed.
_ISO_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"


def _date_with(col: Column, pattern: str, fmt: str) -> Column:
    # try_to_date checks the calendar and involves no time zone.
    return F.when(col.rlike(pattern), F.call_function("try_to_date", col, F.lit(fmt)).cast("timestamp_ntz"))


def _datetime(col: Column) -> Column:
    # The pattern fixes every field's position: yyyy-MM-dd HH:mm:ss.
    def part(pos: int, n: int) -> Column:
        return F.substring(col, pos, n).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                  part(18, 2).cast("decimal(16,6)"))
    return F.when(col.rlike(_ISO_DATETIME), ts)


def parse_with_format(col: Column, fmt: str) -> Column:
    """Parse ``col`` with one of :data:`DATE_FORMATS`; null when it does not fit.

    Any other Spark datetime pattern is accepted too and parsed with
    ``try_to_timestamp`` in the session time zone.
    """
    if fmt == "MMMM d, yyyy":
        return _date_with(col, _LONG, fmt)
    if fmt == "MMM d, yyyy":
        return _date_with(col, _SHORT, fmt)
    if fmt == "yyyy-MM-dd":
        return _date_with(col, _ISO_DATE, fmt)
    if fmt == "yyyy-MM-dd HH:mm:ss":
        return _datetime(col)
    if fmt == "M/d/yyyy":
        return _date_with(col, _US_DATE, fmt)
    return F.try_to_timestamp(col, F.lit(fmt)).cast("timestamp_ntz")


def parse_any_format(col: Column, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """Parse each value by the first candidate format that fits it."""
    return F.coalesce(*[parse_with_format(col, f) for f in formats])


def try_cast_iso_timestamp(col: Column) -> Column:
    """ISO date or date-time text as a timestamp without zone; anything else is null.

    Accepts ``yyyy-MM-dd`` optionally followed by a space or ``T`` and a time
    ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.fff``; surrounding white space is
    ignored and impossible dates give null.
    """
    text = F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(_ISO_TEXT), text.try_cast("timestamp_ntz"))


# --- the same parsers written as SQL text --------------------------------------
# Plans over named columns use these: one expression call instead of one call
# per expression node keeps plan construction fast.

def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def parse_sql(x: str, fmt: str) -> str:
    """SQL text parsing the SQL expression ``x`` as :func:`parse_with_format` does."""
    def dated(pattern: str) -> str:
        return (f"CASE WHEN {x} RLIKE {_sql_str(pattern)} "
                f"THEN CAST(try_to_date({x}, {_sql_str(fmt)}) AS TIMESTAMP_NTZ) END")

    if fmt == "MMMM d, yyyy":
        return dated(_LONG)
    if fmt == "MMM d, yyyy":
        return dated(_SHORT)
    if fmt == "yyyy-MM-dd":
        return dated(_ISO_DATE)
    if fmt == "M/d/yyyy":
        return dated(_US_DATE)
    if fmt == "yyyy-MM-dd HH:mm:ss":
        parts = ", ".join(f"CAST(substring({x}, {p}, {n}) AS INT)" for p, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2)))
        return (f"CASE WHEN {x} RLIKE {_sql_str(_ISO_DATETIME)} THEN try_make_timestamp_ntz({parts}, "
                f"CAST(substring({x}, 18, 2) AS DECIMAL(16,6))) END")
    return f"CAST(try_to_timestamp({x}, {_sql_str(fmt)}) AS TIMESTAMP_NTZ)"


def format_index_sql(x: str, formats: tuple[str, ...] = DATE_FORMATS) -> str:
    """SQL text of the index of the first format that fits the SQL expression ``x``; -1 when none does."""
    whens = " ".join(f"WHEN ({parse_sql(x, f)}) IS NOT NULL THEN {i}" for i, f in enumerate(formats))
    return f"CASE {whens} ELSE -1 END"


def parse_by_index_sql(x: str, index: str, formats: tuple[str, ...] = DATE_FORMATS) -> str:
    """SQL text parsing ``x`` with ``formats[index]``, or with any fitting format when ``index`` is -1."""
    whens = " ".join(f"WHEN {index} = {i} THEN {parse_sql(x, f)}" for i, f in enumerate(formats))
    anyfit = ", ".join(parse_sql(x, f) for f in formats)
    return f"CASE {whens} ELSE coalesce({anyfit}) END"
