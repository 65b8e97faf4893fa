"""Missing-value tokens: text such as ``NA`` or ``None`` read as null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schema import NULL_TOKENS


def null_if_token(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Null when ``col`` is exactly one of ``tokens`` (case-sensitive, untrimmed)."""
    return F.when(~col.isin(list(tokens)), col)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _token_case(name: str, tokens: list[str]) -> Column:
    quoted = "`" + name.replace("`", "``") + "`"
    listed = ", ".join(_sql_text(t) for t in tokens)
    return F.expr(f"CASE WHEN {quoted} IN ({listed}) THEN NULL ELSE {quoted} END")


def nullify_tokens(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Iterable[str] = NULL_TOKENS,
) -> DataFrame:
    """Apply :func:`null_if_token` to ``columns`` (default: every string column).

    Columns keep their names and positions; non-string columns are untouched.
    """
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    columns = list(columns)
    if not columns or not tokens:
        return df
    # One SQL expression per column keeps plan construction cheap on wide tables.
    return df.withColumns({c: _token_case(c, tokens) for c in columns})
