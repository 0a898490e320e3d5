"""Text cleaning: keep ASCII letters, digits and a few punctuation marks.

The rule deletes every code point that is not an ASCII letter, an ASCII digit
or one of  , . \\ " '  — so spaces, tabs, line breaks, hyphens, signs, accented
and non-Latin letters and emoji all go. Case is kept and no Unicode
normalisation happens. The project's historical behaviour turns a null value
into the text ``None`` first (``null_as="None"``); ``null_as=None`` keeps nulls.

The built-in form is one ``regexp_replace`` per column, evaluated inside
whole-stage codegen. ``apply_text_function`` is the escape hatch for a
caller-supplied Python function and runs it through an Arrow-batched
``pandas_udf``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters the cleaning deletes: everything outside ASCII letters, digits and , . \ " '
CLEAN_PATTERN = r"""[^a-zA-Z0-9,.\\"']"""

_PY_CLEAN = re.compile(CLEAN_PATTERN)


def clean_text(col: Column | str, null_as: str | None = "None",
               pattern: str = CLEAN_PATTERN) -> Column:
    """Delete every character matched by ``pattern``; null becomes ``null_as``."""
    c = F.col(col) if isinstance(col, str) else col
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return F.regexp_replace(c, pattern, "")


def string_columns(df: DataFrame) -> list[str]:
    """Names of the columns whose declared type is string, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def clean_string_columns(df: DataFrame, null_as: str | None = "None",
                         columns: Iterable[str] | None = None,
                         pattern: str = CLEAN_PATTERN) -> DataFrame:
    """Clean every string column (or the given ones) in a single projection.

    Which columns are cleaned follows the declared schema, so a column that
    schema inference typed as a number is left alone.
    """
    cols = list(columns) if columns is not None else string_columns(df)
    if not cols:
        return df
    return df.withColumns({c: clean_text(c, null_as, pattern) for c in cols})


def python_clean(value: object) -> str:
    """The cleaning rule value by value in plain Python (null reads as ``None``)."""
    return _PY_CLEAN.sub("", str(value))


def apply_text_function(df: DataFrame, fn: Callable[[object], str | None],
                        columns: Iterable[str] | None = None) -> DataFrame:
    """Apply a caller-supplied text function to every string column.

    ``fn`` sees each value (``None`` for null) and returns text. It runs in
    Arrow batches through one ``pandas_udf`` per column, all in one
    projection, so the rows move to Python once.
    """
    cols = list(columns) if columns is not None else string_columns(df)

    @F.pandas_udf(StringType())
    def _apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: fn(None if v is None or v is pd.NA else v)).astype(object)

    return df.withColumns({c: _apply(F.col(c)) for c in cols})
