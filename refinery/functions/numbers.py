"""Reading measures typed as text into doubles without failing the job.

Two rules are offered:

* ``lenient_number`` — the text trimmed of white space, read as a decimal
  number with optional sign, fraction, exponent and a trailing ``d``/``f``
  type suffix in either case, or as ``NaN``, ``Inf`` or ``Infinity`` in any
  case with an optional sign. Values too large for a double become infinite.
  Anything else is null. This is what a plain string-to-double cast accepts.
* ``strict_number`` — the trimmed text must be a plain decimal number
  (``^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$``) and its value finite;
  otherwise null. NaN, infinities, type suffixes and hex never pass.

Both are built-in expressions (regex guard + ``try_cast``), so they stay in
codegen and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with optional fraction (or a bare fraction), exponent.
STRICT_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# The same with an optional trailing type suffix d, D, f or F.
LENIENT_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?[dDfF]?$"
# Special values: NaN, Inf, Infinity in any case, optional sign.
SPECIAL_NUMBER = r"^(?i)[+-]?(nan|inf|infinity)$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def lenient_number(c: Column | str) -> Column:
    """Lenient double of a text column (see module doc)."""
    t = trimmed(c)
    lower = F.lower(t)
    special = (
        F.when(lower.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
        .when(lower.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    numeric = F.regexp_replace(t, r"[dDfF]$", "").try_cast("double")
    return (
        F.when(t.rlike(LENIENT_NUMBER), numeric)
        .when(t.rlike(SPECIAL_NUMBER), special)
    )


def strict_number(c: Column | str) -> Column:
    """Strict finite double of a text column (see module doc)."""
    t = trimmed(c)
    v = t.try_cast("double")
    finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(t.rlike(STRICT_NUMBER) & finite, v)


def number_or_null(c: Column | str, strict: bool) -> Column:
    """``strict_number`` or ``lenient_number`` by flag."""
    return strict_number(c) if strict else lenient_number(c)
