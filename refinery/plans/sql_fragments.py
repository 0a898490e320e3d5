"""DuckDB SQL pieces for the reference queries that tests compare the jobs with.

Each function returns SQL text for one expression over a column name, with
the same meaning as the Spark expression of the same rule; the reference
queries of the jobs are composed from them.
"""

from __future__ import annotations

# Characters the cleaning deletes, as a DuckDB regular expression written inside a SQL
# string literal, so the single quote is doubled (see functions.text).
CLEAN_CLASS = "[^a-zA-Z0-9,.\\\\\"'']"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def lenient(col: str) -> str:
    """Lenient double of a text column."""
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?[dDfF]?') "
        f"THEN TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?nan') THEN 'nan'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '-inf(inity)?') THEN '-inf'::DOUBLE "
        f"WHEN regexp_full_match(lower({t}), '[+]?inf(inity)?') THEN 'inf'::DOUBLE END)"
    )


def strict(col: str) -> str:
    """Strict finite double of a text column."""
    t = trimmed(col)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        f"AND NOT isnan({v}) AND abs({v}) <> 'inf'::DOUBLE THEN {v} END)"
    )


def cleaned(col: str, null_as: str | None = "None") -> str:
    src = col if null_as is None else f"coalesce({col}, '{null_as}')"
    return f"regexp_replace({src}, '{CLEAN_CLASS}', '', 'g')"


def mean(col: str, digits: int | None) -> str:
    """Aggregate: exact mean of a double column, optionally rounded half away from zero.

    NaN if any value is NaN (or both infinities occur), else infinite if any
    value is; null when no value is set.
    """
    finite = f"(NOT isnan({col}) AND abs({col}) <> 'inf'::DOUBLE)"
    units = f"sum(CASE WHEN {finite} THEN round({col} * 100000000)::HUGEINT END)"
    n = f"count({col})"
    if digits is None:
        exact = f"({units})::DOUBLE / ({n}::DOUBLE * 100000000.0)"
    else:
        d = f"({n}::HUGEINT * {10 ** (8 - digits)})"
        q = f"((2 * abs({units}) + {d}) // (2 * {d}))"
        exact = f"(CASE WHEN {units} < 0 THEN -1 ELSE 1 END) * {q}::DOUBLE / {float(10 ** digits)}"
    return (
        f"(CASE WHEN {n} = 0 THEN NULL "
        f"WHEN bool_or(isnan({col})) OR (bool_or({col} = 'inf'::DOUBLE) AND bool_or({col} = '-inf'::DOUBLE)) "
        f"THEN 'nan'::DOUBLE "
        f"WHEN bool_or({col} = 'inf'::DOUBLE) THEN 'inf'::DOUBLE "
        f"WHEN bool_or({col} = '-inf'::DOUBLE) THEN '-inf'::DOUBLE "
        f"ELSE {exact} END)"
    )


def json_text(value: str) -> str:
    """A message value (binary) as text."""
    return f"decode({value})"


def json_int(text: str, field: str) -> str:
    """A JSON integer field within 32-bit range, else null; text must be a JSON object."""
    path = f"'$.{field}'"
    return (f"(CASE WHEN json_type({text}, {path}) IN ('UBIGINT', 'BIGINT') "
            f"AND TRY_CAST(json_extract({text}, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
            f"THEN TRY_CAST(json_extract({text}, {path}) AS INTEGER) END)")


def json_str(text: str, field: str) -> str:
    """A JSON string (or literal of a scalar) field, else null; text must be a JSON object."""
    path = f"'$.{field}'"
    return (f"(CASE WHEN json_type({text}, {path}) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract_string({text}, {path}) END)")


def is_object(text: str) -> str:
    """True when the text is one JSON object; CASE keeps json_type away from invalid text."""
    return f"(CASE WHEN coalesce(json_valid({text}), false) THEN json_type({text}) = 'OBJECT' ELSE false END)"


def object_or_null(text: str) -> str:
    """The text when it is one JSON object, else null, so JSON functions never see bad text."""
    return f"(CASE WHEN {is_object(text)} THEN {text} END)"
