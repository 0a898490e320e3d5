"""Message codec: rows to compact JSON text and back, with a quarantine test.

Encoding uses ``to_json(struct(...))``: compact, fields in column order, null
fields left out unless ``keep_nulls``. Text is escaped as JSON requires: ``"``
and ``\\`` get a backslash, line feed, tab and carriage return become
``\\n \\t \\r`` and every other control character ``\\u00XX``; all other
Unicode is written as is.

Decoding uses ``from_json`` with a fixed schema. An integer field takes only a
JSON integer that fits the type; a string field takes a JSON string's text or
the literal text of a number or boolean; unknown fields are ignored.
``is_json_object`` tells whether a text is one complete JSON object, which is
what separates decodable messages from the quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

# The JSON generator writes backspace and form feed as \b and \f; messages carry
# them as \u0008 and \u000c like every other control character. A run of an odd
# number of backslashes before b or f is such an escape.
_SHORT_ESCAPES = {"b": r"\\u0008", "f": r"\\u000c"}

# From the end of the last match on: anything but such a number, strings taken whole, then a
# number with a fraction or exponent.
_FRACTION = (r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?+[0-9]++(?![.eE])|-(?![0-9]))*+)'
             r"(-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_json(columns: Iterable[Column | str], keep_nulls: bool = False) -> Column:
    """Compact JSON object text of the given columns, in the given order."""
    options = {"ignoreNullFields": "false"} if keep_nulls else {}
    text = F.to_json(F.struct(*[_col(c) for c in columns]), options)
    for short, long_form in _SHORT_ESCAPES.items():
        text = F.regexp_replace(text, r"(?<!\\)((?:\\\\)*)\\" + short, "$1" + long_form)
    return text


def message_value_text(value: Column | str) -> Column:
    """A message value as text: binary values are read as UTF-8."""
    return _col(value).cast("string")


def decode_json(text: Column | str, schema: StructType | str) -> Column:
    """Struct of ``schema`` decoded from JSON text; all fields null when undecodable.

    Numbers with a fraction or exponent are quoted first, so that a string field
    gets them as written (``1.50``). An integer field takes neither form,
    and a double field is read from the text as it is.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    data = F.from_json(F.regexp_replace(_col(text), _FRACTION, '$1"$2"'), schema)
    for field in schema.fields:
        if isinstance(field.dataType, FractionalType):
            data = data.withField(f"`{field.name}`", F.from_json(_col(text), StructType([field])).getField(field.name))
    return data


def is_json_object(text: Column | str) -> Column:
    """True when the text (surrounding white space allowed) is one complete JSON object.

    Null, empty text, the JSON ``null``, arrays, scalars, truncated and malformed
    text are all false, and so is an object followed by other text. The parser
    stops after the first value it finds. So the text is read as the first of two
    elements of an array; the second, a digest of the text, is found in its place
    only if everything before it was one value. No text holds its own digest, so
    the digest is then also the last element.
    """
    t = F.coalesce(_col(text), F.lit(""))
    digest = F.sha1(t.cast("binary"))
    both = F.from_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')), "array<string>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(t.rlike(r"^\s*\{") & (F.get(both, F.lit(1)) == digest), F.lit(False))
