"""Encoding rows as compact JSON and decoding messages with a fixed schema."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from refinery.functions.json import decode_json, encode_json, is_json_object

SCHEMA = StructType([StructField("id", IntegerType()), StructField("s", StringType())])


def _expected(id_, s, keep_nulls):
    parts = []
    for k, v in (("id", id_), ("s", s)):
        if v is None and not keep_nulls:
            continue
        if v is None:
            parts.append(f'"{k}":null')
        elif isinstance(v, int):
            parts.append(f'"{k}":{v}')
        else:
            esc = []
            for ch in v:
                if ch in '"\\':
                    esc.append("\\" + ch)
                elif ch == "\n":
                    esc.append("\\n")
                elif ch == "\t":
                    esc.append("\\t")
                elif ch == "\r":
                    esc.append("\\r")
                elif ord(ch) < 0x20:
                    esc.append(f"\\u{ord(ch):04x}")
                else:
                    esc.append(ch)
            parts.append(f'"{k}":"{"".join(esc)}"')
    return "{" + ",".join(parts) + "}"


# Made-up text for the test: quotes, backslashes, control characters and Unicode.
ROWS = [(1, 'say "hi"'), (2, "back\\slash"), (3, "line\nfeed\ttab\rcr"), (4, "bell\x07 bs\x08 ff\x0c"),
        (5, "São 日本 🙂"), (None, "only text"), (7, None), (None, None)]


def test_encode_compact_with_and_without_nulls(spark):
    df = spark.createDataFrame(ROWS, "id int, s string")
    for keep in (False, True):
        got = [r.v for r in df.select(encode_json(["id", "s"], keep).alias("v")).collect()]
        assert got == [_expected(i, s, keep) for i, s in ROWS]
        assert [json.loads(v) for v in got] == [
            {k: v for k, v in (("id", i), ("s", s)) if keep or v is not None} for i, s in ROWS]


def test_roundtrip(spark):
    df = spark.createDataFrame(ROWS, "id int, s string")
    back = df.select(decode_json(encode_json(["id", "s"]), SCHEMA).alias("m")).select("m.*")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_decode_field_types_and_bad_text(spark):
    texts = ['{"id":5,"s":"x"}', '{"id":"857","s":"x"}', '{"id":857.0}', '{"id":99999999999}',
             '{"s":1.5}', '{"s":true}', '{"id":5,"extra":{"a":1}}', "{bad", "", None, "null",
             '{"id":5', '{"id"=5}', '  {"id":6}  ', '[{"id":5}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    out = df.select("t", decode_json("t", SCHEMA).alias("m"), is_json_object("t").alias("ok")).collect()
    got = {r.t: (None if r.m is None else (r.m.id, r.m.s), r.ok) for r in out}
    assert got['{"id":5,"s":"x"}'] == ((5, "x"), True)
    assert got['{"id":"857","s":"x"}'] == ((None, "x"), True)
    assert got['{"id":857.0}'][0][0] is None and got['{"id":99999999999}'][0][0] is None
    assert got['{"s":1.5}'][0][1] == "1.5" and got['{"s":true}'][0][1] == "true"
    assert got['{"id":5,"extra":{"a":1}}'] == ((5, None), True)
    assert got['  {"id":6}  '][1] is True
    for bad in ("{bad", "", None, "null", '{"id":5', '{"id"=5}', '[{"id":5}]'):
        assert got[bad][1] is False, bad


def test_encode_keeps_column_order(spark):
    df = spark.createDataFrame([(1, "b", 2)], "z int, a string, m int")
    assert df.select(encode_json(df.columns)).first()[0] == '{"z":1,"a":"b","m":2}'
    assert df.select(encode_json([F.col("m"), "z"])).first()[0] == '{"m":2,"z":1}'


def test_only_complete_objects_count_and_numbers_stay_as_written(spark):
    bad = ['{"s":"a"}{"s":"b"}', '{"s":"a"} junk}', '{"s":"a"},{"x":1}', "{'s':'a'}", '{"s":"a"}]', '{"s":NaN}', '{"s":1,}', "{s:1}"]
    good = {'{"s":1.50}': "1.50", '{"s":1e2}': "1e2", ' {"s":-0.10E-3,"id":7}\n': "-0.10E-3", '{"s":"1.50 \\"2.0"}': '1.50 "2.0',
            '{"x":[1.5,-2],"s":"a-1.0b"}': "a-1.0b", '{"s":12,"id":3}': "12", '{"x":"' + "1.5 " * 20000 + '","s":7.0}': "7.0",
            '{"x":[' + "1.5," * 20000 + '1],"s":false}': "false", '{"s":"{}"}': "{}"}
    df = spark.createDataFrame([(t,) for t in [*bad, *good]], "t string")
    got = {r.t: (r.ok, r.s) for r in df.select("t", is_json_object("t").alias("ok"), decode_json("t", SCHEMA)["s"].alias("s")).collect()}
    assert [got[t][0] for t in bad] == [False] * len(bad)
    assert {t: got[t] for t in good} == {t: (True, s) for t, s in good.items()}


def test_double_fields_keep_their_fractions(spark):
    df = spark.createDataFrame([('{"a":170.5,"b":1.50,"c":2}',), ('{"b":"x"}',), (None,)], "v string")
    found = [r.m and tuple(r.m) for r in df.select(decode_json("v", "a double, b string, c int").alias("m")).collect()]
    assert found == [(170.5, "1.50", 2), (None, "x", None), None]
