"""The character cleaning rule, its null policies and the Python-function path."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.functions.text import (apply_text_function, clean_string_columns, clean_text,
                                     python_clean)

EXAMPLES = {
    " 180 ": "180", "-180": "180", "77-80": "7780", "n/a": "na", "São Paulo": "SoPaulo",
    "日本": "", "Ice Hockey": "IceHockey", "400 metres, Women": "400metres,Women", "=3": "3",
    'a\\b"c\'d': 'a\\b"c\'d', "tab\there\nnew": "tabherenew", "emoji 🙂 ok": "emojiok",
}


def test_examples(spark):
    df = spark.createDataFrame([(k,) for k in EXAMPLES], "t string")
    got = {r.t: r.c for r in df.select("t", clean_text("t").alias("c")).collect()}
    assert got == EXAMPLES


def test_null_policies(spark):
    df = spark.createDataFrame([(None,), ("x y",)], "t string")
    compat = [r[0] for r in df.select(clean_text("t")).collect()]
    safe = [r[0] for r in df.select(clean_text("t", null_as=None)).collect()]
    assert sorted(compat) == ["None", "xy"]
    assert sorted(safe, key=str) == [None, "xy"]


def test_only_string_columns_change(spark):
    df = spark.createDataFrame([(1, "a b", 2.5, None)], "id bigint, s string, d double, n string")
    out = clean_string_columns(df).first()
    assert (out.id, out.s, out.d, out.n) == (1, "ab", 2.5, "None")
    names_types = [(f.name, f.dataType) for f in clean_string_columns(df).schema.fields]
    assert names_types == [(f.name, f.dataType) for f in df.schema.fields]


def test_silver_cleaning_plan_stays_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "s string")
    plan = clean_string_columns(df)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=8))
def test_native_equals_python_function(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    native = {r.i: r.s for r in clean_string_columns(df).collect()}
    python = {r.i: r.s for r in apply_text_function(df, python_clean).collect()}
    assert native == python
    assert all(python_clean(python_clean(v)) == python_clean(v) for v in values)


def test_hash_first_dedup_equals_plain_dedup(spark):
    from refinery.operators.rows import drop_duplicate_rows
    long_text = "word " * 5000
    rows = [(1, long_text, None), (1, long_text, None), (2, None, "x"), (2, None, "x"), (3, "a", None),
            (None, None, None), (None, None, None), (4, long_text + "!", "y")]
    df = spark.createDataFrame(rows, "id long, t string, s string")
    plain = sorted(map(str, drop_duplicate_rows(df).collect()))
    hashed = sorted(map(str, drop_duplicate_rows(df, hash_first=True).collect()))
    tiny_bound = sorted(map(str, drop_duplicate_rows(df, hash_first=True, max_broadcast_bytes=1).collect()))
    assert plain == hashed == tiny_bound
    assert len(plain) == 5


def test_caller_function_runs_in_arrow_batches(spark):
    df = spark.createDataFrame([("a b",)], "s string")
    plan = apply_text_function(df, python_clean)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
