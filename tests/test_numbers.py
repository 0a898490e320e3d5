"""Lenient and strict reading of measures typed as text."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.functions.numbers import lenient_number, strict_number

LENIENT = {
    " 180 ": 180.0, "+180": 180.0, "-180": -180.0, "1.805e2": 180.5, "183.5": 183.5, "1d": 1.0,
    "2F": 2.0, "1e999": math.inf, "-1e999": -math.inf, "Infinity": math.inf, "-inf": -math.inf,
    "NaN": math.nan, "nan": math.nan, ".5": 0.5, "5.": 5.0, "\t77\n": 77.0,
    "": None, "-": None, "?": None, "n/a": None, "None": None, "unknown": None, "180 cm": None,
    "0x10": None, "77-80": None, "63,67": None, "1e": None, "++1": None, None: None,
}

STRICT = {
    " 180 ": 180.0, "+180": 180.0, "-180": -180.0, "1.805e2": 180.5, "183.5": 183.5, ".5": 0.5,
    "1d": None, "1e999": None, "Infinity": None, "NaN": None, "0x10": None, "": None,
    "-": None, "?": None, "n/a": None, "None": None, "180 cm": None, "77-80": None,
    "63,67": None, None: None,
}


def _read(spark, fn, cases):
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    return {r.t: r.v for r in df.select("t", fn("t").alias("v")).collect()}


def _same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(b):
        return math.isnan(a)
    return a == b


@pytest.mark.parametrize("fn,cases", [(lenient_number, LENIENT), (strict_number, STRICT)])
def test_examples(spark, fn, cases):
    got = _read(spark, fn, cases)
    bad = {k: (got[k], v) for k, v in cases.items() if not _same(got[k], v)}
    assert not bad


@settings(max_examples=40, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_strict_reads_back_any_finite_double(spark, x):
    df = spark.createDataFrame([(repr(x),)], "t string")
    assert df.select(strict_number("t")).first()[0] == x


def test_strict_values_are_always_finite(spark):
    got = _read(spark, strict_number, list(LENIENT))
    assert all(v is None or math.isfinite(v) for v in got.values())
