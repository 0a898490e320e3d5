"""Fact-to-dimension joins, clash policies and the size-checked broadcast."""

from __future__ import annotations

import pytest

from refinery.operators.join import (bounded_broadcast, join_fact_wins, join_prefixed,
                                     rename_columns, size_bound_bytes)


@pytest.fixture()
def sides(spark):
    fact = spark.createDataFrame([(1, "F1", "e1"), (1, None, "e2"), (None, "F3", "e3"), (9, "F9", "e9")],
                                 "id long, country string, ev string")
    dim = spark.createDataFrame([(1, "D1", "m"), (1, "D1b", "m"), (None, "Dn", "x")],
                                "id long, country string, sex string")
    return fact, dim


def test_prefixed_keeps_both_and_key_once(sides):
    fact, dim = sides
    out = join_prefixed(fact, dim, "id", "event_", "bio_")
    assert out.columns == ["id", "event_country", "ev", "bio_country", "sex"]
    rows = sorted(out.collect(), key=str)
    assert len(rows) == 4  # two fact rows of id 1, each with two dimension rows; nulls never match
    assert {r.event_country for r in rows} == {"F1", None}


def test_fact_wins_keeps_fact_value_even_null(sides):
    fact, dim = sides
    out = join_fact_wins(fact, dim, "id")
    assert out.columns == ["id", "country", "ev", "sex"]
    assert sorted((r.country or "") for r in out.collect()) == ["", "", "F1", "F1"]


def test_rename_of_missing_column_raises(sides):
    with pytest.raises(ValueError):
        rename_columns(sides[0], {"nope": "x"})


def test_broadcast_only_within_bound(spark, sides):
    _, dim = sides
    assert size_bound_bytes(dim) > 0
    small = bounded_broadcast(dim, 1 << 20)
    big = bounded_broadcast(dim, 1)
    fact = spark.range(10).withColumnRenamed("id", "k")
    with_hint = fact.join(small, fact.k == small.id)._jdf.queryExecution().optimizedPlan().toString()
    without = fact.join(big, fact.k == big.id)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in with_hint.lower()
    assert "strategy=broadcast" not in without.lower()
