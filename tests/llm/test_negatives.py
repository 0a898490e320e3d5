from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from refinery.llm import negatives
from refinery.llm.negatives import Rule, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def wanted(rows, rule, is_anchor):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows)
        for low, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:rule.positives]:
            fitting = [(i, -s) for s, i, other in scored if other != label and
                       rule.least * -low <= 100 * -s <= rule.most * -low]
            out += [(anchor, positive, n, i, -low, s) for n, (i, s) in enumerate(fitting[:rule.negatives], 1)]
    return sorted(out)


def made_up(n=400, dims=3):
    """Vectors on a coarse grid, so that many scores tie, with odd rows among them."""
    pick = random.Random(2)
    rows = [(i, pick.randint(0, 2), [pick.randint(-4, 9) / 8 for _ in range(dims)], "own") for i in range(-20, n)]
    return rows + [(1000, None, [1.0] * dims, None), (1010, 1, None, None), (None, 1, [1.0] * dims, None),
                   (1020, 1, [1.0, None, 1.0], None), (1030, 1, [1.0, math.nan, 1.0], None),
                   (1040, 1, [math.inf, 1.0, 1.0], None), (1050, 1, [0.0] * dims, None), (1060, 2, [1.0], None),
                   (1070, 2, [], None)]


@pytest.mark.parametrize("rule", [Rule(), Rule(2, 4, 10, 100)])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, rule):
    monkeypatch.setattr(negatives, "BLOCK", 30)  # several blocks of anchors
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, rule)
    assert sorted(map(tuple, found.collect())) == wanted(rows, rule, lambda i: i % 10 == 0)


def test_no_rows_and_no_anchors(spark):
    for rows in ([], made_up(5)):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") > 10**6).collect() == []


def test_pairs_that_others_outdo_are_dropped_on_the_way(monkeypatch):
    monkeypatch.setattr(negatives, "GATHERED", 10)
    import numpy as np
    pick = np.random.default_rng(1)
    rows = negatives.Vectors(np.arange(600), pick.integers(0, 3, 600), pick.integers(-3, 9, (600, 4)).astype(float))
    chunks = [rows.part(slice(a, a + 50)) for a in range(0, 600, 50)]
    windows = np.tile([90, 60, 30, 0, -1], (20, 1))
    at_once = negatives.find_pairs(rows.part(slice(0, 20)), windows, Rule(), [rows])
    assert (negatives.find_pairs(rows.part(slice(0, 20)), windows, Rule(), chunks) == at_once).all()
