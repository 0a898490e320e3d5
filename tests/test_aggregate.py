"""Exact grouped means: ties, non-finite values, weights and split independence."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.operators.aggregate import exact_means, finish_means, joined_means, mean_states, merge_states


def _means(spark, rows, digits, weight=None):
    schema = "g string, v double" + (", w long" if weight else "")
    df = spark.createDataFrame(rows, schema)
    out = exact_means(df, ["g"], {"m": "v"}, digits=digits, weight=weight)
    return {r.g: r.m for r in out.collect()}


def test_half_away_from_zero_on_exact_ties(spark):
    rows = [("a", 0.25), ("a", 0.0), ("b", -0.25), ("b", 0.0), ("c", 938.85), ("c", 938.95),
            ("d", 0.1), ("d", 0.2)]
    got = _means(spark, rows, 1)
    assert got == {"a": 0.1, "b": -0.1, "c": 938.9, "d": 0.2}


def test_non_finite_and_nulls(spark):
    inf, nan = math.inf, math.nan
    rows = [("nan", 1.0), ("nan", nan), ("inf", 1.0), ("inf", inf), ("both", inf), ("both", -inf),
            ("null", None), ("mixed", None), ("mixed", 3.0)]
    got = _means(spark, rows, 1)
    assert math.isnan(got["nan"]) and got["inf"] == inf and math.isnan(got["both"])
    assert got["null"] is None and got["mixed"] == 3.0


def test_weights_equal_repeated_rows(spark):
    weighted = _means(spark, [("a", 1.5, 3), ("a", 2.0, 1)], None, weight="w")
    repeated = _means(spark, [("a", 1.5), ("a", 1.5), ("a", 1.5), ("a", 2.0)], None)
    assert weighted == repeated == {"a": (1.5 * 3 + 2.0) / 4}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.decimals(min_value=-10000, max_value=10000, places=3, allow_nan=False),
                min_size=1, max_size=30))
def test_matches_exact_decimal_rounding(spark, values):
    rows = [("g", float(v)) for v in values]
    got = _means(spark, rows, 1)["g"]
    exact = (sum(values) / len(values)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    assert got == float(exact)


def test_same_result_for_any_split(spark):
    df = spark.range(0, 2000).select((F.col("id") % 7).cast("string").alias("g"),
                                     (F.col("id") * 0.35).alias("v"))
    one = {r.g: r.m for r in exact_means(df.coalesce(1), ["g"], {"m": "v"}, 1).collect()}
    many = {r.g: r.m for r in exact_means(df.repartition(13), ["g"], {"m": "v"}, 1).collect()}
    assert one == many


def test_joined_means_null_keys_never_match(spark):
    facts = spark.createDataFrame([(1, "x"), (None, "x"), (2, "y")], "k long, g string")
    dim = spark.createDataFrame([(1, 10.0), (None, 99.0), (2, 20.0), (2, 40.0)], "dk long, v double")
    got = {r.g: r.m for r in joined_means(facts, dim, "k", "dk", ["g"], {"m": "v"}).collect()}
    assert got == {"x": 10.0, "y": 30.0}


def test_values_of_all_sizes_add_up_exactly_in_any_order(spark):
    groups = [("a", [1e16, 21.25, -1e16, 21.35, 64.0]), ("b", [1e16, 1.0, 1.0]), ("c", [3e18, 1e18]), ("d", [1e15, -1e15]),
           ("e", [1e25, 0.5, -1e25]), ("f", [2e27, 4e27]), ("g", [1.2345678901234567, 2e20, -2e20]), ("h", [-1e22, -0.05, 1e22])]
    with localcontext(prec=60):
        exact = {k: sum(map(Decimal, map(repr, v))) / len(v) for k, v in groups}
    for turn in range(5):
        rows = [(k, v) for k, values in groups for v in values[turn % len(values):] + values[:turn % len(values)]]
        rounded, plain = _means(spark, rows, 1), _means(spark, rows, None)
        for k, want in exact.items():
            with localcontext(prec=60):
                tenth = want.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
            assert rounded[k] == float(tenth), k
            assert math.isclose(plain[k], float(want), rel_tol=1e-15), k


def test_states_of_parts_merge_into_the_means_of_all(spark):
    rows = [(str(i % 3), i * 0.35 if i % 5 else None) for i in range(300)] + [("0", 1e17), ("1", math.inf), ("3", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    parts = [mean_states(df.where(f"hash(g, v) % 3 = {i}"), ["g"], {"m": "v"}) for i in (-2, -1, 0, 1, 2)]
    states = parts[0]
    for part in parts[1:]:
        states = states.unionByName(part)
    merged = finish_means(merge_states(merge_states(states, ["g"], ["m"]), ["g"], ["m"]), ["m"], 1)
    assert sorted(merged.collect()) == sorted(exact_means(df, ["g"], {"m": "v"}, 1).collect())


def test_enrichment_means_equal_under_every_join_plan(spark, sf001):
    from refinery.plans.enrichment import enriched_aggregate, valid_athletes

    results = spark.read.parquet(f"{sf001}/athlete_event_results.parquet")
    athletes = valid_athletes(spark.read.parquet(f"{sf001}/athlete_bio.parquet"))
    ts = F.lit(None).cast("timestamp")

    def rows(**kw):
        return sorted(map(str, enriched_aggregate(results, athletes, timestamp=ts, **kw).collect()))

    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    broadcast = rows()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows(max_broadcast_bytes=-1) == broadcast  # shuffle join, fact side reduced first
        assert rows(max_broadcast_bytes=-1, preaggregate=False) == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)


def test_hot_key_shuffle_join_matches_brute_force(spark):
    from refinery.plans.enrichment import enriched_aggregate

    # Athlete 1 holds a third of all result rows; the rest holds null keys,
    # repeated rows, an athlete without a dimension row and null group values.
    results = []
    for i in range(900):
        athlete = 1 if i % 3 == 0 else (None if i % 50 == 1 else 2 + i % 40)
        medal = None if i % 7 == 0 else ("Gold" if i % 2 else "Silver")
        results.append((athlete, f"sport{i % 4}", medal, "NOC" if i % 5 else None))
    results += results[:30]
    dims = [(a, None if a == 5 else ("M" if a % 2 else "F"), 150.0 + a * 0.35, 40.0 + a * 0.05)
            for a in range(1, 40)]
    res = spark.createDataFrame(results, "athlete_id long, sport string, medal string, country_noc string")
    dim = spark.createDataFrame(dims, "athlete_id long, sex string, height double, weight double")

    sums = {}
    by_id = {a: (sex, h, w) for a, sex, h, w in dims}
    for athlete, sport, medal, noc in results:
        if athlete not in by_id:
            continue
        sex, h, w = by_id[athlete]
        acc = sums.setdefault((sport, medal, sex, noc), [Decimal(0), Decimal(0), 0])
        acc[0] += Decimal(repr(h))
        acc[1] += Decimal(repr(w))
        acc[2] += 1

    def rounded(total, n):
        return float((total / n).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))

    expected = {k: (rounded(h, n), rounded(w, n)) for k, (h, w, n) in sums.items()}
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = enriched_aggregate(res, dim, timestamp=F.lit(None).cast("timestamp"),
                                 max_broadcast_bytes=-1)
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = {(r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight)
               for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
    assert "BroadcastHashJoin" not in plan
    assert "partial_count(1)" in plan  # the hot key is collapsed before the join's shuffle
    assert got == expected
