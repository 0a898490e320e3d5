"""Erased athletes leave every layer and don't come back with the next daily run."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from refinery.plans import erasure, medallion

from tests.test_medallion import RUN_TS, landed

TABLES = [(layer, t) for layer in ("bronze", "silver") for t in medallion.ATHLETE_TABLES]


def _rows(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def _layers(spark, lay):
    return {(layer, t): _rows(spark, lay.path(layer, t)) for layer, t in TABLES}


def _gold(spark, lay):
    return sorted(map(str, spark.read.parquet(lay.path("gold", "avg_stats")).drop("timestamp").collect()))


def test_erased_athletes_stay_away(spark, landed):
    landing, lay = landed
    medallion.run_daily(spark, landing, lay, RUN_TS)
    before = {at: [r for r in rows if "athlete_id=1," not in r] for at, rows in _layers(spark, lay).items()}
    ids = spark.createDataFrame([(1,), (99,), (1,), (None,)], "athlete_id long")
    assert list(erasure.erase(spark, lay, ids, RUN_TS).values()) == [2, 2, 1, 1]
    assert _layers(spark, lay) == before and any("athlete_id=None" in r for r in before["bronze", "athlete_event_results"])
    gold = _gold(spark, lay)
    assert gold and not any("Rowing" in r for r in gold)
    assert set(erasure.erase(spark, lay, ids, RUN_TS).values()) == {0}
    report = medallion.run_daily(spark, landing, lay, RUN_TS + dt.timedelta(days=1))
    assert [(c.rows_in, c.rows_out) for c in report.counts[:2]] == [(4, 2), (5, 3)]
    assert _layers(spark, lay) == before and _gold(spark, lay) == gold


def test_an_erasure_that_was_cut_off_can_be_repeated(spark, landed):
    landing, lay = landed
    medallion.run_daily(spark, landing, lay, RUN_TS)
    ids = spark.createDataFrame([(1,)], "athlete_id long")
    path = lay.path("bronze", "athlete_bio")
    kept = spark.read.parquet(path).where("athlete_id <> 1")
    want = sorted(map(str, kept.collect()))
    # What a crash leaves while the table is replaced: a whole copy beside it, and a part without its mark.
    erasure.remember_erased(spark, lay, ids)
    kept.write.parquet(lay.path("bronze", "_kept/athlete_bio"))
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(path)
    os.remove(f"{path}/_SUCCESS")
    erasure.erase(spark, lay, ids, RUN_TS)
    assert _rows(spark, path) == want and not any("athlete_id=1," in r for rows in _layers(spark, lay).values() for r in rows)
    assert spark.read.parquet(lay.path("bronze", "_kept/athlete_bio")).isEmpty()
    os.remove(f"{path}/_SUCCESS")
    with pytest.raises(FileNotFoundError):
        erasure.erase(spark, lay, ids, RUN_TS)
