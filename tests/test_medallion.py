"""The daily run: landing CSV -> bronze -> silver -> gold, reruns and missing files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from refinery.plans import medallion
from refinery.plans.medallion import ATHLETE_GOLD, Layers
from refinery.sources.files import inferred_types, read_landed_csv, write_landed_csv

RUN_TS = dt.datetime(2024, 12, 20)

BIO_SCHEMA = StructType([StructField("athlete_id", LongType())] + [
    StructField(c, StringType()) for c in ("name", "sex", "born", "height", "weight", "country",
                                            "country_noc", "description", "special_notes")])

# Made-up athletes for the test; odd text on purpose: quotes, commas, line breaks, spaces.
BIO = [
    (1, "Ann \"Q\" Lee", "Female", "1 May 1990", " 170 ", "60", "Aland", "ALA", "two\nlines, \"quoted\"", None),
    (1, "Ann \"Q\" Lee", "Female", "1 May 1990", " 170 ", "60", "Aland", "ALA", "two\nlines, \"quoted\"", None),
    (2, "Bo-Ek", "Male", "", "77-80", "NaN", "Borea ", "BOR", None, "x"),
    (3, "São", None, None, "n/a", "80", "CYR", None, "\ttab", ""),
]
RESULTS = [
    ("1996 Summer Games", 40, "ALA", "Rowing", "Eights, Women", 7, "Ann", 1, "=3", "Bronze", "True"),
    ("1996 Summer Games", 40, "ALA", "Rowing", "Eights, Women", 7, "Ann", 1, "=3", "Bronze", "True"),
    ("2000 Summer Games", 41, "BOR", "Judo", "Open, Men", 8, "Bo", 2, "", None, "False"),
    ("2000 Summer Games", 41, "XXX", "Judo", "Open, Men", 8, None, None, "DNS", None, None),
    ("2000 Summer Games", 41, "CYR", "Judo", "Open, Men", 9, "S", 3, "5", None, "False"),
]
RESULT_COLS = ("edition string, edition_id int, country_noc string, sport string, event string, "
               "result_id long, athlete string, athlete_id long, pos string, medal string, "
               "isTeamSport string")


@pytest.fixture()
def landed(spark, scratch):
    landing = f"{scratch}/landing"
    write_landed_csv(spark.createDataFrame(BIO, BIO_SCHEMA).coalesce(1), f"{landing}/athlete_bio.csv")
    write_landed_csv(spark.createDataFrame(RESULTS, RESULT_COLS).coalesce(1),
                     f"{landing}/athlete_event_results.csv")
    lay = Layers(f"{scratch}/bronze", f"{scratch}/silver", f"{scratch}/gold")
    return landing, lay


def test_declared_read_keeps_values_and_turns_empty_into_null(spark, landed):
    landing, _ = landed
    back = read_landed_csv(spark, f"{landing}/athlete_bio.csv", BIO_SCHEMA).collect()
    expected = [tuple(None if v == "" else v for v in row) for row in BIO]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)


def test_run_twice_equals_once_and_reports_counts(spark, landed):
    landing, lay = landed
    first = medallion.run_daily(spark, landing, lay, RUN_TS)
    gold1 = sorted(spark.read.parquet(lay.path("gold", "avg_stats")).collect(), key=str)
    second = medallion.run_daily(spark, landing, lay, RUN_TS)
    gold2 = sorted(spark.read.parquet(lay.path("gold", "avg_stats")).collect(), key=str)
    assert list(map(str, gold1)) == list(map(str, gold2))  # text form, as NaN != NaN
    assert [(c.stage, c.table_name, c.rows_in, c.rows_out) for c in first.counts] == \
           [(c.stage, c.table_name, c.rows_in, c.rows_out) for c in second.counts]
    counts = {(c.stage, c.table_name): (c.rows_in, c.rows_out) for c in first.counts}
    assert counts[("bronze", "athlete_bio")] == (4, 4)
    assert counts[("silver", "athlete_bio")] == (4, 3)
    assert counts[("silver", "athlete_event_results")] == (5, 4)
    # pairs: result 7 once after dedup with bio 1 once, result 8 with bio 2, result 9 with bio 3
    assert counts[("gold", "avg_stats")][0] == 3
    by_sport = {(r.sport, r.bio_country_noc): (r.avg_height, r.avg_weight) for r in gold1}
    assert by_sport[("Rowing", "ALA")] == (170.0, 60.0)
    h, w = by_sport[("Judo", "BOR")]
    assert h == 7780.0 and w != w  # cleaned 77-80 reads as 7780, NaN stays NaN
    assert by_sport[("Judo", "None")] == (None, 80.0)
    assert all(r.timestamp == RUN_TS for r in gold1)


def test_missing_landing_file_fails_unless_skipping(spark, scratch):
    landing = f"{scratch}/landing_partial"
    write_landed_csv(spark.createDataFrame(BIO, BIO_SCHEMA).coalesce(1), f"{landing}/athlete_bio.csv")
    lay = Layers(f"{scratch}/b", f"{scratch}/s", f"{scratch}/g")
    with pytest.raises(medallion.MissingLandingFile):
        medallion.land_tables(spark, landing, lay, ["athlete_bio", "athlete_event_results"])
    report = medallion.land_tables(spark, landing, lay, ["athlete_bio", "athlete_event_results"],
                                   skip_missing=True)
    assert report.skipped == ["athlete_event_results"]
    assert [(c.table_name, c.rows_out) for c in report.counts] == [
        ("athlete_bio", 4), ("athlete_event_results", None)]


def test_gold_stays_when_a_table_was_skipped(spark, landed, tmp_path):
    landing, lay = landed
    medallion.run_daily(spark, landing, lay, RUN_TS)
    gold = spark.read.parquet(lay.path("gold", medallion.ATHLETE_GOLD.name))
    before = sorted(map(str, gold.collect()))
    report = medallion.run_daily(spark, str(tmp_path / "nothing"), lay, RUN_TS.replace(year=2030), skip_missing=True)
    assert sorted(report.skipped) == ["athlete_bio", "athlete_event_results"]
    assert report.counts[-1] == medallion.StageCount("gold", medallion.ATHLETE_GOLD.name, None, None)
    assert sorted(map(str, spark.read.parquet(lay.path("gold", medallion.ATHLETE_GOLD.name)).collect())) == before


def test_gold_plan_broadcasts_checked_dimension_or_preaggregates_for_a_shuffle_join(spark, landed):
    landing, lay = landed
    medallion.run_daily(spark, landing, lay, RUN_TS)
    fact = spark.read.parquet(lay.path("silver", "athlete_event_results"))
    dim = spark.read.parquet(lay.path("silver", "athlete_bio"))

    def plan(max_bytes):
        return medallion.gold_frame(fact, dim, ATHLETE_GOLD, RUN_TS, max_broadcast_bytes=max_bytes) \
            ._jdf.queryExecution().executedPlan().toString()

    small = plan(medallion.DEFAULT_BROADCAST_BYTES)
    assert "BroadcastHashJoin" in small and "BatchEvalPython" not in small
    assert small.count("Exchange hashpartitioning") == 1  # only the grouping shuffles
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = plan(-1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
    assert "SortMergeJoin" in big and "BroadcastHashJoin" not in big
    assert "partial_count(1)" in big  # the fact side is reduced before the join


def test_gold_means_equal_with_and_without_broadcast(spark, landed):
    landing, lay = landed
    medallion.run_daily(spark, landing, lay, RUN_TS)
    fact = spark.read.parquet(lay.path("silver", "athlete_event_results"))
    dim = spark.read.parquet(lay.path("silver", "athlete_bio"))
    auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(map(str, medallion.gold_frame(fact, dim, ATHLETE_GOLD, RUN_TS,
                                                        max_broadcast_bytes=-1).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", auto)
    broadcast = sorted(map(str, medallion.gold_frame(fact, dim, ATHLETE_GOLD, RUN_TS).collect()))
    assert shuffled == broadcast


def test_single_line_landing_read_splits_files_and_keeps_rows(spark, scratch, sf001):
    customer = spark.read.parquet(f"{sf001}/customer.parquet")
    path = f"{scratch}/landing/customer.csv"
    write_landed_csv(customer.coalesce(1), path)
    schema = customer.schema
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))
    try:
        split = read_landed_csv(spark, path, schema, multi_line=False)
        whole = read_landed_csv(spark, path, schema)
        assert split.rdd.getNumPartitions() > 1
        assert whole.rdd.getNumPartitions() == 1
        assert split.exceptAll(whole).count() == 0 and whole.exceptAll(split).count() == 0
        assert split.count() == customer.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_preview_shows_a_bounded_part_of_a_stage(spark, scratch, capsys):
    spark.createDataFrame(BIO, BIO_SCHEMA).write.parquet(f"{scratch}/bio")
    assert medallion.preview_table(spark, f"{scratch}/bio", 3) == (3, 10)
    assert medallion.preview_table(spark, f"{scratch}/bio", 40) == (4, 10)
    assert "athlete_id" in capsys.readouterr().out


def test_inferred_types_follow_the_values(spark, scratch):
    rows = [(1, "170.5", "7", "x"), (2, "160", None, "3")]
    write_landed_csv(spark.createDataFrame(rows, "id int, height string, place string, note string"), f"{scratch}/t.csv")
    assert inferred_types(spark, f"{scratch}/t.csv") == [("id", "int"), ("height", "double"), ("place", "int"), ("note", "string")]


def test_an_export_is_split_into_files_that_are_parsed_apart(spark, scratch):
    rows = [(i, f"line {i}\nand the next") for i in range(95)]
    df = spark.createDataFrame(rows, "id int, note string").coalesce(1)
    write_landed_csv(df, f"{scratch}/notes.csv", rows_per_file=10)
    assert len([f for f in os.listdir(f"{scratch}/notes.csv") if f.endswith(".csv")]) == 10
    assert sorted(map(tuple, read_landed_csv(spark, f"{scratch}/notes.csv").collect())) == rows
