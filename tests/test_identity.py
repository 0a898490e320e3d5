"""Merging repeated athletes, finding missing ids and counting medals, on made-up rows."""

from __future__ import annotations

from refinery.plans.identity import fill_athlete_ids, merge_by_majority
from refinery.plans.medals import medal_table


def test_majority_with_ties_nulls_and_spaces(spark):
    rows = [(1, " Telo", "a", None), (1, "TELO ", None, " "), (2, None, "x", "z"), (2, "b", "y", "z "), (2, "b", "é", None)]
    df = spark.createDataFrame(rows, "id long, name string, c string, d string")
    merged = merge_by_majority(df, "id")
    assert sorted(map(tuple, merged.collect())) == [(1, "Telo", "a", None, 2), (2, "b", "é", "z", 3)]
    again = merge_by_majority(merged.drop("source_rows"), "id")
    assert sorted(map(tuple, again.collect())) == [(1, "Telo", "a", None, 1), (2, "b", "é", "z", 1)]


def test_country_decides_between_several_athletes(spark):
    bio = spark.createDataFrame([(1, "Ana Sol", "AAA"), (1, "ana sol ", "AAB"), (2, "Bo Li", "AAA"), (3, "BO LI", "BBB"),
                                 (4, "Bo Li", "BBB"), (5, None, "AAA"), (6, " ", "AAA")], "athlete_id long, name string, country_noc string")
    cases = [("ANA SOL", "ZZZ", None, 1, "found"), ("bo li", "AAA", None, 2, "found"), ("Bo Li", "BBB", None, None, "missing"),
             ("Bo Li", None, None, None, "missing"), ("Bo  Li", "AAA", None, None, "missing"), (None, "AAA", None, None, "missing"),
             ("", "AAA", None, None, "missing"), ("Bo Li", "AAA", 99, 99, "given")]
    results = spark.createDataFrame([c[:3] for c in cases] * 2, "athlete string, country_noc string, athlete_id long")
    found = fill_athlete_ids(results, bio).select("athlete", "country_noc", "athlete_id", "id_source").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(str((a, c, i, s)) for a, c, _, i, s in cases * 2)


def test_team_medals_count_once_and_places_are_shared(spark):
    rows = [(1, 10, "A", "x", "Gold", "True"), (1, 10, "A", "y", "Gold", None), (1, 10, "B", "z", "Silver", "False"),
            (1, 11, "B", "p", "Gold", "False"), (1, 11, None, "q", "Silver", None), (1, 11, None, "r", "Silver", None),
            (1, 12, "C", "s", "Silver", "False"), (1, 12, "D", "t", "NA", "False"), (1, 12, "C", "s", "Silver", "False"),
            (1, 13, "A", "u", "Silver", "False")]
    df = spark.createDataFrame(rows, "edition_id int, result_id long, country_noc string, athlete string, medal string, isTeamSport string")
    found = medal_table(df).select("country_noc", "gold", "silver", "bronze", "total", "rank").collect()
    assert sorted(map(tuple, found), key=lambda r: (r[-1], str(r[0]))) == [
        ("A", 1, 1, 0, 2, 1), ("B", 1, 1, 0, 2, 1), (None, 0, 2, 0, 2, 3), ("C", 0, 1, 0, 1, 4)]
