"""The history of athletes over daily exports, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from refinery.plans import history

DAYS = [dt.date(2024, 12, d) for d in (1, 2, 4, 5)]


def _by_hand(exports):
    """Periods of each athlete, found day by day."""
    periods = []
    for athlete in {a for rows in exports.values() for a in rows}:
        last = None
        for day in [*sorted(exports), None]:
            value = exports[day].get(athlete) if day else None
            if last and value != last[1]:
                periods.append((athlete, *last[1], last[0], day))
                last = None
            if value and not last:
                last = (day, value)
    return sorted(periods, key=str)


def _table(spark, path):
    return sorted(map(tuple, history.read_history(spark, path).select(
        "athlete_id", "name", "weight", "valid_from", "valid_to").collect()), key=str)


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (1, 3, 0, 2)])
def test_any_order_of_exports_gives_the_same_periods(spark, scratch, order):
    choices = [None, ("a", "1"), ("a", None), ("b", "1")]
    ways = random.Random(5).sample(list(itertools.product(choices, repeat=len(DAYS))), 120)
    exports = {day: {i: way[n] for i, way in enumerate(ways) if way[n]} for n, day in enumerate(DAYS)}

    def take(day):
        rows = [(i, *v) for i, v in exports[day].items()]
        return history.take_export(spark, scratch, day, spark.createDataFrame(rows, "athlete_id long, name string, weight string"))

    for n, place in enumerate(order):
        if n == 2:  # the run before this one fails after writing its changes, with another export
            broken = spark.createDataFrame([(1, "z", "z")], "athlete_id long, name string, weight string")
            history.sinks.upsert(scratch, ["athlete_id", "valid_from"])(
                history.changed_periods(None, broken, "athlete_id", DAYS[0], None), n)
        assert take(DAYS[place])
        assert _table(spark, scratch) == _by_hand({DAYS[p]: exports[DAYS[p]] for p in order[:n + 1]})
    assert not take(DAYS[0])
    for day in DAYS:
        held = {r.athlete_id: (r.name, r.weight) for r in history.valid_on(history.read_history(spark, scratch), day).collect()}
        assert held == exports[day]
