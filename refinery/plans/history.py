"""Every athlete's history over daily full exports, each value with the days it was valid.

A period is an unbroken series of exports in which an athlete's values are equal.
It runs from the first export's day up to, but not including, the day of the
first export after the series. An export can come late: it cuts the periods that
span its day, and its own rows join those before and after them that are equal.

A run writes only the periods that it changes, and at last the export's day. Until
then readers see the table as before, and the next run replaces what a failed one
left. One run at a time may write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.plans.identity import merge_by_majority
from refinery.sinks.tables import finished_folders
from refinery.streaming import sinks

FIRST, NEXT = "valid_from", "valid_to"
PERIOD = f"struct<{FIRST}: date, {NEXT}: date>"


def _runs(spark: SparkSession, path: str) -> list[int]:
    return finished_folders(spark, f"{path}/exports", "run")


def _periods(spark: SparkSession, path: str, key: str, run: int) -> DataFrame:
    return sinks.read_upserted(spark, path, [key, FIRST], through=run).where("NOT gone").drop("gone")


def read_history(spark: SparkSession, path: str, key: str = "athlete_id") -> DataFrame:
    """All periods, as the last finished run left them."""
    runs = _runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no export has been taken in under {path}")
    return _periods(spark, path, key, runs[-1])


def valid_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows that were valid on ``day``, without their periods."""
    when = F.lit(day)
    return history.where((F.col(FIRST) <= when) & (F.col(NEXT).isNull() | (F.col(NEXT) > when))).drop(FIRST, NEXT)


def _period(first: Column, following: Column) -> Column:
    return F.struct(first.alias(FIRST), following.alias(NEXT)).cast(PERIOD)


def changed_periods(history: DataFrame | None, export: DataFrame, key: str, day: dt.date,
                    following: dt.date | None) -> DataFrame:
    """Periods to write, or to remove (``gone``), so that ``history`` holds ``export`` of ``day``.

    ``following`` is the day of the first known export after it. Only periods that
    span ``day`` or start at ``following`` are compared. Equal values of one key
    meet in one group, which holds at most three pieces: before, on and after.
    """
    values = [c for c in export.columns if c != key]
    today, later = F.lit(day), F.lit(following).cast("date")
    rows = export.select(key, *values, F.array(_period(today, later)).alias("pieces"), F.lit(None).cast(PERIOD).alias("held"))
    if history is not None:
        first, end = F.col(FIRST), F.col(NEXT)
        spans = (first < today) & (end.isNull() | (end > today))
        before = F.when(spans, _period(first, today))
        after = F.when(later.isNotNull() & (end.isNull() | (end > later)), _period(F.greatest(first, later), end))
        old = history.where(spans | (first == later)).select(
            key, *values, F.array_compact(F.array(before, after)).alias("pieces"), _period(first, end).alias("held"))
        rows = rows.unionByName(old)
    grouped = rows.groupBy(key, *values).agg(F.array_sort(F.flatten(F.collect_list("pieces"))).alias("pieces"),
                                             F.collect_list("held").alias("held"))
    joined = F.array(_period(F.element_at("pieces", 1)[FIRST], F.element_at("pieces", -1)[NEXT]))
    now = F.when(F.exists("pieces", lambda p: p[FIRST] == today), joined).otherwise(F.col("pieces"))
    written = F.filter("now", lambda p: ~F.exists("held", lambda h: h.eqNullSafe(p)))
    removed = F.filter("held", lambda h: ~F.exists("now", lambda p: p[FIRST] == h[FIRST]))

    def marked(periods: Column, gone: bool) -> Column:
        return F.transform(periods, lambda p: F.struct(p[FIRST].alias(FIRST), p[NEXT].alias(NEXT), F.lit(gone).alias("gone")))

    return (grouped.withColumn("now", now)
            .select(key, *values, F.explode(F.concat(marked(written, False), marked(removed, True))).alias("_p"))
            .select(key, *values, "_p.*"))


def take_export(spark: SparkSession, path: str, day: dt.date, rows: DataFrame, key: str = "athlete_id") -> bool:
    """Put the full export of ``day`` in its place in the history at ``path``; False if it is there already.

    Rows with the same key are first merged by majority.
    """
    runs = _runs(spark, path)
    days = [] if not runs else [r.day for r in spark.read.parquet(*[f"{path}/exports/run={r}" for r in runs]).collect()]
    if day in days:
        print(f"history: the export of {day} has been taken in before")
        return False
    run = runs[-1] + 1 if runs else 0
    history = _periods(spark, path, key, runs[-1]) if runs else None
    export = merge_by_majority(rows, key).drop("source_rows")
    changes = changed_periods(history, export, key, day, min((d for d in days if d > day), default=None))
    sinks.upsert(path, [key, FIRST])(changes, run)
    spark.createDataFrame([(day,)], "day date").coalesce(1).write.mode("overwrite").parquet(f"{path}/exports/run={run}")
    return True
