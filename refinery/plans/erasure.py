"""Erasing athletes who ask for it from all layers, for good.

Their ids go to a list beside the bronze tables before any row is touched. The
daily run leaves out all rows with a listed id while it lands files, so files
that still hold these athletes don't bring them back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.join import bounded_broadcast
from refinery.plans import medallion
from refinery.plans.medallion import ATHLETE_GOLD, ERASED, GoldSpec, Layers, erased_ids, without_erased
from refinery.sinks.tables import finished_folders, is_finished, write_counted


def remember_erased(spark: SparkSession, layers: Layers, ids: DataFrame) -> int:
    """Add the ids that the list lacks; returns their number. ``ids`` has the key as its only column."""
    path, key = layers.path("bronze", ERASED), ids.columns[0]
    ids = ids.dropna().select(ids[key].cast("long").alias(key)).distinct()
    known = erased_ids(spark, layers)
    if known is not None:
        ids = ids.join(known, key, "left_anti")
    number = max(finished_folders(spark, path, "erasure"), default=-1) + 1
    return write_counted(ids, f"{path}/erasure={number}")


def erase_rows(spark: SparkSession, layers: Layers, layer: str, table: str, erased: DataFrame) -> int:
    """Rewrite a bronze or silver table without the rows of ``erased``; returns the rows erased.

    The remaining rows are written beside the table before they replace it. If
    that is cut off, the next call finds them there and finishes the work. The
    copy is emptied at the end, so no later erasure has to look for rows in it.
    """
    path, copy = layers.path(layer, table), layers.path(layer, f"_kept/{table}")
    key = erased.columns[0]
    has_copy = is_finished(spark, copy) and not spark.read.parquet(copy).isEmpty()
    gone = 0
    if is_finished(spark, path):
        rows = spark.read.parquet(path)
        gone = rows.join(bounded_broadcast(erased), key, "left_semi").count()
        if gone:
            without_erased(rows, erased).write.mode("overwrite").parquet(copy)
    elif not has_copy:
        raise FileNotFoundError(f"{path} is incomplete and has no copy; the next daily run writes it anew")
    if gone or not is_finished(spark, path):
        without_erased(spark.read.parquet(copy), erased).write.mode("overwrite").parquet(path)
    if gone or has_copy:
        spark.createDataFrame([], spark.read.parquet(path).schema).write.mode("overwrite").parquet(copy)
    return gone


def erase(spark: SparkSession, layers: Layers, ids: DataFrame, run_ts: dt.datetime, spec: GoldSpec = ATHLETE_GOLD,
          tables: Sequence[str] | None = None) -> dict[tuple[str, str], int]:
    """Erase all rows with one of ``ids`` from bronze and silver, and rebuild gold without them.

    ``ids`` has one column, named as the key in the tables; rows without a key stay.
    Returns the rows erased for each layer and table. A call that failed can be
    repeated, and one for ids erased before leaves all tables as they are.
    """
    added = remember_erased(spark, layers, ids)
    erased = erased_ids(spark, layers)
    report = {(layer, table): erase_rows(spark, layers, layer, table, erased)
              for layer in ("bronze", "silver") for table in tables or (spec.dim, spec.fact)}
    print(f"erasure: {added} new ids; rows erased: {report}")
    medallion.build_gold(spark, layers, spec, run_ts)
    return report
