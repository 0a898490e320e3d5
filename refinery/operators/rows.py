"""Row-level refinements: de-duplication, measure validity, run stamps."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.numbers import number_or_null
from refinery.operators.join import DEFAULT_BROADCAST_BYTES, size_bound_bytes
from refinery.workspace import shared_root


def drop_duplicate_rows(df: DataFrame, columns: Iterable[str] | None = None,
                        hash_first: bool = False,
                        max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Keep each distinct row (over ``columns``, default all) once; null equals null.

    The plain plan is a hash aggregate on all compared columns with a map-side
    partial step, so repeated rows collapse before the shuffle; the shuffle
    still carries every distinct row whole.

    ``hash_first`` is for wide rows (long texts) with few repeats: only a
    64-bit hash of each row is shuffled to find the hashes that occur more
    than once. That set is written to the session's checkpoint folder and,
    when its measured size is within ``max_broadcast_bytes``, broadcast: rows
    with a unique hash are kept as they are, without a shuffle, and only rows
    whose hash repeats go through the full-row de-duplication, which compares
    every column, so hash collisions never merge different rows. Above the
    bound the plain plan is used. The input is read three times.
    """
    base = df if columns is None else df.select(*columns)
    if not hash_first:
        return base.dropDuplicates()
    shared_root(df.sparkSession)  # the repeated hashes are checkpointed there
    cols = base.columns
    hashed = base.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in cols]))
    repeated = (hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_row_hash").checkpoint(eager=True))
    if size_bound_bytes(repeated) > max_broadcast_bytes:
        return base.dropDuplicates()
    rep = F.broadcast(repeated)
    singles = hashed.join(rep, "_row_hash", "left_anti").drop("_row_hash")
    repeats = hashed.join(rep, "_row_hash", "left_semi").drop("_row_hash").dropDuplicates()
    return singles.unionByName(repeats)


def parse_measures(df: DataFrame, measures: Iterable[str], strict: bool) -> DataFrame:
    """Replace each text measure by its strict or lenient double."""
    return df.withColumns({m: number_or_null(m, strict) for m in measures})


def keep_valid_measures(df: DataFrame, measures: Iterable[str], strict: bool = False,
                        drop_nan: bool = False) -> DataFrame:
    """Parse ``measures`` and keep rows where every one of them is present.

    With ``drop_nan`` a NaN counts as absent too (lenient parsing lets NaN through).
    """
    ms = list(measures)
    parsed = parse_measures(df, ms, strict)
    cond = F.lit(True)
    for m in ms:
        c = F.col(m).isNotNull()
        if drop_nan:
            c = c & ~F.isnan(F.col(m))
        cond = cond & c
    return parsed.where(cond)


def keep_present(df: DataFrame, columns: Iterable[str], drop_nan: bool = True) -> DataFrame:
    """Keep rows where every listed double column is set (and, by default, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        ok = F.col(c).isNotNull()
        if drop_nan:
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.where(cond)


def run_time_literal(when: dt.datetime, ntz: bool = False):
    """A literal timestamp column for ``when``.

    An aware datetime is an instant. A naive one is a wall-clock time: read in
    the session time zone for ``timestamp``, kept as is for ``timestamp_ntz``,
    so the value never depends on the machine's clock or zone.
    """
    if when.tzinfo is not None:
        if ntz:
            utc = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return F.lit(utc.isoformat(sep=" ")).cast("timestamp_ntz")
        return F.lit(when).cast("timestamp")
    text = F.lit(when.isoformat(sep=" "))
    return text.cast("timestamp_ntz" if ntz else "timestamp")


def stamp(df: DataFrame, name: str, when: dt.datetime, ntz: bool = False) -> DataFrame:
    """Add one literal run time column, the same in every row and every rerun."""
    return df.withColumn(name, run_time_literal(when, ntz))
