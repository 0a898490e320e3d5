"""Sharding by histogram sort: shards of near equal size, each a range of sort keys.

Splitters between shards are found without sorting: each pass counts the exact
bytes below candidate boundaries over all partitions, and only the cells that
hold a missing splitter are probed again, more finely. Once every splitter is
within the tolerance, the rows move to their shards in a single exchange.

The sort key is a pair of hashes: first of the columns whose equal values
belong together, then of those that tell the rows apart. A group larger than
the tolerance is split between neighbouring shards by the second hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.columns import named
from refinery.workspace import shared_root

#: Bits below a cell, on each level: the first key in 7 levels, then the second in 8.
LEVELS = [*(("high", s) for s in range(48, -1, -8)), *(("low", s) for s in range(56, -1, -8))]
SECOND = 7
LEAST, MOST = -(1 << 63), (1 << 63) - 1
#: Bytes of rows that one task numbers and writes.
PART_BYTES = 128 << 20


def find_splitters(rows: DataFrame, targets: list[int], tolerance: float) -> list[tuple[int, int]]:
    """For each target, a key with about that much size below it.

    ``rows`` has the columns ``high`` and ``low`` (the key) and ``size``. A
    splitter misses its target by more than ``tolerance`` only if all rows in
    between have the same key; then it is the nearer end of them.
    """
    found: dict[int, tuple[int, int]] = {}
    cells = {(0, 0, 0): (0, [*range(len(targets))])} if targets else {}
    while cells:
        level = min(at for at, *_ in cells)
        now = {key[1:]: cells.pop(key) for key in [k for k in cells if k[0] == level]}
        for inside, (below, wanted) in now.items():
            edges = _histogram(rows, level, *inside)
            for size, start, after, single in edges:
                here = [i for i in wanted if below <= targets[i] < below + size]
                left, right = ([i for i in here if abs(edge - targets[i]) <= tolerance]
                               for edge in (below, below + size))
                rest = [i for i in here if i not in left and i not in right]
                deeper = SECOND if single and level < SECOND else level + 1
                if deeper == len(LEVELS):
                    left += [i for i in rest if 2 * (targets[i] - below) <= size]
                    right += [i for i in rest if 2 * (targets[i] - below) > size]
                elif rest:
                    high = single[0] if deeper >= SECOND else start[0]
                    cells[deeper, high, start[1] if level >= SECOND else LEAST] = below, rest
                found |= dict.fromkeys(right, after) | dict.fromkeys(left, start)
                below += size
    return [found.get(i, (MOST, MOST)) for i in range(len(targets))]


def _histogram(rows: DataFrame, level: int, high: int, low: int) -> list[tuple]:
    """Size, first key, next key and only first key (if one) of each cell inside a probed cell."""
    column, shift = LEVELS[level]
    if level >= SECOND:
        rows = rows.where(F.col("high") == high)
    if level not in (0, SECOND):
        begin = high if column == "high" else low
        rows = rows.where(F.shiftright(column, shift + 8) == begin >> (shift + 8))
    counted = rows.groupBy(F.shiftright(column, shift).alias("cell")).agg(
        F.sum("size").alias("size"), F.min("high").alias("first"), F.max("high").alias("last"))

    def key(cell: int) -> tuple[int, int]:
        edge = min(cell << shift, MOST)
        return (edge, LEAST) if column == "high" else (high, edge)

    return [(r["size"], key(r.cell), key(r.cell + 1), (r.first,) if r.first == r.last else None)
            for r in sorted(counted.collect(), key=lambda r: r.cell)]


def part_of(splitters: list[tuple[int, int]], high: Column, low: Column) -> Column:
    """How many of the sorted splitters are at or below a key, by binary search."""
    def among(a: int, b: int) -> Column:
        if a == b:
            return F.lit(a)
        middle = (a + b) // 2
        edge = splitters[middle]
        below = (high < edge[0]) | ((high == edge[0]) & (low < edge[1]))
        return F.when(below, among(a, middle)).otherwise(among(middle + 1, b))

    return among(0, len(splitters))


def shard_by_size(df: DataFrame, shards: int, size: Column, together: list[str], apart: list[str],
                  tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's gapless position in it from 0.

    The sums of ``size`` are as equal as whole rows allow, up to ``tolerance``
    of a shard on each side. Rows equal in the columns ``together`` share a
    shard unless that breaks the tolerance; rows equal in the columns ``apart``
    too always do. Nulls are equal to each other. A table without rows gives one.
    """
    spark = df.sparkSession
    shared_root(spark)
    keys = {"_high": F.xxhash64(*map(named, together)), "_low": F.xxhash64(*map(named, apart)),
            "_size": size.cast("bigint")}
    rows = df.select(*[c.alias(n[1:]) for n, c in keys.items()]).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    splitters = sorted(find_splitters(rows, [total * i // shards for i in range(1, shards)],
                                      tolerance * total / shards))
    # Rows of a shard are numbered in parts, so that no task has to hold a shard.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(math.ceil(total / shards / PART_BYTES), math.ceil(tasks / shards))

    def placed(high: str, low: str) -> dict[str, Column]:
        return {"shard": part_of(splitters, F.col(high), F.col(low)),
                "_part": F.pmod(F.col(low), F.lit(parts)).cast("int")}

    counted = rows.select(*[c.alias(n) for n, c in placed("high", "low").items()]).groupBy(
        "shard", "_part").count()
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select(F.col("shard").alias("_shard"), F.col("_part").alias("_of"),
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    held = df.select(*map(named, kept), *[c.alias(n) for n, c in keys.items()])
    held = held.select("*", *[c.alias(n) for n, c in placed("_high", "_low").items()])
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_high", "_low"))
    return (held.withColumn("_place", place)
            .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("_part") == F.col("_of")))
            .select(*map(named, kept), "shard", (F.col("_start") + F.col("_place") - 1).alias("slot")))
