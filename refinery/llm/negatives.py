"""Mining hard negatives: rows of other labels that are almost as close to an anchor as its positives.

Anchors are a stated part of the rows and meet all rows in blocks: each pass
over the table scores one block of anchors of bounded size. A pair's score
becomes part of a key (anchor, falling score, id). The keys are sorted in one
shuffle, and a streaming iterator reads each anchor's pairs from the closest on:
a positive opens a window of scores below its own, a negative is emitted for
each window that it falls into and that is not full. No anchor's pairs are ever
held together.

Few pairs need the shuffle. A first pass finds the scores of each anchor's
positives, which fix the windows. A task then sends, for each anchor, only its
closest positives and the first negatives of each window; the others could
never be emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.columns import bound_batches, named
from refinery.workspace import run_folder

#: Anchors of one pass; rows and anchors whose scores a task holds at once.
BLOCK, ROWS, ANCHORS = 1 << 14, 1 << 11, 1 << 9
#: Found pairs that a task gathers before it drops those that others outdo.
GATHERED = 1 << 20
#: A pair's sort key: anchor, falling score, positives (0) before negatives (1), id.
KEY = np.dtype([("anchor", ">u4"), ("fall", ">u8"), ("negative", "u1"), ("id", ">u8")])
TOP, SIGN = (1 << 63) - 1, 1 << 63
#: Double precision holds every whole number below this one, and a row's place fits beside it.
EXACT = 1 << 50
FOUND = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
         "positive_score bigint, negative_score bigint")


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray  # whole numbers, one row for each vector

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch], scale: int) -> Vectors:
        table = pa.Table.from_batches(batches)
        vectors = table["vector"].combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        values = np.zeros((len(table), max(lengths, default=0)))
        inside = np.arange(values.shape[1]) < lengths[:, None]
        values[inside] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), values)

    def part(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])

    def scores(self, others: Vectors) -> np.ndarray:
        """Inner products with all ``others``; a shorter vector counts as filled up with zeros."""
        n = min(self.values.shape[1], others.values.shape[1])
        a, b = self.values[:, :n], others.values[:, :n]
        if n * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) >= EXACT:
            raise ValueError(f"components are too large for scores below {EXACT}")
        return (a @ b.T).astype(np.int64)


@dataclass(frozen=True)
class Rule:
    """What is mined: so many positives of each anchor, and so many negatives of each positive
    whose score lies between ``least`` and ``most`` percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least: int = 50
    most: int = 95

    def fits(self, negative, positive):
        return (self.least * positive <= 100 * negative) & (100 * negative <= self.most * positive)


def row_chunks(batches: Iterable[pa.RecordBatch], scale: int) -> Iterator[Vectors]:
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= ROWS:
            yield Vectors.read(waiting, scale)
            waiting = []
    if waiting:
        yield Vectors.read(waiting, scale)


def first_pairs(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``scores``, up to ``n`` allowed columns of the highest scores, the first in a tie."""
    width = scores.shape[1]
    none = np.iinfo(np.int64).max
    # Higher scores make smaller keys; the column decides ties.
    order = np.where(allowed, (scores.max(axis=1, initial=0)[:, None] - scores) * width + np.arange(width), none)
    if width > n:
        order = np.partition(order, n - 1, axis=1)[:, :n]
    row, place = np.nonzero(order != none)
    return row, order[row, place] % width


def closest(found: list[np.ndarray], rule: Rule) -> np.ndarray:
    """Of pairs (anchor, window, falling score, id), those that their anchor's window may still need."""
    pairs = np.concatenate([np.zeros((0, 4), np.int64), *found])
    pairs = pairs[np.lexsort(pairs.T[::-1])]
    new = np.flatnonzero(np.any(np.diff(pairs[:, :2], axis=0, prepend=-1), axis=1))
    place = np.arange(len(pairs)) - np.repeat(new, np.diff(np.append(new, len(pairs))))
    return pairs[place < np.where(pairs[:, 1] == 0, rule.positives, rule.negatives)]


def find_pairs(anchors: Vectors, windows: np.ndarray | None, rule: Rule,
               chunks: Iterable[Vectors]) -> np.ndarray:
    """The pairs of some rows with all anchors that may matter.

    Window 0 holds positives. Without the scores of all positives (``windows``:
    one column for each, -1 where there is none) only positives are looked for.
    """
    found: list[np.ndarray] = []
    for rows in chunks:
        rows = rows.part(np.argsort(rows.ids, kind="stable"))
        for at in range(0, len(anchors.ids), ANCHORS):
            some = anchors.part(slice(at, at + ANCHORS))
            scores = some.scores(rows)
            same = some.labels[:, None] == rows.labels
            wanted = [(same & (some.ids[:, None] != rows.ids), rule.positives)]
            for positive in () if windows is None else windows[at:at + ANCHORS].T[:, :, None]:
                wanted.append((~same & rule.fits(scores, positive), rule.negatives))
            for window, (allowed, n) in enumerate(wanted):
                anchor, row = first_pairs(scores, allowed, n)
                found.append(np.stack([anchor + at, np.full(len(row), window), -scores[anchor, row], rows.ids[row]], 1))
        if sum(map(len, found)) > GATHERED:
            found = [closest(found, rule)]
    return closest(found, rule)


def sort_keys(pairs: np.ndarray) -> list[bytes]:
    keys = np.zeros(len(pairs), KEY)
    keys["anchor"], keys["negative"] = pairs[:, 0], pairs[:, 1] > 0
    keys["fall"] = (pairs[:, 2] + TOP).astype(np.uint64)
    keys["id"] = pairs[:, 3].astype(np.uint64) ^ np.uint64(SIGN)
    data = np.unique(keys).tobytes()  # a negative may lie in several windows
    return [data[i:i + KEY.itemsize] for i in range(0, len(data), KEY.itemsize)]


def read_keys(keys: Iterable[tuple[bytes, None]]) -> Iterator[tuple[int, int, bool, int]]:
    """Anchor, score, whether it is a negative, and id of each sorted key."""
    for key, _ in keys:
        yield (int.from_bytes(key[:4]), TOP - int.from_bytes(key[4:12]), key[12] == 1, int.from_bytes(key[13:]) - SIGN)


def positive_scores(keys: Iterable[tuple[bytes, None]], rule: Rule) -> Iterator[tuple[int, int, int]]:
    """Anchor, place and score of each anchor's first positives."""
    current, n = None, 0
    for anchor, score, _, _ in read_keys(keys):
        current, n = anchor, n + 1 if anchor == current else 0
        if n < rule.positives:
            yield anchor, n, score


def mined(keys: Iterable[tuple[bytes, None]], ids: np.ndarray, rule: Rule) -> Iterator[tuple]:
    """Open a window at each of an anchor's first positives; emit the negatives that fall into open ones."""
    current, windows = None, []
    for anchor, score, negative, other in read_keys(keys):
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            if len(windows) < rule.positives:
                windows.append([other, score, 0])
            continue
        for window in windows:
            if window[2] < rule.negatives and rule.fits(score, window[1]):
                window[2] += 1
                yield int(ids[anchor]), window[0], window[2], other, window[1], score


def anchor_blocks(anchors: DataFrame, scale: int) -> Iterator[Vectors]:
    """The anchors in blocks; the driver holds one at a time."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with pa.BufferOutputStream() as out:
                with pa.ipc.new_stream(out, batch.schema) as stream:
                    stream.write_batch(batch)
                yield pa.RecordBatch.from_pydict({"batch": [out.getvalue().to_pybytes()]})

    waiting: list[pa.RecordBatch] = []
    for row in anchors.mapInArrow(packed, "batch binary").toLocalIterator(prefetchPartitions=True):
        waiting += pa.ipc.open_stream(row.batch)
        if sum(map(len, waiting)) >= BLOCK:
            yield Vectors.read(waiting, scale)
            waiting = []
    if waiting:
        yield Vectors.read(waiting, scale)


def mine_hard_negatives(df: DataFrame, anchor: Column, rule: Rule = Rule(), vec_id: str = "vec_id",
                        label: str = "label", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the closest negatives that are not too close.

    Scores are inner products of the components times ``scale``, rounded down.
    Positives are the closest other rows of the anchor's label; ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id`` and both scores.

    Rows with a null id, label or vector, or with a null, NaN or infinite
    component, take no part. A shorter vector counts as filled up with zeros.
    Repeated rows are candidates each on their own, though never of an anchor
    with their id; repeated anchors are searched for each on their own. Labels
    are whole numbers. Components so large that a score may reach 2**50 fail
    the job. A table without rows or anchors gives no rows.
    """
    spark = df.sparkSession
    bound_batches(spark)
    finite = F.forall(named(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.select(named(vec_id).cast("bigint").alias("id"), named(label).cast("bigint").alias("label"),
                     named(vector).alias("vector"), anchor.alias("anchor")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    folder = run_folder(spark, "hard_negatives")
    blocks = 0
    for blocks, block in enumerate(anchor_blocks(rows.where("anchor").drop("anchor"), scale), 1):
        keys = _sorted_keys(rows.drop("anchor"), block, None, rule, scale)
        windows = np.full((len(block.ids), rule.positives), -1)
        for number, place, score in keys.mapPartitions(lambda k: positive_scores(k, rule)).collect():
            windows[number, place] = score
        ids = spark.sparkContext.broadcast(block.ids)
        keys = _sorted_keys(rows.drop("anchor"), block, windows, rule, scale)
        found = keys.mapPartitions(lambda k, ids=ids: mined(k, ids.value, rule))
        spark.createDataFrame(found, FOUND, verifySchema=False).write.parquet(f"{folder}/block={blocks}")
    return spark.read.schema(FOUND).parquet(folder).select(*[f.split()[0] for f in FOUND.split(", ")]) if blocks \
        else spark.createDataFrame([], FOUND)


def _sorted_keys(rows: DataFrame, block: Vectors, windows: np.ndarray | None, rule: Rule, scale: int) -> RDD:
    """The keys of all pairs that matter, each anchor's in one partition and in order."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((block, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = sort_keys(find_pairs(*shared.value, rule, row_chunks(batches, scale)))
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary())})

    anchor_of: Callable[[bytes], int] = lambda key: int.from_bytes(key[:4])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (rows.mapInArrow(search, "key binary").rdd.map(lambda r: (bytes(r.key), None))
            .repartitionAndSortWithinPartitions(tasks, anchor_of))
