r"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is 1 if it is 1 in over half of the hashes of
the text's word shingles. Documents whose fingerprints differ in few bits are
linked, and linked documents form groups.

All pairs within ``distance`` bits are found exactly. The 64 bits are cut into
``distance + 3`` segments; fingerprints that differ in at most ``distance`` bits
agree in at least three segments, so each choice of three segments is a way to
deal fingerprints out to tasks. Within a task, a hierarchical index does the
search: fingerprints are sorted by the agreed bits, then by Gray-code rank,
which keeps neighbours alike. Each upper node keeps the bits that its members
share. Two nodes whose shared bits already differ too often are dropped with all
their members, and so are nodes whose members are linked already; what remains
is opened level by level.

Equal fingerprints are merged before the search, and each task returns one link
for a fingerprint at most, so a group of copies costs no more than its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from refinery.llm.columns import named, utf8, with_results
from refinery.llm.components import connected_components
from refinery.operators.join import bounded_broadcast
from refinery.workspace import shared_root

SEED = 42
#: Members of an index node on each level, and node pairs compared at once.
FAN, CHUNK = 8, 1 << 20
#: A fingerprint of more than this part of all rows is frequent, so there are fewer frequent ones than this number.
FREQUENT = 10_000


def fingerprint(text: bytes, width: int) -> int:
    """The SimHash of the text's ``width``-word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(width, len(words)) - 1:].tolist()
    ones, n = np.zeros(64, np.int64), len(ends)
    for at in range(0, n, 100_000):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + 100_000], ends[at:at + 100_000])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text: str = "text", width: int = 3,
                 result: str = "fingerprint") -> DataFrame:
    """Add each text's fingerprint as a signed 64-bit number; without words it is 0."""
    @F.arrow_udf("bigint")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.array([fingerprint(t, width) for t in utf8(batch)], np.uint64)
            yield pa.array(found.view(np.int64))

    return with_results(df, F.struct(hashed(named(text)).alias(result)), [result])


def segment_masks(distance: int) -> list[int]:
    """For each choice of three segments, the bits that a close pair may agree in."""
    n = distance + 3
    edges = [round(64 * i / n) for i in range(n + 1)]
    segments = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(segments, 3)]


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each number in the reflected binary Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class Links:
    """Groups of linked members, each known by its smallest member."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            open_ = a != b
            a, b = a[open_], b[open_]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (self.root != (up := self.root[self.root])).any():
                self.root = up


def close_links(prints: np.ndarray, agreed: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints equal in the ``agreed`` bits and within ``distance``."""
    agreed = np.uint64(agreed)
    prints = prints[np.lexsort((gray_rank(prints & ~agreed), prints & agreed))]
    links = Links(len(prints))

    def near(a, b, bits_a, bits_b, shared):
        apart = (bits_a ^ bits_b) & shared
        return ((apart & agreed) == 0) & (np.bitwise_count(apart) <= distance)

    every = np.uint64(2**64 - 1)
    for step in range(1, min(FAN, len(prints))):  # neighbours in Gray order link most of a dense group
        a = np.arange(len(prints) - step)
        found = near(a, a + step, prints[a], prints[a + step], every)
        links.add(a[found], a[found] + step)

    levels = [(prints, np.full(len(prints), every))]
    while len(levels[-1][0]) > FAN:
        bits, shared = levels[-1]
        cuts = np.arange(0, len(bits), FAN)
        ones, any_one = np.bitwise_and.reduceat(bits, cuts), np.bitwise_or.reduceat(bits, cuts)
        common = np.bitwise_and.reduceat(shared, cuts) & ~(ones ^ any_one)
        levels.append((ones & common, common))

    def linked_nodes(level: int) -> np.ndarray:
        """For each node, the group that all its members are in, or -1."""
        cuts = np.arange(0, len(prints), FAN ** level)
        low, high = (f.reduceat(links.root, cuts) for f in (np.minimum, np.maximum))
        return np.where(low == high, low, -1)

    top = len(levels) - 1
    pairs = np.triu_indices(len(levels[top][0]))
    stack = [(top, np.array(pairs[0]), np.array(pairs[1]))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > CHUNK:
            stack += [(level, a[:CHUNK], b[:CHUNK]), (level, a[CHUNK:], b[CHUNK:])][::-1]
            continue
        bits, shared = levels[level]
        open_ = near(a, b, bits[a], bits[b], shared[a] & shared[b])
        a, b = a[open_], b[open_]
        if level == 0:
            links.add(a, b)
            continue
        group = linked_nodes(level)
        open_ = (group[a] == -1) | (group[a] != group[b])
        a, b = a[open_], b[open_]
        below, each = len(levels[level - 1][0]), np.arange(FAN)
        for at in range(0, len(a), CHUNK // FAN ** 2):
            low, high = a[at:at + CHUNK // FAN ** 2], b[at:at + CHUNK // FAN ** 2]
            left = np.repeat((low[:, None] * FAN + each), FAN, axis=1).ravel()
            right = np.tile((high[:, None] * FAN + each), (1, FAN)).ravel()
            inside = (left <= right) & (right < below) & (left < below)
            stack.append((level - 1, left[inside], right[inside]))
    moved = np.flatnonzero(links.root != np.arange(len(prints)))
    return prints[moved], prints[links.root[moved]]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (columns ``a``, ``b``) that join all distinct ``fingerprint`` values within ``distance``."""
    masks = segment_masks(distance)
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    dealt = prints.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m))
                                              for m in signed])).alias("choice", "agreed"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[np.zeros(0, np.int64), np.zeros(0, np.int32)]]
        columns += [[c.to_numpy() for c in batch.columns] for batch in batches]
        prints, choice = (np.concatenate(c) for c in zip(*columns))
        for i, agreed in enumerate(masks):
            a, b = close_links(prints[choice == i].view(np.uint64), agreed, distance)
            yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (dealt.repartition("choice", "agreed").select("fingerprint", "choice")
            .mapInArrow(search, "a bigint, b bigint"))


def with_group(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Add the columns of ``groups`` (one row for each ``fingerprint``, with its number of rows ``n``) to ``rows``.

    Rows of frequent fingerprints stay where they are, so copies of one text don't meet in one task.
    """
    frequent = F.col("n") * FREQUENT > total
    common = F.broadcast(groups.where(frequent).drop("n"))
    rest = rows.join(common.select("fingerprint"), "fingerprint", "left_anti")
    return rows.join(common, "fingerprint").unionByName(rest.join(groups.where(~frequent).drop("n"), "fingerprint"))


def group_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``component_id`` and ``component`` of every row of ``df``.

    Fingerprints link at ``distance`` or fewer differing bits. ``component_id``
    is the smallest id reachable over links, the row's own included; rows
    without an id get one too, and it is null where no row of the group has an
    id. ``component`` is one fingerprint of the group and never null. Null texts
    and texts without words have fingerprint 0 and link like any other.
    Repeated rows stay repeated.
    """
    spark = df.sparkSession
    shared_root(spark)
    rows = fingerprints(df.select(named(doc_id).alias("doc_id"), named(text).alias("text")),
                        "text", width).select("doc_id", "fingerprint").checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).checkpoint()
    groups = connected_components(near_links(distinct, distance))
    joined = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", "n", F.coalesce("component", "fingerprint").alias("component"))
    least = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = joined.join(least, "component").select("fingerprint", "component_id", "component", "n").checkpoint()
    return with_group(rows, ids, rows.count()).select("doc_id", "fingerprint", "component_id", "component")


def drop_near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         width: int = 3, distance: int = 2) -> DataFrame:
    """``df`` with one row of each group of near duplicates: the one with the smallest id.

    Texts are shuffled only where the kept ids are too many to broadcast, and
    for rows that an id can't tell apart: those without one and repeated ids.
    """
    groups = group_near_duplicates(df, doc_id, text, width, distance)
    by_id = (groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.bool_or(F.col("doc_id") == F.col("component_id")).alias("kept"))
             .where("kept").checkpoint())
    single = bounded_broadcast(by_id.where("n = 1").select(F.col("doc_id").alias("_id")))
    several = bounded_broadcast(by_id.where("n > 1").select(F.col("doc_id").alias("_id")))
    unclear = df.where(named(doc_id).isNull()).unionAll(df.join(several, named(doc_id) == F.col("_id"), "left_semi"))
    known = groups.select(F.col("fingerprint").alias("_known"), "component_id", "component").distinct().select(
        "_known", F.struct("component_id", "component").alias("_group"))
    held = fingerprints(unclear.select(F.struct("*").alias("_row"), named(text).alias("_text"), named(doc_id).alias("_own")),
                        "_text", width, "_print")
    chosen = (held.join(known, F.col("_print") == F.col("_known"))
              .where(F.col("_own").eqNullSafe(F.col("_group.component_id")))
              .withColumn("_component", F.col("_group.component")).dropDuplicates(["_component"]).select("_row.*"))
    return df.join(single, named(doc_id) == F.col("_id"), "left_semi").unionAll(chosen)
