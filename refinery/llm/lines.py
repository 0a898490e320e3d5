r"""Removing lines that many documents share.

Lines are compared by key: the line without white space (``[\x20\x09-\x0D]``)
at both ends and with A-Z in lower case. Most lines of a corpus occur once and
should never be shuffled, so the job reads the texts three times:

1. Tasks put each document's line hashes into two Bloom filters, one of hashes
   seen once and one of hashes seen again. Merged, a hash that two tasks each
   saw once is in both their first filters and so moves to the second.
2. Only lines that the second filter holds are shuffled, as 128-bit hashes, and
   counted exactly. A fuller filter sends more lines here but changes no result.
3. The lines found too often are removed. Their hashes are broadcast while they
   are few; otherwise their positions are joined to the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from refinery.llm.columns import named, utf8, with_results
from refinery.workspace import shared_root

#: Bits of one filter for each line of the corpus, and the largest filter (128 MiB).
BITS_PER_LINE, MOST_BITS = 8, 1 << 30
#: Bytes of a filter that are merged in one row.
BLOCK = 1 << 16
#: Removed lines whose hashes are broadcast; each takes about 150 bytes in a Python worker.
MOST_BROADCAST = 1_000_000
PROBES = 4

RESULTS = {"n_lines": "bigint", "n_dropped": "bigint", "kept": "string"}


def line_keys(text: bytes, min_chars: int = 1) -> list[bytes | None]:
    """A 128-bit hash of each line's key, or None for keys of fewer than ``min_chars``."""
    keys = [line.strip().lower() for line in text.split(b"\n")]
    if min_chars > 1:
        keys = [k if len(k.decode(errors="replace")) >= min_chars else b"" for k in keys]
    return [xxh3_128_digest(k) if k else None for k in keys]


class Bloom:
    """A Bloom filter over 128-bit hashes, held as two 64-bit numbers each."""

    def __init__(self, bits: int, data: np.ndarray | None = None):
        self.mask = np.uint64(bits - 1)
        self.data = np.zeros(bits // 8, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(PROBES):
            at = (hashes[:, 0] + np.uint64(i) * (hashes[:, 1] | np.uint64(1))) & self.mask
            yield at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for byte, bit in self._places(hashes):
            np.bitwise_or.at(self.data, byte, bit)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._places(hashes):
            found &= (self.data[byte] & bit) != 0
        return found


def as_pairs(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def repeated_lines_filter(texts: DataFrame, min_chars: int) -> Bloom:
    """A filter that holds every line key found in two or more rows of the text column."""
    text = texts.columns[0]
    lines = texts.agg(F.sum(F.octet_length(text) + 1 - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))))).first()[0] or 1
    bits = min(MOST_BITS, max(8 * BLOCK, 1 << (int(lines) * BITS_PER_LINE - 1).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = Bloom(bits), Bloom(bits)
        for batch in batches:
            keys = [k for t in utf8(batch.column(0)) for k in {*line_keys(t, min_chars)} if k]
            if not keys:
                continue
            order = np.unique(np.array(keys, "V16"), return_counts=True)
            found = as_pairs([order[0].tobytes()])
            again.add(found[(order[1] > 1) | once.holds(found)])
            once.add(found)
        yield from blocks(enumerate(zip(once.data.reshape(-1, BLOCK),
                                        again.data.reshape(-1, BLOCK))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for block, *parts in zip(*(c.to_pylist() for c in batch.columns)):
                once, again = (np.frombuffer(p, np.uint8) for p in parts)
                if block in merged:
                    once0, again0 = merged[block]
                    once, again = once0 | once, again0 | again | (once0 & once)
                merged[block] = once, again
        yield from blocks(merged.items())

    def blocks(rows) -> Iterator[pa.RecordBatch]:
        for block, (once, again) in rows:
            if once.any():
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block], pa.int32()), "once": [once.tobytes()],
                     "again": [again.tobytes()]})

    kind = "block int, once binary, again binary"
    # A task's filter has its full size however few lines it read, so few tasks build filters.
    tasks = 4 * texts.sparkSession.sparkContext.defaultParallelism
    merged = texts.coalesce(tasks).mapInArrow(build, kind).repartition("block").mapInArrow(merge, kind)
    data = np.zeros(bits // 8, np.uint8)
    for row in merged.select("block", "again").collect():
        data[row.block * BLOCK:(row.block + 1) * BLOCK] = np.frombuffer(row.again, np.uint8)
    return Bloom(bits, data)


def shared_lines(df: DataFrame, text: str, min_docs: int, min_chars: int = 1,
                 order: str | None = None) -> DataFrame:
    """Keys found in at least ``min_docs`` rows: ``key``, ``n_docs`` and, with ``order``,
    the smallest value of that column among these rows as ``first``."""
    texts = df.select(named(text).alias("text"))
    seen_again = df.sparkSession.sparkContext.broadcast(repeated_lines_filter(texts, min_chars))

    @F.arrow_udf("array<binary>")
    def suspects(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [[k for k in {*line_keys(t, min_chars)} if k] for t in utf8(batch)]
            flat = [k for row in rows for k in row]
            held = seen_again.value.holds(as_pairs(flat)) if flat else np.zeros(0, bool)
            ends = np.cumsum([0, *map(len, rows)])
            count = np.concatenate([[0], np.cumsum(held)])[ends]
            yield pa.ListArray.from_arrays(
                pa.array(count, pa.int32()),
                pa.array([k for k, h in zip(flat, held) if h], pa.binary()))

    first = [F.min("row").alias("first")] if order else []
    rows = df.select(*([named(order).alias("row")] if order else []),
                     F.explode(suspects(named(text))).alias("key"))
    counted = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), *first)
    shared_root(df.sparkSession)
    return counted.where(F.col("n_docs") >= min_docs).checkpoint()


def drop_shared_lines(df: DataFrame, text: str = "text", min_docs: int = 10, min_chars: int = 1,
                      keep_first: str | None = None,
                      max_broadcast: int = MOST_BROADCAST) -> DataFrame:
    r"""Add ``n_lines``, ``n_dropped`` and ``kept``: the text without widely shared lines.

    A line goes from every row if its key, of at least ``min_chars`` code points,
    is found in at least ``min_docs`` rows; repeats inside one row count once.
    Lines are what \n splits, so null and empty texts have one empty line, which
    always stays. ``keep_first`` names a column: the rows with its smallest value
    among those that share a line keep that line.
    """
    shared = shared_lines(df, text, min_docs, min_chars, keep_first)
    if shared.count() > max_broadcast:
        return _drop_by_join(df, shared, text, min_chars, keep_first)
    first = {bytes(r.key): r.first if keep_first else None
             for r in shared.select("key", *(["first"] if keep_first else [])).toLocalIterator()}
    known = df.sparkSession.sparkContext.broadcast(first)

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in RESULTS.items()) + ">")
    def cleaned(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, rows in batches:
            shared, out = known.value, []
            for data, row in zip(utf8(texts), rows.to_pylist()):
                lines = data.split(b"\n")
                kept = [line for line, key in zip(lines, line_keys(data, min_chars))
                        if key not in shared or (row is not None and shared[key] == row)]
                out.append((len(lines), len(lines) - len(kept), b"\n".join(kept)))
            n_lines, n_dropped, kept = [*zip(*out)] or [()] * 3
            yield pa.StructArray.from_arrays(
                [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], [*RESULTS])

    row = named(keep_first) if keep_first else F.lit(None).cast("int")
    return with_results(df, cleaned(named(text), row), RESULTS)


def _drop_by_join(df: DataFrame, shared: DataFrame, text: str, min_chars: int,
                  keep_first: str | None) -> DataFrame:
    """The same result where the shared lines are too many to broadcast.

    Rows meet their dropped positions by a hash of the text (and the order
    column), so rows that are equal in both share one entry.
    """
    @F.arrow_udf("array<binary>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([line_keys(t, min_chars) for t in utf8(batch)], pa.list_(pa.binary()))

    own = [named(keep_first)] if keep_first else []
    row = F.struct(F.xxhash64(named(text), *own), F.crc32(F.coalesce(named(text), F.lit(""))),
                   F.octet_length(named(text)))
    lines = df.select(row.alias("row"), *[c.alias("own") for c in own],
                      F.posexplode(keys(named(text))).alias("at", "key"))
    found = lines.where("key IS NOT NULL").join(shared, "key")
    if keep_first:
        found = found.where(~F.col("own").eqNullSafe(F.col("first")))
    dropped = found.groupBy(F.col("row").alias("_of")).agg(F.collect_set("at").alias("_dropped"))
    held = df.withColumn("_row", row)
    joined = held.join(dropped, held["_row"] == dropped["_of"], "left").drop("_row", "_of")
    all_lines = F.split(F.coalesce(named(text), F.lit("")), "\n", -1)
    kept = F.when(F.col("_dropped").isNull(), F.coalesce(named(text), F.lit(""))).otherwise(
        F.array_join(F.filter(all_lines, lambda line, at: ~F.array_contains("_dropped", at)), "\n"))
    results = F.struct(F.size(all_lines).cast("bigint").alias("n_lines"),
                       F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
                       kept.alias("kept"))
    return with_results(joined, results, RESULTS).drop("_dropped")
