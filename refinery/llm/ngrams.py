r"""An interpolated modified Kneser-Ney model of word pairs, for corpora of any size.

Spark counts the training words and then their pairs. Tasks add up their own
counts first and shuffle them as packed arrays. The model is a folder of sorted
arrays: word hashes with counts, and pairs with counts. Workers memory-map these
files, so scoring costs no heap memory however large the model is.

A word's id is its place among all sorted hashes; a pair is one number made of
two ids. Words are lower-cased (A-Z) runs of characters other than
``[\x20\x09-\x0D]``; every text ends with one more token, which is also the
context of the first word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.columns import bound_batches, in_parts, named, utf8, with_results
from refinery.llm.quality import word_hashes
from refinery.workspace import run_folder

#: Tokens that a task adds up before it passes counts on, and those that fill one file.
TASK_TOKENS, FILE_TOKENS = 1 << 22, 1 << 21
UNKNOWN = np.uint64(2**32 - 1)
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "bucket int, keys binary, counts binary"
#: Arrays in each file. A single-precision count is exact where it matters, below 2**24.
WORDS, PAIRS, CONTEXTS = ("<u8", "<u8"), ("<u8", "<f4"), ("<u4",) * 4
RESULTS = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double"}


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, and where each text ends."""
    words = [t.lower().split() for t in texts]
    for w in words:
        w.append(b"")
    return word_hashes([w for text in words for w in text]), np.cumsum([0, *map(len, words)])[1:]


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sums of their counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    sums = (np.diff(np.append(starts, len(keys))) if counts is None
            else np.add.reduceat(counts, starts) if len(keys) else counts)
    return keys[starts], sums.astype(np.uint64)


def pack(numbers: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte by byte, so that Spark's compression finds the zeros."""
    steps = np.diff(numbers, prepend=np.uint64(0)).astype("<u8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def word_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def pair_bucket(pairs: np.ndarray, bits: int) -> np.ndarray:
    return word_bucket(pairs * MIX, bits)


def packed_rows(keys: np.ndarray, counts: np.ndarray, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(keys)]):
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket[a]], pa.int32()),
                                          "keys": [pack(keys[a:b])], "counts": [pack(np.cumsum(counts[a:b]))]})


def counted_keys(texts: DataFrame, find: Callable[[list[bytes]], np.ndarray],
                 bucket: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Packed counts, one row for each task and bucket, of the keys that ``find`` takes from texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in in_parts(utf8(batch.column(0))):
                waiting.append(find(part))
                if sum(map(len, waiting)) >= TASK_TOKENS:
                    keys, counts = add_up(np.concatenate(waiting))
                    yield from packed_rows(keys, counts, bucket(keys))
                    waiting.clear()
        if waiting:
            keys, counts = add_up(np.concatenate(waiting))
            yield from packed_rows(keys, counts, bucket(keys))

    return texts.mapInArrow(count, PACKED)


def merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and total counts of packed rows."""
    keys = [unpack(k) for k in table["keys"].to_pylist()]
    counts = [np.diff(unpack(c), prepend=np.uint64(0)) for c in table["counts"].to_pylist()]
    return add_up(np.concatenate(keys), np.concatenate(counts))


def write_arrays(rows: DataFrame, folder: str) -> None:
    """One file of raw bytes for each ``bucket``; the writer ends each with one more byte."""
    rows.select("bucket", F.col("data").cast("string")).write.partitionBy("bucket").text(folder)


def merge_to_files(packed: DataFrame, folder: str, kinds: tuple[str, str]) -> None:
    """Add packed counts up and write each bucket's sorted keys, then their counts."""
    def merge(table: pa.Table) -> pa.Table:
        keys, counts = merged(table)
        return pa.table({"bucket": table["bucket"][:1], "data": [keys.tobytes() + counts.astype(kinds[1]).tobytes()]})

    write_arrays(packed.groupBy("bucket").applyInArrow(merge, "bucket int, data binary"), folder)


@dataclass
class Files:
    """The arrays of a written folder: for each bucket its file and number of entries."""

    places: dict[int, tuple[str, int]]
    kinds: tuple[str, ...]
    _open: dict[int, list[np.ndarray]] = field(default_factory=dict, repr=False)

    @classmethod
    def listed(cls, spark: SparkSession, folder: str, kinds: tuple[str, ...], fetch: bool | None = None) -> Files:
        """Find a folder's files. Those in a store that workers can't map are fetched by each executor."""
        width = sum(np.dtype(k).itemsize for k in kinds)
        places = {}
        for r in spark.read.format("binaryFile").load(folder).select("path", "length", "bucket").collect():
            place = urlparse(r.path)
            path = unquote(place.path)
            if place.scheme not in ("", "file") if fetch is None else fetch:
                path = path[path.index(os.path.basename(folder)):]
            places[r.bucket] = path, (r.length - 1) // width
        if places and not os.path.isabs(path):
            spark.sparkContext.addFile(folder, recursive=True)
        return cls(places, kinds)

    def __getstate__(self) -> dict:
        return {"places": self.places, "kinds": self.kinds, "_open": {}}

    def arrays(self, bucket: int) -> list[np.ndarray]:
        if bucket not in self._open:
            path, n = self.places.get(bucket, ("", 0))
            path = path if os.path.isabs(path) else SparkFiles.get(path)
            at, found = 0, []
            for kind in self.kinds:
                found.append(np.memmap(path, kind, "r", at, n) if n else np.zeros(0, kind))
                at += n * np.dtype(kind).itemsize
            self._open[bucket] = found
        return self._open[bucket]

    def find(self, keys: np.ndarray, bucket: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, int]]:
        """For keys sorted by bucket: a slice of them, where they are in the bucket's file, and if they are."""
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(keys)]):
            known = self.arrays(int(bucket[a]))[0]
            at = np.searchsorted(known, keys[a:b])
            at[at == len(known)] = 0
            held = known[at] == keys[a:b] if len(known) else np.zeros(b - a, bool)
            yield slice(a, b), at, held, int(bucket[a])


@dataclass
class Vocabulary:
    """All training words: ids by hash, and counts by id."""

    files: Files
    bits: int
    total: int = 0

    def __post_init__(self) -> None:
        sizes = [self.files.places.get(b, ("", 0))[1] for b in range(1 << self.bits)]
        self.first = np.cumsum([0, *sizes]).astype(np.uint64)
        if self.first[-1] >= UNKNOWN:
            raise ValueError(f"{self.first[-1]} distinct words; a pair's number holds ids below {UNKNOWN}")

    @property
    def size(self) -> int:
        return int(self.first[-1])

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(hashes, return_inverse=True)
        found = np.full(len(distinct), UNKNOWN)
        for part, at, held, bucket in self.files.find(distinct, word_bucket(distinct, self.bits)):
            found[part] = np.where(held, at.astype(np.uint64) + self.first[bucket], UNKNOWN)
        return found[back]

    def take(self, ids: np.ndarray, files: Files, *columns: int) -> list[np.ndarray]:
        """Values of known, sorted ids from files that share the vocabulary's order."""
        bucket = np.searchsorted(self.first, ids, side="right") - 1
        found = [np.zeros(len(ids)) for _ in columns]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(ids)]):
            arrays = files.arrays(int(bucket[a]))
            at = (ids[a:b] - self.first[bucket[a]]).astype(np.int64)
            for out, column in zip(found, columns):
                out[a:b] = arrays[column][at]
        return found


def pair_keys(ids: np.ndarray) -> np.ndarray:
    """Each token's id after the id of the token before it, which is an end token at a text's start."""
    return np.roll(ids, 1) << np.uint64(32) | ids


def discounts(n: Iterable[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = n
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.5, 0.75, 0.9])
    y = n1 / (n1 + 2 * n2)
    found = np.array([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.concatenate([[0], np.clip(found, [0.05, 0.05, 0.05], [0.95, 1.95, 2.95])])


@dataclass
class LanguageModel:
    words: Vocabulary
    pairs: Files
    pair_bits: int
    #: For each word: pairs that it begins with counts of 1, 2 and more, and pairs that it ends.
    contexts: Files
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Probability that the pair-free model leaves to each word besides its own share.
    floor: float
    n_pairs: int

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, add-one unigram score and the model's score (log10) of each text."""
        hashes, ends = tokens(texts)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        ids = self.words.ids(hashes)
        known = ids != UNKNOWN
        distinct, back = np.unique(ids, return_inverse=True)
        seen = distinct[distinct != UNKNOWN]
        (count,) = self.words.take(seen, self.words.files, 1)
        one, two, more, after = self.words.take(seen, self.contexts, 0, 1, 2, 3)
        pad = (0, len(distinct) - len(seen))
        count, after = np.pad(count, pad), np.pad(after, pad)
        off = self.pair_discounts
        left = np.pad(one * off[1] + two * off[2] + more * off[3], pad)
        alone = self.floor + (after - self.word_discounts[np.minimum(after, 3).astype(int)]) / max(1, self.n_pairs)

        keys = pair_keys(ids)
        pairs, place = np.unique(keys, return_inverse=True)
        order = np.argsort(pair_bucket(pairs, self.pair_bits), kind="stable")
        sorted_, times = pairs[order], np.zeros(len(pairs))
        for part, at, held, bucket in self.pairs.find(sorted_, pair_bucket(sorted_, self.pair_bits)):
            if held.any():
                times[order[part]] = np.where(held, self.pairs.arrays(bucket)[1][at], 0)
        context = np.searchsorted(distinct, pairs >> np.uint64(32))
        context[context == len(distinct)] = 0
        own = np.searchsorted(distinct, pairs & np.uint64(2**32 - 1))
        total = np.where(distinct[context] == pairs >> np.uint64(32), count[context], 0)
        chance = np.where(total > 0, (times - off[np.minimum(times, 3).astype(int)] + left[context] * alone[own])
                          / np.maximum(total, 1), alone[own])
        base = np.log10((count + 1) / (self.words.total + self.words.size + 1))
        return (np.diff(ends, prepend=0), np.add.reduceat(known.astype(np.int64), starts),
                np.add.reduceat(base[back], starts), np.add.reduceat(np.log10(chance)[place], starts))


def train_language_model(df: DataFrame, text: str = "text", fetch: bool | None = None) -> LanguageModel:
    """Count the words and pairs of all texts and write the model below the shared folder."""
    spark = df.sparkSession
    bound_batches(spark)
    folders = {name: run_folder(spark, name) for name in ("words", "pairs", "contexts")}
    texts = df.select(named(text))
    size = texts.agg(F.sum(F.octet_length(named(text))), F.count(F.lit(1))).first()
    n_tokens = (size[0] or 0) // 6 + size[1]
    bits = max(0, int(n_tokens // FILE_TOKENS).bit_length())
    word_bits = bits
    if not size[1]:
        return LanguageModel(Vocabulary(Files({}, WORDS), 0), Files({}, PAIRS), 0, Files({}, CONTEXTS),
                             discounts([0] * 4), discounts([0] * 4), 1.0, 0)

    merge_to_files(counted_keys(texts, lambda found: tokens(found)[0], lambda keys: word_bucket(keys, word_bits)),
                   folders["words"], WORDS)
    words = Vocabulary(Files.listed(spark, folders["words"], WORDS, fetch), word_bits,
                       _counts_of_counts(spark, folders["words"], WORDS)["total"])

    shared = spark.sparkContext.broadcast(words)

    def pairs_of(found: list[bytes]) -> np.ndarray:
        return pair_keys(shared.value.ids(tokens(found)[0]))

    merge_to_files(counted_keys(texts, pairs_of, lambda keys: pair_bucket(keys, bits)), folders["pairs"], PAIRS)
    counts = _counts_of_counts(spark, folders["pairs"], PAIRS)
    n_pairs = counts["entries"]
    _write_contexts(spark, folders, words)
    kinds = _counts_of_counts(spark, folders["contexts"], CONTEXTS)
    off = discounts([kinds[i] for i in (1, 2, 3, 4)])
    more = kinds["some"] - kinds[1] - kinds[2]
    floor = (off[1] * kinds[1] + off[2] * kinds[2] + off[3] * more) / max(1, n_pairs) / (words.size + 1)
    return LanguageModel(words, Files.listed(spark, folders["pairs"], PAIRS, fetch), bits,
                         Files.listed(spark, folders["contexts"], CONTEXTS, fetch),
                         discounts([counts[i] for i in (1, 2, 3, 4)]), off, floor, n_pairs)


def _counts_of_counts(spark: SparkSession, folder: str, kinds: tuple[str, ...]) -> dict:
    """From the last array of each file: how many counts are 1, 2, 3 and 4, and their number and sum."""
    width, last = sum(np.dtype(k).itemsize for k in kinds), np.dtype(kinds[-1])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                data = memoryview(data.as_buffer())[:-1]
                found = np.frombuffer(data, last, offset=len(data) // width * (width - last.itemsize))
                few = np.bincount(found[found < 5].astype(int), minlength=5)
                yield pa.RecordBatch.from_pydict({
                    "k": [*map(str, range(1, 5)), "entries", "some", "total"],
                    "n": pa.array([*few[1:].tolist(), len(found), int((found > 0).sum()), int(found.sum())],
                                  pa.int64())})

    rows = (spark.read.format("binaryFile").load(folder).select("content").mapInArrow(count, "k string, n bigint")
            .groupBy("k").agg(F.sum("n").alias("n")).collect())
    return {int(r.k) if r.k.isdigit() else r.k: r.n for r in rows}


def _write_contexts(spark: SparkSession, folders: dict[str, str], words: Vocabulary) -> None:
    """For each word, in the order of ids, its pairs by kind: begun once, twice or more often, and ended."""
    shared = spark.sparkContext.broadcast(words)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = shared.value.first
        for batch in batches:
            for data in batch.column(0):
                data = memoryview(data.as_buffer())[:-1]
                n = len(data) // 12
                pairs, counts = np.frombuffer(data, "<u8", n), np.frombuffer(data, "<f4", offset=8 * n)
                # Two low bits name the kind.
                kinds = np.concatenate([(pairs >> np.uint64(32) << np.uint64(2)) + (np.minimum(counts, 3) - 1).astype(np.uint64),
                                        ((pairs & np.uint64(2**32 - 1)) << np.uint64(2)) + np.uint64(3)])
                keys, times = add_up(kinds)
                yield from packed_rows(keys, times, np.searchsorted(first, keys >> np.uint64(2), side="right") - 1)

    def merge(table: pa.Table) -> pa.Table:
        bucket, first = table["bucket"][0].as_py(), shared.value.first
        keys, times = merged(table)
        found = np.zeros((4, int(first[bucket + 1] - first[bucket])), "<u4")
        found[(keys & np.uint64(3)).astype(int), ((keys >> np.uint64(2)) - first[bucket]).astype(np.int64)] = times
        return pa.table({"bucket": table["bucket"][:1], "data": [found.tobytes()]})

    pairs = spark.read.format("binaryFile").load(folders["pairs"]).select("content")
    write_arrays(pairs.mapInArrow(split, PACKED).groupBy("bucket").applyInArrow(merge, "bucket int, data binary"),
                 folders["contexts"])


def score_texts(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (the model's log10 probability).

    ``base_score`` is the text's log10 probability by single words with one added
    to every count. Null and empty texts hold the end token only; a word that the
    model doesn't know gets the share kept for such words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in RESULTS.items()) + ">")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        for batch in batches:
            parts = [shared.value.score(part) for part in in_parts(utf8(batch))]
            columns = [np.concatenate(c) for c in zip(*parts)] or [[]] * 4
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*RESULTS])

    return with_results(df, scored(named(text)), RESULTS)
