r"""Drawing documents whose n-grams are distributed like those of a target.

Features are runs of consecutive words, hashed into buckets. A bucket's gain
compares how often the target and all documents hold it; a document's weight
is the sum of its features' gains. Gumbel noise added to the weights, the
largest sums draw a sample in which documents appear by their weights.

A batch of texts is joined with a separator, so that one pass of the pattern
finds the words of all of them. Where each word starts tells its text; runs
that reach from one text into the next are left out before the buckets are
counted.

Words are runs of ``[^\x00-\x2F\x3A-\x60\x7B-\x7F]`` after A-Z are lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.columns import bound_batches, in_parts, named, utf8, with_results
from refinery.workspace import shared_root

WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\n"
#: For each byte, whether words hold it.
INSIDE = np.array([bool(WORDS.match(bytes([b]))) for b in range(256)])
#: Bytes of text that are joined at a time.
JOINED = 1 << 21
MEASURES = {"n_words": "bigint", "n_features": "bigint", "weight": "bigint"}


def word_runs(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the text that each is in, and its bucket."""
    joined = SEPARATOR.join(texts).lower()
    words = WORDS.findall(joined)
    inside = INSIDE[np.frombuffer(joined, np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])[:len(inside)])
    offsets = np.cumsum([0, *(len(t) + len(SEPARATOR) for t in texts)])
    owner = np.searchsorted(offsets, starts, "right") - 1
    hashes, following = [*map(crc32, words)], [b" " + w for w in words]
    for n in range(longest):
        if n:  # a run's hash goes on from that of the run without its last word
            hashes = [*map(crc32, following[n:], hashes)]
        first, last = owner[:len(hashes)], owner[n:]
        whole = first == last
        yield first[whole], (np.array(hashes, np.int64) % buckets)[whole]


def bucket_counts(df: DataFrame, text: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks add up before they shuffle."""
    bound_batches(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in in_parts(utf8(batch.column(0)), JOINED):
                for _, found in word_runs(part, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    rows = (df.select(named(text)).mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for r in rows:
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's shares, with one feature added to each bucket."""
    buckets = len(source)
    ratio = ((target + 1.0) * (source.sum() + buckets)) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_texts(df: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 3) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the sum of the features' gains)."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in MEASURES.items()) + ">")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for part in in_parts(utf8(batch), JOINED):
                found = np.zeros((3, len(part)), np.int64)
                for n, (owner, bucket) in enumerate(word_runs(part, longest, len(shared.value))):
                    runs = np.bincount(owner, minlength=len(part))
                    found[0] += runs if n == 0 else 0
                    found[1] += runs
                    found[2] += np.bincount(owner, shared.value[bucket], len(part)).astype(np.int64)
                parts.append(found)
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(parts, axis=1)], [*MEASURES])

    return with_results(df, weighed(named(text)), MEASURES)


def draw_like_target(df: DataFrame, target: DataFrame, percent: int = 5, doc_id: str = "doc_id",
                     text: str = "text", min_words: int = 20, longest: int = 3, buckets: int = 10_000,
                     seed: int = 42) -> DataFrame:
    """Weigh every document and draw ``percent`` of those with at least ``min_words`` words.

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight
    and noise) and ``rank`` (1 for the highest score; null if not drawn) for
    every row. Ties go to the smaller id, null ids last. The noise depends on
    id and ``seed`` alone, so a rerun draws the same documents. Null and empty
    texts have weight 0 and are never drawn unless ``min_words`` is 0. Texts of
    any length are read whole; repeated rows count and rank each time; other
    columns are left out. Without target text, rare features weigh most.
    """
    spark = df.sparkSession
    shared_root(spark)
    docs = df.select(named(doc_id).alias("doc_id"), named(text).alias("text"))
    gains = bucket_gains(bucket_counts(target, text, longest, buckets), bucket_counts(docs, "text", longest, buckets))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(mark, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000) * F.log(-F.log(chance)))
    # Only these numbers are sorted, not the texts.
    scored = (weigh_texts(docs, gains, "text", longest).drop("text")
              .withColumn("score", F.col("weight") + noise)
              .withColumn("short", F.col("n_words") < min_words).checkpoint())
    # The row's number tells equal rows apart, so that they needn't share a partition.
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    ranged = (scored.withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange(*order).sortWithinPartitions(*order).checkpoint())
    # The id holds the partition in its upper bits and the place inside it in the lower 33.
    place = F.monotonically_increasing_id()
    sizes = {r.part: (r.rows, r.long) for r in ranged.groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("short")).alias("long")).collect()}
    drawn = percent * sum(long for _, long in sizes.values()) // 100
    rows = [sizes.get(i, (0, 0))[0] for i in range(max(sizes, default=0) + 1)]
    before = F.lit(np.cumsum([0, *rows], dtype=np.int64))
    rank = (F.element_at(before, F.shiftright("place", 33).cast("int") + 1)
            + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
    return (ranged.withColumn("place", place).withColumn("rank", rank)
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")))
