r"""Quality selection by importance resampling.

Two generative models over hashed n-grams (single words and pairs) are counted:
one of the target text (labelled good documents) and one of all raw documents.
The log ratio of a document's probabilities under them is its importance
weight. Adding Gumbel noise to the weights and taking the largest sums draws a
sample without replacement in which documents appear by their weights.

Words are runs of characters other than ``[\x20\x09-\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.columns import named, utf8, with_results
from refinery.llm.quality import MIX, word_hashes
from refinery.llm.shards import find_splitters
from refinery.workspace import shared_root

BUCKETS = 1 << 16
#: N-grams of each bucket that both models are taken to have seen.
PRIOR = 10.0
#: Steps of one unit of log weight that are told apart when the sample is cut.
STEPS = 1 << 20


def ngram_buckets(text: bytes) -> np.ndarray:
    hashes = word_hashes(text.split())
    both = np.concatenate([hashes, hashes[:-1] * MIX ^ hashes[1:]])
    return (both >> np.uint64(48)).astype(np.int64)


def ngram_counts(df: DataFrame, text: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; tasks add up before they shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data in utf8(batch.column(0)):
                np.add.at(total, ngram_buckets(data), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    rows = (df.select(named(text)).mapInArrow(counted, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(BUCKETS)
    for r in rows:
        counts[r.bucket] = r.n
    return counts


def resample(df: DataFrame, target: DataFrame, share: float, doc_id: str = "doc_id",
             text: str = "text", seed: int = 0) -> DataFrame:
    """Add ``log_weight``, ``sample_key`` (weight and noise) and ``kept`` to every row.

    ``share`` of all rows are kept, those with the largest keys; rows with equal
    id and text share a key and so are kept or dropped together. The noise
    depends on id, text and ``seed`` only, so a rerun draws the same rows. Null and empty
    texts have weight 0. Without target text all weights are equal.
    """
    raw, good = ngram_counts(df, text), ngram_counts(target, text)
    # Target texts are fewer, so both models are compared at their size and with a prior that
    # keeps the ratio near one where the raw model expects few n-grams.
    expected = raw * good.sum() / max(1.0, raw.sum())
    ratio = np.log((good + PRIOR) / (expected + PRIOR))
    shared = df.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def weighed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([float(shared.value[ngram_buckets(t)].sum()) for t in utf8(batch)], pa.float64())

    draw = F.xxhash64(F.lit(seed), named(doc_id), named(text))
    chance = (F.shiftrightunsigned(draw, 11) + 0.5) / float(1 << 53)
    noisy = with_results(df.withColumn("_draw", -F.log(-F.log(chance))),
                         F.struct(weighed(named(text)).alias("log_weight")), ["log_weight"])
    noisy = noisy.withColumn("sample_key", F.col("log_weight") + F.col("_draw"))
    noisy = noisy.withColumn("_low", F.xxhash64(named(doc_id), named(text)))
    shared_root(df.sparkSession)
    noisy = noisy.select(*[named(c) for c in df.columns if c.lower() not in ("log_weight", "sample_key", "kept")],
                         "log_weight", "sample_key", "_low")
    high = F.round(F.col("sample_key") * STEPS).cast("bigint")
    rows = noisy.select(high.alias("high"), F.col("_low").alias("low"), F.lit(1).alias("size")).checkpoint()
    n = rows.count()
    cut = n - round(share * n)
    edge = find_splitters(rows, [cut], 0)[0] if 0 < cut < n else None
    kept = F.lit(cut == 0) if edge is None else (
        (high > edge[0]) | ((high == edge[0]) & (F.col("_low") >= edge[1])))
    return noisy.withColumn("kept", kept).drop("_low")
