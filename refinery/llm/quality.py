r"""Quality rules: measured limits, then a classifier trained on labelled documents.

The classifier is a logistic regression over hashed word n-grams (single words
and pairs) and character n-grams (three bytes). It is fitted on one part of the
labelled texts; the other part turns its score into a calibrated probability.
Documents are scored in Arrow batches, and fixed thresholds give the verdict.

Words are runs of characters other than ``[\x20\x09-\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from refinery.llm.columns import named, utf8, with_results

#: Hashed features of each kind (words first, characters after them).
BUCKETS = 1 << 17
MIX = np.uint64(0x9E3779B97F4A7C15)
SYMBOLS = b"#*$%&|<>"

RESULTS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint",
           "n_dup_lines": "bigint", "n_repeat_words": "bigint", "probability": "double",
           "base_failed": "boolean", "kept": "boolean"}


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(hashes) < 4:
        return 0
    windows = (hashes[:-2] * MIX ^ hashes[1:-1]) * MIX ^ hashes[2:]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.zeros(len(hashes), bool)
    for step in range(3):
        hit[starts + step] = True
    return int(hit.sum())


def measures(text: bytes, words: list[bytes], hashes: np.ndarray) -> tuple[int, ...]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(b"".join(words).decode(errors="replace")),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(hashes))


def features(text: bytes, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the word n-grams and of the character n-grams of a text."""
    pairs = hashes[:-1] * MIX ^ hashes[1:]
    words = (np.concatenate([hashes, pairs]) >> np.uint64(20)) % np.uint64(BUCKETS)
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    runs = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
    return words.astype(np.int64), (runs >> np.uint32(15)).astype(np.int64) + BUCKETS


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the line that turns a score into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def probability(self, text: bytes, hashes: np.ndarray) -> float:
        score = sum(float(self.weights[f].mean()) for f in features(text, hashes) if len(f))
        return float(1 / (1 + np.exp(-np.clip(self.slope * score + self.offset, -50, 50))))


def _fit(x: tuple[np.ndarray, ...], good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression by AdaGrad; both classes count alike."""
    row, feature, value = x
    used, at = np.unique(feature, return_inverse=True)
    balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    weights, past = np.zeros(len(used)), np.full(len(used), 1e-12)
    for _ in range(steps):
        score = np.bincount(row, value * weights[at], len(good))
        error = balance * (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good)
        slope = np.bincount(at, value * error[row], len(used)) + 1e-7 * weights
        past += slope ** 2
        weights -= 0.5 * slope / np.sqrt(past)
    full = np.zeros(2 * BUCKETS, np.float32)
    full[used] = weights
    return full


def train_quality_model(labelled: DataFrame, text: str = "text", good: str = "good",
                        most_rows: int = 3000) -> QualityModel:
    """Fit the classifier on rows with a text and a label (true or 1: good).

    At most about ``most_rows`` labelled rows are used, chosen by a hash of the text.
    Rows without a label or a text are left out. If only one class is labelled
    every document gets that class; without labels every document is good.
    """
    rows = labelled.where(named(text).isNotNull() & named(good).isNotNull()).select(
        named(text).alias("text"), named(good).cast("boolean").alias("good"))
    total = rows.count()
    share = min(1.0, most_rows / max(1, total))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in utf8(batch.column(0)):
                kinds = [np.unique(f, return_counts=True)
                         for f in features(data, word_hashes(data.split())) if len(f)]
                found.append((b"".join(f.astype(np.int32).tobytes() for f, _ in kinds),
                              b"".join((n / n.sum()).astype(np.float32).tobytes() for _, n in kinds)))
            yield pa.RecordBatch.from_pydict({
                "good": batch.column(1), "feature": pa.array([f for f, _ in found], pa.binary()),
                "value": pa.array([v for _, v in found], pa.binary())})

    found = sorted(chosen.mapInArrow(counted, "good boolean, feature binary, value binary").collect(),
                   key=lambda r: (bytes(r.feature), r.good))
    good_ = np.array([r.good for r in found], bool)
    if good_.all() or not good_.any():
        return QualityModel(np.zeros(2 * BUCKETS, np.float32), 0.0, 50.0 if good_.all() else -50.0)
    feature = [np.frombuffer(r.feature, np.int32) for r in found]
    value = [np.frombuffer(r.value, np.float32) for r in found]

    def part(chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        return (np.repeat(np.arange(len(chosen)), [len(feature[i]) for i in chosen]),
                np.concatenate([feature[i] for i in chosen]), np.concatenate([value[i] for i in chosen]))

    # Every fifth row of each class is held back for the calibration.
    place = np.where(good_, np.cumsum(good_), np.cumsum(~good_))
    held = np.flatnonzero(place % 5 == 0)
    fitted = np.flatnonzero(place % 5 != 0)
    if len({*good_[held]}) < 2:
        held = fitted
    weights = _fit(part(fitted), good_[fitted])
    row, at, value_ = part(held)
    return QualityModel(weights, *calibrate(np.bincount(row, value_ * weights[at], len(held)), good_[held]))


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the log-odds by Newton steps on smoothed labels."""
    n_good, n_bad = good.sum(), (~good).sum()
    aim = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([score, np.ones_like(score)], axis=1)
    line = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -50, 50)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (p - aim))
        line -= step * min(1.0, 2 / (1e-9 + np.abs(step).max()))
    return float(line[0]), float(line[1])


def apply_quality_rules(df: DataFrame, model: QualityModel, text: str = "text",
                        min_words: int = 50, max_repeated: float = 0.5,
                        min_probability: float = 0.5) -> DataFrame:
    """Add the measures of each text, ``base_failed``, the ``probability`` of good text and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words or with more
    than the share ``max_repeated`` of its words in repeated three-word windows.
    It is kept if it passes them and its probability is at least
    ``min_probability``. Null and empty texts have no words.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<" + ",".join(f"{n}:{t}" for n, t in RESULTS.items()) + ">")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            rows = []
            for data in utf8(batch):
                words = data.split()
                hashes = word_hashes(words)
                found = measures(data, words, hashes)
                failed = found[0] < min_words or found[4] > max_repeated * found[0]
                chance = model.probability(data, hashes)
                rows.append((*found, chance, failed, not failed and chance >= min_probability))
            columns = [*zip(*rows)] or [()] * len(RESULTS)
            types = [pa.int64()] * 5 + [pa.float64()] + [pa.bool_()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*RESULTS])

    return with_results(df, judged(named(text)), RESULTS)
