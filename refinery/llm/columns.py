"""Small helpers shared by the text operators: column handling and UTF-8 access."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null counts as empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [v or b"" for v in column.cast(kind).to_pylist()]


def in_parts(texts: list[bytes], most: int = 1 << 23) -> Iterator[list[bytes]]:
    """The texts in order, in lists of at most ``most`` bytes or a single text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield texts[start:]


def named(column: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + column.replace("`", "``") + "`")


def bound_batches(spark: SparkSession) -> None:
    """Give Arrow batches ``BATCH_ROWS`` rows, unless the session has set its own number.

    With Spark's usual 10,000 rows, long texts would fill a worker's memory.
    """
    if spark.conf.get(ROWS_SETTING) == "10000":
        spark.conf.set(ROWS_SETTING, BATCH_ROWS)


def with_results(df: DataFrame, results: Column, names: Iterable[str]) -> DataFrame:
    """``df`` with the fields ``names`` of the struct column ``results`` added.

    A result replaces an input column of the same name (in any case).
    """
    bound_batches(df.sparkSession)
    names = list(names)
    taken = {n.lower() for n in names}
    kept = [c for c in df.columns if c.lower() not in taken]
    held = df.select(*[named(c) for c in kept], results.alias("_results_"))
    return held.select(*[named(c) for c in kept], *[F.col(f"_results_.{n}") for n in names])
